"""Writing web pages as WARC archives, and reading such archives in splits.

Every record is a gzip member of its own. A reading task gets a byte range. It
looks for gzip's magic bytes, takes a place as a record's start only if the
bytes there decompress to a WARC header, and reads the records that start in its
range, the last one beyond its end. So one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import pieces, store, texts
from parcelspark.session import shared_dir

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 18
SPLIT = 8 << 20
RECORD = ("path string, offset long, type string, id string, uri string, refers_to string, digest string, "
          "length long, payload binary")
_NAMES = [x.split()[0] for x in RECORD.split(", ")]


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record of an HTTP response; a revisit has the response's header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the table has no fetch time; reruns write the same bytes
        "WARC-Target-URI": None if uri is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Add ``refers_to``: for a page whose payload a page with a larger id also has, the largest such id.

    Payloads of fewer than ``least`` bytes refer to nothing. Only digests are
    grouped; the payloads are joined by page.
    """
    found = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                         F.octet_length("html").alias("length")).where(F.col("length") >= least)
    last = store(found.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "repeated-payloads")
    marked = found.join(last, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(marked, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write rows (page_id, url, html, refers_to) as WARC files; returns (path, size) of each.

    A task writes one file under a name of its own attempt, so a repeated task
    never touches another's file. White space in a URL is percent-encoded. Only files of successful tasks are listed. The
    folder is a URI that every executor reaches.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for piece in pieces(batches, "html"):
                columns = (piece.column(c).to_pylist() for c in ("page_id", "url", "refers_to"))
                for page_id, url, refers_to, html in zip(*columns, texts(piece, "html"), strict=True):
                    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
                    packed = pack.compress(_record(page_id, url, html, refers_to)) + pack.flush()
                    out.write(packed)
                    size += len(packed)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    shared_dir(pages.sparkSession)
    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, size long").checkpoint()


class _Member:
    """Decompresses the gzip member at an offset, and knows where it ends."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        self.file, self.end, self.unpack = file, offset, zlib.decompressobj(31)

    def read(self, least: int | None = None) -> bytes:
        """The content, or its first bytes, ``least`` at least if there are so many."""
        out, size = [], 0
        while not self.unpack.eof and (least is None or size < least):
            self.file.seek(self.end)
            packed = self.file.read(READ if least is None else 1 << 12)
            if not packed:
                raise EOFError("a gzip member is cut off")
            out.append(self.unpack.decompress(packed))
            self.end += len(packed) - len(self.unpack.unused_data)
            size += len(out[-1])
        return b"".join(out)


def _is_record(file: pa.NativeFile, offset: int) -> bool:
    try:
        return _Member(file, offset).read(5).startswith(b"WARC/")
    except (zlib.error, EOFError):
        return False


def first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Offset of the first record that starts from ``start`` to before ``end``."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(READ, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        while found >= 0:
            if _is_record(file, at + found):
                return at + found
            found = window.find(MAGIC, found + 1)
        at += READ
    return None


def parse_record(content: bytes) -> dict:
    """Type, id, URI, reference, hex payload digest, payload length and payload of one record.

    The digest of a response is taken from its payload and must agree with the
    header. A revisit has no payload here; its length is that of the full payload.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, revisit = fields.get("WARC-Payload-Digest"), fields["WARC-Type"] == "revisit"
    if not revisit and digest not in (None, _digest(payload)):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
    lengths = [int(x.split(b":")[1]) for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
    return {
        "type": fields["WARC-Type"], "id": fields["WARC-Record-ID"], "uri": fields.get("WARC-Target-URI"),
        "refers_to": fields.get("WARC-Refers-To"),
        "digest": base64.b32decode(digest.removeprefix("sha1:")).hex() if digest else hashlib.sha1(payload).hexdigest(),
        "length": lengths[0] if revisit and lengths else len(payload), "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split: int = SPLIT, columns: Iterable[str] = _NAMES) -> DataFrame:
    """The records of WARC files given as (path, size), one row each, with the wanted columns.

    Files are cut into ranges of ``split`` bytes, each read by one task.
    """
    columns = [c for c in _NAMES if c in set(columns)]
    ranges = files.where("size > 0").select(
        "path", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split))).alias("start"),
        (F.col("start") + split).alias("end"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                size, rows, held = file.size(), [], 0
                at = first_record(file, row["start"], min(row["end"], size))
                while at is not None and at < min(row["end"], size):
                    member = _Member(file, at)
                    record = parse_record(member.read()) | {"path": row["path"], "offset": at}
                    rows.append({c: record[c] for c in columns})
                    held, at = held + record["length"], member.end
                    if held > READ * 16 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    kept = [x.split() for x in RECORD.split(", ") if x.split()[0] in columns]
    schema = pa.schema([(name, kinds[kind]) for name, kind in kept])
    tasks = max(1, ranges.count())
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, ", ".join(map(" ".join, kept)))


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives, as a URI, under the cluster's shared folder."""
    folder = shared_dir(spark, "llm", f"warc-{uuid.uuid4().hex}")
    return folder if ":/" in folder else f"file://{folder}"
