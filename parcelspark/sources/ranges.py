"""Reading large CSV and JSON files in byte ranges, although their records may hold line breaks and brackets.

Where a range starts says nothing about whether a quote is open there, or how many
brackets. So every range is first counted for itself, and the counts of the ranges
before it tell the state at its start. Then each range is read again, and owns the
records that start in it; the last one is read to its end, beyond the range.

Files are opened by the tasks, so their paths must be ones that every executor
reaches (a shared folder, HDFS, or an object store that PyArrow knows).
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.functions.json_text import split_object
from parcelspark.session import shared_dir

SPLIT = 8 << 20
STEP = 1 << 18
TASK = 16  # ranges that one task reads, on average
QUOTE, NEWLINE, BACKSLASH, COMMA = b'"\n\\,'
SPACES, BYTE_ORDER = b" \t\n\r", b"\xef\xbb\xbf"
_SIGNS = np.zeros(256, np.int8)
_SIGNS[list(b"{[")], _SIGNS[list(b"}]")] = 1, -1
_RANGE = "path string, size long, start long, end long"


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _read(file: pa.NativeFile, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(max(end - start, 0))


def _scan(ranges: DataFrame, read: Callable[[pa.NativeFile, dict], pa.RecordBatch], schema: str) -> DataFrame:
    """Open each range's file and return what ``read`` makes of it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _open(row["path"]) as file:
                yield read(file, row)

    return ranges.mapInArrow(run, schema)


def _ranges(spark: SparkSession, path: str | list[str], split: int) -> tuple[DataFrame, int]:
    """All ranges of the files under a path, and how many tasks should read them."""
    files = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size")).where("size > 0")
    ranges = files.select("path", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split))).alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("start") + split, "size"))
    tasks = max(ranges.count() // TASK, spark.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, "path", "start"), tasks


def _before(c: str | F.Column) -> F.Column:
    """The sum over all earlier ranges of the same file."""
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(c).over(earlier), F.lit(0))


def _breaks(data: bytes, inside: bool) -> np.ndarray:
    """Places of the line breaks outside quotes."""
    letters = np.frombuffer(data, np.uint8)
    breaks = np.flatnonzero(letters == NEWLINE)
    quotes = np.searchsorted(np.flatnonzero(letters == QUOTE), breaks)
    return breaks[(quotes + inside) % 2 == 0]


def _record_end(file: pa.NativeFile, at: int, inside: bool) -> int:
    """Where the record ends that is open at a place."""
    while data := _read(file, at, at + STEP):
        if len(found := _breaks(data, inside)):
            return at + int(found[0]) + 1
        inside ^= data.count(b'"') % 2 == 1
        at += len(data)
    return at


def _header(file: pa.NativeFile) -> list[str]:
    return next(csv.reader(io.StringIO(_read(file, 0, _record_end(file, 0, False)).decode("utf-8-sig"), newline="")))


def _records(file: pa.NativeFile, row: dict) -> bytes:
    """The text of all records that start in a range, without the header."""
    start, end, inside = row["start"], row["end"], row["inside"]
    if start:
        data = _read(file, start - 1, end)
        inside ^= data[:1] == b'"'
    else:
        data, start = b"\n" + _read(file, 0, end), 0
    breaks = _breaks(data, inside)
    if row["start"] == 0:
        breaks = breaks[1:]  # the header is no record
    breaks = breaks[breaks < len(data) - 1]
    if not len(breaks):
        return b""
    tail = data[breaks[-1] + 1:]
    return data[breaks[0] + 1:breaks[-1] + 1] + _read(file, end - len(tail), _record_end(file, end - len(tail), False))


def read_csv(spark: SparkSession, path: str | list[str], columns: list[str], split: int = SPLIT) -> DataFrame:
    """The named columns of headered CSV files as text, exactly as written; an empty field is an empty text.

    Columns are found by each file's header, in any order; a file that lacks one is
    an error. Quoted fields may hold commas, line breaks and doubled quotes, and
    backslashes mean nothing. Records come in any order.
    """
    ranges, tasks = _ranges(spark, path, split)
    lacking = _scan(ranges.where("start = 0"), lambda file, row: pa.RecordBatch.from_pylist(
        [{"path": row["path"], "missing": ", ".join(c for c in columns if c not in _header(file))}]), "path string, missing string")
    if wrong := lacking.where("missing <> ''").first():
        raise ValueError(f"{wrong.path} is missing required columns: {wrong.missing}")
    counted = _scan(ranges, lambda file, row: pa.RecordBatch.from_pylist(
        [row | {"quotes": _read(file, row["start"], row["end"]).count(b'"')}]), f"{_RANGE}, quotes long")
    placed = counted.select("path", "size", "start", "end", (_before("quotes") % 2 == 1).alias("inside"))

    def read(file: pa.NativeFile, row: dict) -> pa.RecordBatch:
        names = _header(file)
        schema = pa.schema([(c, pa.string()) for c in columns])
        if not (text := _records(file, row)):
            return pa.RecordBatch.from_pylist([], schema)
        found = pa.csv.read_csv(
            io.BytesIO(text), pa.csv.ReadOptions(column_names=names, block_size=len(text) + 1),
            pa.csv.ParseOptions(newlines_in_values=True), pa.csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()), include_columns=columns, strings_can_be_null=False))
        return found.cast(schema).combine_chunks().to_batches()[0] if len(found) else pa.RecordBatch.from_pylist([], schema)

    return _scan(placed.repartition(tasks, "path", "start"), read, ", ".join(f"`{c}` string" for c in columns))


def _quotes(data: np.ndarray, slashes: int) -> np.ndarray:
    """Places of the quotes that open or close a string; ``slashes`` backslashes stand right before the data."""
    places = np.arange(len(data))
    last = np.maximum.accumulate(np.where(data != BACKSLASH, places, -1 - slashes))
    quotes = np.flatnonzero(data == QUOTE)
    run = quotes - 1 - np.where(quotes > 0, last[quotes - 1], -1 - slashes)
    return quotes[run % 2 == 0]


def _slashes(file: pa.NativeFile, at: int) -> int:
    found = 0
    while found < at and _read(file, at - found - 1, at - found) == b"\\":
        found += 1
    return found


def _marks(data: bytes, slashes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Places of brackets and commas, what they add to the depth, how many quotes come before each, and all quotes."""
    letters = np.frombuffer(data, np.uint8)
    quotes = _quotes(letters, slashes)
    marks = np.flatnonzero((_SIGNS[letters] != 0) | (letters == COMMA))
    return marks, _SIGNS[letters[marks]].astype(np.int64), np.searchsorted(quotes, marks), len(quotes)


def _count_marks(file: pa.NativeFile, row: dict) -> pa.RecordBatch:
    data = _read(file, row["start"], row["end"])
    _, signs, before, quotes = _marks(data, _slashes(file, row["start"]))
    even = before % 2 == 0
    return pa.RecordBatch.from_pylist([row | {
        "solid": len((data if row["start"] else data.removeprefix(BYTE_ORDER)).translate(None, SPACES)),
        "quotes": quotes, "outside": int(signs[even].sum()), "inside": int(signs[~even].sum())}])


def _members(file: pa.NativeFile, row: dict) -> list[tuple[str, str]] | None:
    """The members of the file's object that start in a range, or None if they aren't valid."""
    start, end, size = row["start"], row["end"], row["size"]
    slashes, to = _slashes(file, start), end
    while True:
        data = _read(file, start, to)
        marks, signs, before, _ = _marks(data, slashes)
        outside = (before + row["quoted"]) % 2 == 0
        marks, signs = marks[outside], signs[outside]
        depth = row["depth"] + np.cumsum(signs)
        opens, closes = marks[(signs == 1) & (depth == 1)], marks[(signs == -1) & (depth == 0)]
        commas = marks[(signs == 0) & (depth == 1)]
        mine = np.sort(np.concatenate([opens, commas]))
        mine = mine[mine < end - start]
        ends = np.concatenate([closes, commas])
        ends = ends[ends > mine[-1]] if len(mine) else ends
        if len(ends) or not len(mine) or to >= size:
            break
        to = min(size, to + max(STEP, to - start))
    around = data[:opens[0]] if len(opens) else b"" if row["depth"] else data
    around = around if start else around.removeprefix(BYTE_ORDER)
    after = data[closes[0]:] if len(closes) else b"}"
    if len(opens) > row["first"] or around.strip(SPACES) or after.strip(SPACES) != b"}":
        return None  # there is exactly one object, and nothing around it
    if not len(mine):
        return []
    if not len(ends):
        return None
    text = data[mine[0]:ends.min()].decode()
    found = split_object((text if len(opens) else '{"":0' + text) + "}")
    return found if found is None or len(opens) else found[1:]


def read_json_members(spark: SparkSession, path: str | list[str], split: int = SPLIT) -> DataFrame:
    """(path, key, value) for every member of files that each hold one JSON object, the values' text as written.

    A file that is cut off or not valid gives one row with a null key and value
    instead, and an empty one gives none. Bare NaN and Infinity are allowed. Keys that a file repeats come
    back as often.
    """
    ranges, tasks = _ranges(spark, path, split)
    counted = _scan(ranges, _count_marks, f"{_RANGE}, solid long, quotes long, outside long, inside long")
    placed = counted.withColumn("quoted", (_before("quotes") % 2).cast("int"))
    placed = placed.withColumn("change", F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside")))
    whole = Window.partitionBy("path")
    placed = placed.select("path", "size", "start", "end", "quoted", _before("change").alias("depth"), (_before("solid") == 0).alias("first"), (
        (F.sum("quotes").over(whole) % 2 == 0) & (F.sum("change").over(whole) == 0) & (F.sum("solid").over(whole) > 0)).alias("closed"))

    def read(file: pa.NativeFile, row: dict) -> pa.RecordBatch:
        try:
            found = _members(file, row) if row["closed"] else None
        except UnicodeDecodeError:
            found = None
        rows = [(None, None)] if found is None else found
        return pa.RecordBatch.from_arrays(
            [pa.array([row["path"]] * len(rows), pa.string()), *(pa.array([r[i] for r in rows], pa.string()) for i in (0, 1))],
            ["path", "key", "value"])

    shared_dir(spark)
    found = _scan(placed.repartition(tasks, "path", "start"), read, "path string, key string, value string").checkpoint()
    bad = found.where("key is null").select("path").distinct()
    nothing = F.lit(None).cast("string")
    return found.join(bad, "path", "left_anti").union(bad.select("path", nothing, nothing))
