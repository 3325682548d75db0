"""Removing passages that documents share, by hashes of runs of consecutive sentences.

A run starts at every sentence and goes on until it has a few sentences and
enough words. Runs are joined by hash over all documents. The first document
that has a run keeps it; elsewhere its sentences are cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import pieces, restrict, store, texts
from parcelspark.llm.words import Words, hash_words, mix

SENTENCES, WORDS = 3, 20
# Words: a longer sentence is also cut at the word with the smallest hash of every WINDOW words. With no more than
# WINDOW words between cuts, every passage of 50 words holds a whole run, whatever text surrounds it.
WINDOW = 8
_BASE = 0xD6E8FEB86659FD93


def sentence_starts(joined: bytes, words: Words, lines: bool) -> np.ndarray:
    """Indexes of the words that open a sentence: after . ! ?, at a text's start, within long ones, and if ``lines``
    is set after a line's end."""
    n = len(words.hashes)
    opens = np.zeros(n + 1, bool)
    opens[words.bounds] = True
    codes = np.frombuffer(joined, np.uint8)
    opens[1:] |= np.isin(codes[words.ends - 1], list(b".!?"))
    if lines and n > 1:
        breaks = np.flatnonzero(codes == ord("\n"))
        opens[1:n] |= np.searchsorted(breaks, words.starts[1:]) > np.searchsorted(breaks, words.ends[:-1])
    starts = np.flatnonzero(opens)
    long = np.repeat(np.diff(starts) > WINDOW, np.diff(starts))
    opens[:n] |= long & _smallest(words)
    return np.flatnonzero(opens[:n])


def _smallest(words: Words) -> np.ndarray:
    """Marks the first word with the smallest hash in every WINDOW words of a text."""
    n = len(words.hashes)
    marks = np.zeros(n, bool)
    if n >= WINDOW:
        first = np.arange(n - WINDOW + 1)
        least, at = words.hashes[first], first.copy()
        for k in range(1, WINDOW):
            other = words.hashes[k:k + len(first)]
            at = np.where(other < least, first + k, at)
            least = np.minimum(least, other)
        text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
        marks[at[first + WINDOW <= text_end[first]]] = True
    return marks


def sentence_runs(joined: bytes, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, end and hash of the run from each sentence; words count from the text's first.

    Sentences are taken both with and without regard to lines: so lists match line
    by line, and running text matches however its lines are broken. A text that
    ends before its run is long enough has no run there.
    """
    spans = []
    for lines in (False, True):
        starts = sentence_starts(joined, words, lines)
        edges = np.append(starts, len(words.hashes))
        reach = np.maximum(np.arange(len(starts)) + SENTENCES, np.searchsorted(edges, starts + WORDS))
        spans.append(np.stack([starts, edges[np.minimum(reach, len(starts))]]))
    both = np.concatenate(spans, axis=1)
    starts, ends = np.divmod(np.unique(both[0] * (len(words.hashes) + 1) + both[1]), len(words.hashes) + 1)
    text = np.searchsorted(words.bounds, starts, side="right") - 1
    whole = (ends <= words.bounds[text + 1]) & (ends - starts >= WORDS)
    starts, ends, text = starts[whole], ends[whole], text[whole]
    total = words.hashes
    # Sums of word hashes with rising powers: the hash of any run is a difference of two of them.
    up = np.full(len(total) + 1, _BASE, np.uint64)
    up[0] = 1
    np.multiply.accumulate(up, out=up)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(total * up[:-1], dtype=np.uint64)])
    # Brought to one common power, so that the hash doesn't depend on the place.
    value = (sums[ends] - sums[starts]) * up[len(total) - starts]
    down = np.uint64(pow(_BASE, -len(total), 2**64))
    return text, starts - words.bounds[text], ends - words.bounds[text], mix(value * down + (ends - starts).astype(np.uint64))


def _runs(rows: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = texts(piece, "text")
            text, start, end, value = sentence_runs(b" ".join(found) + b" ", hash_words(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.view(np.int64)), *(piece.column(c).take(pa.array(text)) for c in ("id", "digest")),
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["run", "id", "digest", "start", "end"])

    return rows.where("id is not null").mapInArrow(run, "run long, id long, digest long, start int, end int")


def cut_words(text: bytes, words: Words, ranges: Iterable[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without some ranges of words and the white space after each word, and the number of words cut."""
    cut = np.zeros(len(words.hashes) + 1, np.int64)
    for start, end in ranges:
        cut[start] += 1
        cut[end] -= 1
    gone = np.cumsum(cut)[:-1] > 0
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    places = [*words.starts.tolist(), len(text)]
    kept, at = [], 0
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at:places[start]])
        at = places[end]
    return b"".join([*kept, text[at:]]), int(gone.sum())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, removed_words, first_ids) for every document: its text without what earlier ones have.

    Of a repeated run, the occurrence with the smallest id stays, and the first
    one within that document. ``first_ids`` lists, in order, the documents that
    keep what was cut here. Case and the kind of white space don't matter. Texts
    shorter than a run stay whole; null stays null. Rows with one id count as one
    document, also where their texts differ; rows without an id are left as they are.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("digest"))
    runs = store(_runs(rows), "runs")
    repeated = runs.groupBy("run").count().where("count > 1").select("run")
    runs = store(runs.join(repeated, "run", "left_semi"), "repeated")
    place = F.struct("id", "digest", "start")
    # Within a document, what overlaps the first occurrence is part of it, as in a row of equal words.
    apart = (F.struct("id", "digest") != F.struct("first.id", "first.digest")) | (
        F.col("start") - F.col("first.start") >= F.col("end") - F.col("start"))
    cuts = (runs.join(runs.groupBy("run").agg(F.min(place).alias("first")), "run").where(apart)
            .groupBy("id", "digest")
            .agg(F.collect_set(F.struct("start", "end")).alias("cuts"),
                 F.array_sort(F.collect_set("first.id")).alias("first_ids")))
    cuts = store(cuts, "cuts")
    schema = "id long, text string, removed_words long, first_ids array<long>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            out, removed = [], []
            for text, cuts in zip(piece.column("text").cast(pa.binary()).to_pylist(),
                                  piece.column("cuts").to_pylist(), strict=True):
                text, n = cut_words(text, hash_words([text]), [(c["start"], c["end"]) for c in cuts])
                out.append(text)
                removed.append(n)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64()),
                 piece.column("first_ids")], ["id", "text", "removed_words", "first_ids"])

    touched = restrict(rows, cuts.select("id", "digest")).join(cuts, ["id", "digest"]).mapInArrow(run, schema)
    return restrict(rows, cuts.select("id", "digest"), "left_anti").select(
        "id", "text", F.lit(0).cast("long").alias("removed_words"), F.array().cast("array<long>").alias("first_ids")
    ).unionByName(touched)
