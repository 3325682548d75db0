"""Similarity join of documents by the Jaccard similarity of their word shingles.

Documents link when their sets of distinct shingles overlap enough. The join is
a grouped prefix join:

1. Shingles get one global order, rare before frequent. Two similar sets share a
   shingle in their prefixes, the first few by that order.
2. Documents with equal sets form a class with one representative. Classes with
   the same prefix and size form a group, which joins as one.
3. Groups that share a prefix shingle are compared with the most central group
   under it, not with each other: that finds the links of a crowd of near copies
   with one pair for each member.
4. Only groups that these links left apart are then paired with each other,
   expanded to their members and verified.

Skipped pairs lie within one component already, so no link between components
is lost, and a crowd never yields all its pairs. The order of the shingles
affects the speed only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.components import components
from parcelspark.llm.tables import pieces, restrict, store, texts
from parcelspark.llm.words import shingles

# The most frequent shingles that are put last, in the order of their counts. All
# others go before them by hash. This bounds the broadcast order at 8 MB.
ORDERED = 500_000
CHUNK = 2_000_000


def _frequent(rows: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted by hash, and their counts.

    Tasks report shingles that occur twice or more within a run of theirs.
    """

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 2
            return pa.RecordBatch.from_arrays([found[often].view(np.int64), counts[often]], ["shingle", "n"])

        for piece in pieces(batches, "text"):
            hashes, _ = shingles(texts(piece, "text"), words)
            held.append(hashes)
            n += len(hashes)
            if n >= CHUNK:
                yield counted()
                held, n = [], 0
        if n:
            yield counted()

    top = (rows.select("text").mapInArrow(report, "shingle long, n long")
           .groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(ORDERED).toArrow())
    found = top.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], top.column("n").to_numpy()[order]


def _shingle_sets(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, signature, prefix): size, 128-bit digest and prefix of every document's set."""
    order = rows.sparkSession.sparkContext.broadcast(_frequent(rows, words))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, counts = order.value
        for piece in pieces(batches, "text"):
            hashes, bounds = shingles(texts(piece, "text"), words)
            sizes, signatures, prefixes = [], [], []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                found = np.unique(hashes[start:end])
                n = len(found)
                sizes.append(n)
                signatures.append(blake2b(found.tobytes(), digest_size=16).digest())
                if n and len(often):
                    at = np.minimum(np.searchsorted(often, found), len(often) - 1)
                    rank = np.where(often[at] == found, counts[at], 0)
                    if rank.any():
                        found = found[np.argsort(rank, kind="stable")]
                prefixes.append(found[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["id", "n", "signature", "prefix"])

    return store(rows.mapInArrow(run, "id long, n long, signature binary, prefix array<long>"), "shingle-sets")


def _full_sets(rows: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, bounds = shingles(texts(piece, "text"), words)
            found = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))],
                ["id", "found"])

    return rows.mapInArrow(run, "id long, found array<long>")


def _verify(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b, shared, total, linked) for pairs (a, b) of documents, from their whole texts."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id")))
    found = store(_full_sets(restrict(rows, ids), words), "sets")
    one = found.select(F.col("id").alias("a"), F.col("found").alias("set_a"))
    two = found.select(F.col("id").alias("b"), F.col("found").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return store(
        pairs.select("a", "b").join(one, "a").join(two, "b")
        .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).cast("long").alias("both"))
        .select("a", "b", "shared", (F.col("both") - F.col("shared")).alias("total"))
        .withColumn("linked", 100 * F.col("shared") >= percent * F.col("total")), "verified")


def _possible(percent: int, x: str, y: str) -> F.Column:
    """Whether two sets that first share this shingle can still overlap enough, by sizes and positions."""
    most = 1 + F.least(F.col(f"{x}.n") - F.col(f"{x}.at"), F.col(f"{y}.n") - F.col(f"{y}.at")) - 1
    return (100 + percent) * most >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def _promising(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of groups whose prefixes share enough for their whole sets to overlap enough.

    Beyond the prefix that ends first in the shingles' order, the sets can share
    no more than the rest of that set.
    """
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id")))
    found = restrict(heads, ids).select("id", F.struct("n", "prefix").alias("x"))
    one, two = found.toDF("a", "x"), found.toDF("b", "y")
    rest = F.greatest(F.col("x.n") - F.size("x.prefix"), F.col("y.n") - F.size("y.prefix"))
    most = F.size(F.array_intersect("x.prefix", "y.prefix")) + rest
    return (pairs.join(one, "a").join(two, "b")
            .where((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))).select("a", "b"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Two documents link when ``100 * shared >= percent * total`` over their sets of
    distinct ``words``-word shingles. ``component_id`` is the smallest id that
    links lead to, the document's own included. A text with fewer words has its
    whole sequence as its only shingle. Null, empty and blank texts have no
    shingle, link with nothing and stand alone. Repeated rows come back as often
    as they came; rows with one id count as one document in the links. A null id
    gets the component of its equals, or null.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = _shingle_sets(rows, words, percent)
    narrow = (sets.where("n > 0 and id is not null")
              .select("id", "n", "signature", F.xxhash64("prefix").alias("key")))
    classes = narrow.groupBy("n", "signature").agg(F.min(F.struct("id", "key")).alias("first")).select(
        "n", "signature", F.col("first.id").alias("class"), F.col("first.key").alias("key"))
    groups = classes.groupBy("n", "key").agg(F.min("class").alias("group"))
    members = store(classes.join(groups, ["n", "key"]).select("group", F.col("class").alias("id")).distinct(), "members")
    others = narrow.select("id").join(members.select(F.col("group").alias("id")).distinct(), "id", "left_anti")
    heads = restrict(sets.where("n > 0 and id is not null"), others, "left_anti").select("id", "n", "prefix")
    entries = heads.select("id", "n", F.posexplode("prefix").alias("at", "shingle"))
    # What is found for each key is stored before the join, so that adaptive execution can split a frequent key's rows.
    repeated = store(entries.groupBy("shingle").count().where("count > 1").select("shingle"), "repeated")
    entries = store(entries.join(repeated, "shingle", "left_semi"), "entries")

    # One pair for each group and shingle: with the group that has the fewest rarer shingles before it.
    central = store(entries.groupBy("shingle").agg(F.min(F.struct("at", "n", "id")).alias("p"))
                    .select("shingle", F.col("p.at").alias("at"), F.col("p.n").alias("n"), F.col("p.id").alias("id")), "central")
    listed = store(
        entries.alias("x").join(central.alias("c"), "shingle")
        .select("shingle", "x.id", "x.n", "x.at", F.col("c.id").alias("centre"),
                _possible(percent, "x", "c").alias("possible")), "listed")
    first = listed.where("possible and id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    first = store(_promising(first, heads, percent).union(
        members.where("id <> group").select(F.col("id").alias("a"), F.col("group").alias("b"))).distinct(), "first")
    checked = _verify(first, rows, words, percent)
    links = checked.where("linked").select("a", "b")
    parts = store(components(links), "parts")

    # Groups that the first links left apart under a shingle: all their pairs, without those already joined.
    placed = members.join(parts, F.col("id") == F.col("node"), "left").select(
        "group", "id", F.coalesce("component", "id").alias("part"))
    apart = store(placed.groupBy("group").agg(F.min("part").alias("part"), F.max("part").alias("last")), "apart")
    spots = (listed.join(apart, F.col("id") == F.col("group"))
             .select("shingle", "id", "n", "at", "centre", "part", (F.col("part") != F.col("last")).alias("split")))
    centres = apart.select(F.col("group").alias("centre"), F.col("part").alias("centre_part"))
    spots = store(spots.join(centres, "centre"), "spots")
    loose = spots.where("part <> centre_part or split")
    between = (loose.alias("x").join(spots.alias("y"), F.expr(
        "x.shingle = y.shingle and x.id <> y.id and (x.part <> y.part or x.split or y.split)")
        & _possible(percent, "x", "y"))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    between = _promising(store(between, "between"), heads, percent).toDF("g", "h")
    within = apart.where("part <> last").select(F.col("group").alias("g"), F.col("group").alias("h"))
    left = placed.select(F.col("group").alias("g"), F.col("id").alias("a"), F.col("part").alias("part_a"))
    right = placed.select(F.col("group").alias("h"), F.col("id").alias("b"), F.col("part").alias("part_b"))
    second = (between.union(within).join(left, "g").join(right, "h").where("part_a <> part_b")
              .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    known = checked.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    second = store(second.join(known, ["a", "b"], "left_anti"), "second")
    more = _verify(second, rows, words, percent).where("linked").select("a", "b")
    joined = components(links.union(more))

    least = classes.join(joined, F.col("class") == F.col("node"), "left").select(
        "n", "signature", F.coalesce("component", "class").alias("component"))
    return sets.join(least, ["n", "signature"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
