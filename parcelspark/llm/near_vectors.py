"""Near-duplicate vectors by random hyperplanes, with exact cosines and connected components.

1. Equal vectors form a class, which one of them stands for.
2. In each of several tables, a vector lies in the bucket that the sides of a few
   random hyperplanes name. Vectors that point nearly the same way share a bucket
   in at least one table, most likely.
3. All vectors of a bucket are compared by their exact cosines. A pair counts only
   in the first table where it meets, so links add up without listing the pairs;
   every vector passes on one link to the smallest that it reaches in the bucket.
4. These links are joined to components.

The number of hyperplanes grows with the logarithm of the number of vectors, so
buckets stay small, and the number of tables follows from it and the recall asked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.components import components
from parcelspark.llm.tables import BROADCAST_KEYS, checkpoint, store
from parcelspark.llm.vectors import is_finite, matrix, vector_width

USUAL = 1024  # vectors in a bucket, on average
BLOCK = 4096  # a fuller bucket is compared in blocks of about this size
STRIP = 512


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """The vectors with length 1; they are scaled first, so that no square gets too large or too small."""
    found = matrix(column, width)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.sqrt(np.square(found).sum(axis=1, keepdims=True))


def table_sizes(vectors: int, cosine: float, recall: float, usual: int = USUAL) -> tuple[int, int]:
    """How many hyperplanes each table has, and how many tables find a pair of this cosine with the chance asked."""
    planes = max(0, ceil(log2(max(vectors, 1) / usual)))
    together = (1 - acos(cosine) / pi) ** planes
    return planes, ceil(log(1 - recall) / log(1 - together)) if together < 1 else 1


def _with_codes(classes: DataFrame, width: int, planes: int, tables: int) -> DataFrame:
    """Add ``codes``: the bucket of each vector in every table."""
    normals = np.random.default_rng(7).normal(size=(width, planes * tables))
    bits = 1 << np.arange(planes, dtype=np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = unit_vectors(batch.column("vector"), width) @ normals > 0
            codes = (sides.reshape(len(sides), tables, planes) * bits).sum(axis=2, dtype=np.int64)
            ends = np.arange(len(codes) + 1, dtype=np.int32) * tables
            yield batch.append_column("codes", pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel())))

    return classes.mapInArrow(run, classes.withColumn("codes", F.array(F.lit(0).cast("long"))).schema)


def least_reached(near: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric table of links reaches, itself included."""
    found = np.arange(len(near))
    seen = ~near.any(axis=1)
    for first in range(len(near)):
        if seen[first]:
            continue
        seen[first], edge = True, np.array([first])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & ~seen)
            seen[edge], found[edge] = True, first
    return found


def _compare(group: pa.Table, width: int, cosine: float) -> pa.Table:
    """(id, links, least) for the vectors of one bucket, or of two blocks of it, that link here first."""
    group = group.sort_by("id").combine_chunks()
    ids, copies, part = (group.column(c).to_numpy() for c in ("id", "copies", "part"))
    units = unit_vectors(group.column("vector").combine_chunks(), width)
    codes = np.stack(group.column("codes").to_numpy())
    near = np.concatenate([units[i:i + STRIP] @ units.T >= cosine for i in range(0, len(units), STRIP)])
    near |= near.T
    np.fill_diagonal(near, False)
    for earlier in codes[:, :group.column("table")[0].as_py()].T:
        near &= earlier[:, None] != earlier
    if group.column("one")[0] != group.column("two")[0]:
        near &= part[:, None] != part
    linked = near.any(axis=1)
    return pa.table({"id": ids[linked], "links": near[linked] @ copies, "least": ids[least_reached(near)[linked]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99, id_col: str = "vec_id",
                 vector_col: str = "embedding", usual: int = USUAL, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id) for every row.

    Vectors link when their cosine is at least ``cosine``. ``n_links`` counts the
    other rows that a row links with, and ``component_id`` is the smallest id that
    links lead to, the row's own included. ``recall`` is the chance of finding a
    pair just at the threshold; closer ones are found more often, and equal
    vectors always. No pair below the threshold links.

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, as do rows without an id. Shorter vectors count as filled up with
    zeros. Every row counts as a vector of its own, also where ids repeat.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = F.col("vec_id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    key = F.struct(F.xxhash64(F.lit(1), "vector").alias("x"), F.xxhash64(F.lit(2), "vector").alias("y"))
    rows = rows.withColumn("key", F.when(usable, key))  # equal vectors have equal keys
    classes = store(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector")), "vector-classes")
    width = vector_width(classes)
    planes, tables = table_sizes(classes.count(), cosine, recall, usual)
    coded = store(_with_codes(classes.select("id", "copies", "vector"), width, planes, tables), "coded-vectors")

    full = coded.select(F.posexplode("codes").alias("table", "code")).groupBy("table", "code").count()
    full = checkpoint(full.where(F.col("count") > block).select(
        "table", "code", F.ceil(F.col("count") / block).cast("int").alias("parts")))
    full = F.broadcast(full) if full.count() <= BROADCAST_KEYS else full
    entries = coded.select("*", F.posexplode("codes").alias("table", "code")).join(full, ["table", "code"], "left")
    parts = F.coalesce("parts", F.lit(1))
    entries = (entries.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
               .withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other")).drop("parts", "other"))
    found = store(entries.groupBy("table", "code", "one", "two").applyInArrow(
        lambda group: _compare(group, width, cosine), "id long, links long, least long"), "vector-links")

    joined = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = store(
        classes.select("key", "id", "copies").join(links, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "linked-classes")
    return rows.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
