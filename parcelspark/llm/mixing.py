"""Mixing document sources to target weights, by repeating and sampling whole documents.

All of it is DataFrame operations: sizes are added up by source, a source's
target over its size is its repetition rate, and a document is taken
floor(rate) times plus once more with a chance of the fraction, which a hash of
its id decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# Sources up to this number are broadcast (a few MB); more are joined by shuffle.
BROADCAST_SOURCES = 50_000


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``place``, from 0, by the code points of the source's name, null last; no task sees all sources."""
    parts = checkpoint(sources.orderBy(F.asc_nulls_last("source")).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    counts = sorted((r[0], r[1]) for r in parts.groupBy(part).count().collect())  # a row for each partition
    before, starts = 0, []
    for k, n in counts:
        starts += [F.lit(k), F.lit(before)]
        before += n
    start = F.create_map(*starts)[part] if starts else F.lit(0)
    return parts.withColumn("place", start + F.col("row").bitwiseAND(2**33 - 1)).drop("row")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                   most: int = 2) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    The weights repeat over the sources in the order of their names. All targets
    together are ``share`` of all sizes. No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight, until none is above.
    """
    sources = _numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.array(*map(F.lit, weights))[F.pmod("place", F.lit(len(weights))).cast("int")]
    sources = checkpoint(sources.withColumn("weight", weight.cast("long")))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    unit, last = 0.0, -1.0
    while unit > last:
        above = F.col("weight") * F.lit(unit) > most * F.col("source_size")
        full, free = sources.agg(F.sum(F.when(above, F.col("source_size"))), F.sum(F.when(~above, F.col("weight")))).first()
        last, unit = unit, (total - most * (full or 0)) / free if free else unit
    return sources.select("source", "source_size", F.least(
        F.col("weight") * F.lit(unit), (most * F.col("source_size")).cast("double")).alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 0, **how) -> DataFrame:
    """(row, size, source_size, target, copies) for every document: how often the mix takes it.

    ``row`` is the document with all its columns. The size of a text is its number
    of words; null has none. A null source is a source of its own. Reruns agree,
    and rows with the same id are taken equally often. ``how`` is passed to
    ``source_targets``.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    targets = checkpoint(source_targets(rows.select("source", "size"), **how))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**53)) / F.lit(float(2**53))
    return rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "size", "source_size", "target", (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).alias("copies"))


def mix_sources(docs: DataFrame, **how) -> DataFrame:
    """The mixed documents: each comes as often as the plan takes it, with the columns it had."""
    plan = plan_mix(docs, **how).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
