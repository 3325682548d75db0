"""Exact duplicates of a batch of documents, within itself and against an earlier snapshot.

A snapshot holds one row for each distinct text seen so far, and never changes.
Its digests lie in buckets, each with a binary fuse filter. The texts of a new
batch are grouped first. Their digests are then screened by the filter of their
bucket: those it doesn't know are new for sure, and only the others are joined
with the snapshot, where all 32 bytes of the digests must agree.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.fuse_filter import build, contains
from parcelspark.llm.tables import store

# Distinct texts for each filter: a bucket of this size takes some 30 MB in a task.
BUCKET = 400_000


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest): SHA-256 of every text after lower-casing A-Z only; null counts as empty."""
    text = F.coalesce(text_col, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(lower, 256)).alias("digest"))


def group_texts(found: DataFrame) -> DataFrame:
    """(digest, keep_id, copies): one row for each distinct text, with its largest id."""
    return found.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return (groups.withColumn("key", F.xxhash64("digest"))
            .withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int")))


def bucket_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """(bucket, filter): the binary fuse filter of the snapshot's digests in each bucket."""

    def run(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy().view(np.uint64)
        return pa.table({"bucket": group.column("bucket")[:1], "filter": pa.array([build(keys)], pa.binary())})

    return (_bucketed(snapshot, buckets).select("bucket", "key").groupBy("bucket")
            .applyInArrow(run, "bucket int, filter binary"))


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Add ``known``: false for texts that the snapshot surely lacks."""
    groups = _bucketed(groups, buckets)

    def run(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        known = np.zeros(mine.num_rows, bool)
        if mine.num_rows and theirs.num_rows:
            known = contains(theirs.column("filter")[0].as_py(), mine.column("key").to_numpy().view(np.uint64))
        return mine.drop_columns(["key", "bucket"]).append_column("known", pa.array(known))

    schema = groups.drop("key", "bucket").withColumn("known", F.lit(True)).schema
    return groups.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(run, schema)


def merge_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The next snapshot: (digest, keep_id, copies) of all texts in the old one and in a batch's groups.

    Either may be empty. There are enough buckets for the larger of both.
    """
    batch = store(batch, "batch")
    buckets = 1 + max(snapshot.count(), batch.count()) // BUCKET
    screened = store(screen(batch, bucket_filters(snapshot, buckets), buckets), "screened")
    seen = screened.where("known").select("digest", F.col("keep_id").alias("new_id"), F.col("copies").alias("more"))
    old = snapshot.join(seen, "digest", "left").select(
        "digest", F.greatest("keep_id", "new_id").alias("keep_id"),
        (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))
    passed = screened.where("known").join(snapshot, "digest", "left_anti")
    return old.unionByName(screened.where("not known").unionByName(passed).drop("known"))


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every document of a table.

    Texts are equal when they are identical after lower-casing A-Z only; null
    counts as empty. The largest id of equal texts stays, and ``keep_id`` names
    it. Rows with that very id stay together. Null ids never win against others.

    The rows up to the middle of the id range are taken as the earlier snapshot,
    and the later ones as the new batch; the result doesn't depend on the split.
    """
    found = store(digests(docs, id_col, text_col), "digests")
    low, high = found.agg(F.min("id"), F.max("id")).first()
    middle = 0 if low is None else (low + high) // 2
    early = F.coalesce(F.col("id") <= middle, F.lit(True))
    snapshot = store(group_texts(found.where(early)), "snapshot")
    groups = merge_batch(snapshot, group_texts(found.where(~early)))
    return found.join(groups, "digest").select(
        "id", "keep_id", F.col("copies").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
