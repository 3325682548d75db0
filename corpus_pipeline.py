"""The stages that turn raw documents into encoded training text.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame, which is
stored as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, quality, queries
from parcelspark.llm.tables import restrict, store


BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    """Let texts pass to Python in batches of bounded size, whatever their length; this holds for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality classifier doesn't take for bad text."""
    _bound_batches(spark)
    score = "score" + "_" * max(map(len, docs.columns))  # no column has this name
    scored = quality.score_quality(docs, queries.fit_document_quality(spark, tables), out_col=score)
    return scored.where(F.col(score) >= 0.5).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id, and one row of it where rows repeat.

    Rows whose id occurs once are judged by their id alone, so their texts stay
    where they are. Where rows share an id, or have none, each is judged by its text.
    """
    found = exact_duplicates.duplicates(docs).select(F.col("id").alias("doc_id"), "kept", "text_sha256")
    ids = store(found.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
                .where("n > 1 or not kept or doc_id is null"), "settled-by-text-or-dropped")
    alone = restrict(docs.where("doc_id is not null"), ids.select("doc_id"), "left_anti")
    shared = ids.where("n > 1 and doc_id is not null").select("doc_id")
    rest = restrict(docs, shared).unionByName(docs.where("doc_id is null"))
    rest = (exact_duplicates.digests(rest.select(F.struct("*").alias("row"), "text"), "row")
            .select(F.col("id").alias("row"), F.col("id.doc_id").alias("doc_id"), F.lower(F.hex("digest")).alias("sha"))
            .dropDuplicates(["doc_id", "sha"]))
    stay = found.where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("kept_sha"))
    rest = rest.join(stay, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("kept_sha")), "left_semi")
    return alone.select(*(F.col(f"`{c}`") for c in docs.columns)).union(rest.select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles, the one with the smallest id.

    Where rows share an id, or have none, each text counts as a document of its
    own. Texts without an id only stay if no other text of their group has one.
    """
    _bound_batches(spark)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    ids = store(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    if ids.isEmpty():
        copies = near_duplicates.jaccard_components(docs).where("id <> component_id").select(F.col("id").alias("doc_id"))
        return restrict(docs, copies, "left_anti").select(*columns)
    alone = restrict(docs.where("doc_id is not null"), ids, "left_anti").select(*columns)
    rest = restrict(docs, ids).select(*columns).union(docs.where("doc_id is null"))
    rest = rest.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("id"))
    keyed = alone.select("doc_id", F.col("doc_id").alias("id"), "text").union(rest.select("row.doc_id", "id", "row.text"))
    groups = near_duplicates.jaccard_components(keyed, "id").select("id", "component_id").distinct()
    groups = store(groups.join(keyed.select("id", "doc_id").distinct(), "id"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first"))
    copies = groups.join(first, "component_id").where("id <> first.id").select("id")
    return (restrict(alone, copies.select(F.col("id").alias("doc_id")), "left_anti").select(*columns)
            .union(restrict(rest, copies, "left_anti").select("row.*")))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and sample documents so that the sources meet their target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document; null counts as an empty text."""
    _bound_batches(spark)
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", F.size("ids").cast("long")).drop("text", "ends")


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
