"""The operators applied to the stored tables: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm import (
    byte_bpe, exact_duplicates, main_text, mixing, near_duplicates, near_vectors, quality, repeated_passages, top_k,
    url_filter, warc, whitening,
)
from parcelspark.llm.tables import store
from parcelspark.llm.url_filter import Rule

URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]
RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and return one row for each page.

    Pages with a payload of 1000 bytes or more that a page with a larger id also
    has are stored as revisits of the largest such id.
    """
    pages = warc.mark_revisits(_table(spark, tables, "pages"))
    files = warc.write_archives(pages, warc.archive_folder(spark))

    def page_id(uri: str) -> F.Column:  # null for a page without an id
        return F.regexp_extract(uri, r"urn:page:(-?\d+)", 1).try_cast("long")

    records = warc.read_archives(files, columns=["type", "id", "refers_to", "digest", "length"])
    return records.select(
        page_id("id").alias("page_id"), F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page_id("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles, over whole texts."""
    found = near_duplicates.jaccard_components(_table(spark, tables, "documents"), words=4, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1, repeating."""
    plan = mixing.plan_mix(_table(spark, tables, "documents").select("doc_id", "source", "text"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def tokenized_documents(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them.

    ``ranks`` is the vocabulary's rank file, by default one in TOKENIZER_DIR.
    """
    known = byte_bpe.load_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    docs = _table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = byte_bpe.encode(docs, known).select("doc_id", "ids", "ends")
    return byte_bpe.decode(encoded, known).select(
        "doc_id", F.size("ids").alias("n_tokens").cast("long"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the highest inner products, for every vector whose id is divisible by 50."""
    return top_k.top_k(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, tables, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has."""
    found = repeated_passages.remove_repeated_passages(_table(spark, tables, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_duplicates.duplicates(_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or else by the language model."""
    return url_filter.filter_urls(_table(spark, tables, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def held_out(id_col: str = "doc_id") -> F.Column:
    """Marks the third of the documents that no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def fit_document_quality(spark: SparkSession, tables: str) -> quality.QualityModel:
    """The quality model, fitted on labelled documents that aren't held out."""
    labels = _table(spark, tables, "labels").where(~held_out())
    docs = _table(spark, tables, "documents")
    return quality.fit_quality(docs.select(F.col("doc_id").alias("id"), "text"),
                               labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and prediction for every document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return quality.score_quality(docs, fit_document_quality(spark, tables)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The first eight whitened components of every vector, with how well they describe and decorrelate all vectors."""
    vectors = _table(spark, tables, "embeddings")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    found = store(whitening.whiten(vectors, model), "whitened")
    explained = F.array(*(F.lit(float(v / model.trace) if model.trace else 0.0) for v in model.values[:8]))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(whitening.identity_error(found)).alias("identity_error"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Components of vectors with a cosine of 0.9 or more; the smallest id of each stays."""
    found = near_vectors.near_vectors(_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
