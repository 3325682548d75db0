"""Delimited and JSON files at the edges: typed CSV reads, CSV writes and keyed JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parcelspark.sources.ranges import read_csv, read_json_members
from parcelspark.sources.schemas import struct

# Columns read leniently from text: unparseable values become null instead of failing the read.
LENIENT_DATE_COLUMNS = ("order_date", "expected_delivery_date", "actual_delivery_date")
LENIENT_TIMESTAMP_COLUMNS = ("delivery_datetime", "pickup_datetime")


def read_typed_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A headered CSV read as text, then typed by name with try-casts (bad values and empty fields become null).

    Quoted fields may hold commas, line breaks and doubled quotes.
    """
    schema = struct(ddl)
    raw = read_csv(spark, path, schema.fieldNames())
    cols = []
    for f in schema.fields:
        c = F.nullif(F.col(f"`{f.name}`"), F.lit(""))
        if f.dataType.simpleString() == "date":
            cols.append(F.try_to_date(c).alias(f.name) if hasattr(F, "try_to_date") else c.try_cast("date").alias(f.name))
        elif f.dataType.simpleString() == "timestamp":
            cols.append(F.try_to_timestamp(c).alias(f.name))
        elif f.dataType.simpleString() == "boolean":
            cols.append(c.try_cast("boolean").alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_optional_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """As read_typed_csv; a file that is not there reads as an empty table with the schema."""
    try:
        return read_typed_csv(spark, path, ddl)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], struct(ddl))


def write_csv(df: DataFrame, path: str) -> str:
    """A headered CSV folder, replacing what an earlier run wrote at ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_csv_by(df: DataFrame, path: str, column: str) -> str:
    """One headered CSV folder per value of ``column`` under ``path``; a value without rows gets no folder."""
    df.write.mode("overwrite").partitionBy(column).option("header", True).csv(path)
    return path


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Files that each hold one JSON object keyed by route id, as (route_id, body) rows.

    Bodies keep their text as written; an empty or malformed file gives no rows.
    """
    members = read_json_members(spark, path).where("key is not null")
    return members.select(F.col("key").alias("route_id"), F.col("value").alias("body"))


def read_route_records(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Route records as (route_id, body) rows: JSON Lines, or with ``multi_line`` whole files that each
    hold one record or an array of records.

    The id is ``route_id``, else ``RouteID``; records without either keep a null id, so an ingest report
    can count them as failed. Lines that are not JSON objects are dropped.
    """
    if multi_line:
        text = spark.read.option("wholetext", True).text(path)
        items = F.coalesce(F.from_json(F.col("value"), "array<string>"), F.array(F.col("value")))
        records = text.select(F.explode(items).alias("body"))
    else:
        records = spark.read.text(path).select(F.col("value").alias("body"))
    m = F.from_json(F.col("body"), "map<string,string>")
    recs = records.select("body", m.alias("m")).where(F.col("m").isNotNull())
    rid = F.coalesce(F.element_at("m", F.lit("route_id")), F.element_at("m", F.lit("RouteID")))
    return recs.select(rid.alias("route_id"), "body")
