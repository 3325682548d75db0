"""Ingestion jobs: type, clean and enrich the raw tables and store the results.

Stored tables go under ``out_dir`` when given, else under the session's
shared checkpoint folder. Each store replaces what an earlier run of the same
job wrote there, and the job returns the stored table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import enrich, placement, purchases, shipments as ship
from parcelspark.session import shared_dir
from parcelspark.sources import schemas
from parcelspark.sources.ranges import read_csv, read_json_members
from parcelspark.sources.tables import read_table, write_table

LOADED_SHIPMENTS = (
    schemas.SHIPMENTS + ", delivery_outcome string, delivery_days_actual int"
)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else shared_dir(spark, "tables", name)


def load_shipments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed shipments: one row per order, delivery outcome and days added, stored partitioned by order date."""
    df = ship.derive_delivery_outcome(ship.distinct_orders(read_table(spark, root, "shipments")))
    path = write_table(df, _out(spark, out_dir, "shipments"), partition_by=["order_date"])
    stored = spark.read.schema(schemas.struct(LOADED_SHIPMENTS)).parquet(path)
    return stored.select(*schemas.struct(LOADED_SHIPMENTS).fieldNames())


def clean_purchase_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned purchase lines of US states and DC, stored as the purchases table."""
    df = purchases.clean_purchases(read_table(spark, root, "purchases_raw"))
    path = write_table(df, _out(spark, out_dir, "purchases"))
    return spark.read.parquet(path).select(*df.columns)


def enrich_shipment_zips(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Shipments with destination city and state replaced by the zip-code lookup, stored, with the
    unmapped-order audit stored beside it."""
    s = read_table(spark, root, "shipments")
    zips = read_table(spark, root, "zip_codes")
    write_table(enrich.unmapped_zip_audit(s, zips), _out(spark, out_dir, "shipments_by_zip_audit"))
    df = enrich.enrich_zip(s, zips)
    path = write_table(df, _out(spark, out_dir, "shipments_by_zip"))
    return spark.read.parquet(path).select(*s.columns)


def unmapped_zip_audit(spark: SparkSession, root: str) -> DataFrame:
    """Shipments whose zip finds no city, against all shipments."""
    return enrich.unmapped_zip_audit(read_table(spark, root, "shipments"), read_table(spark, root, "zip_codes"))


def nearest_facility(spark: SparkSession, root: str) -> DataFrame:
    """Nearest fulfilment centre and distance per order."""
    s = ship.distinct_orders(read_table(spark, root, "shipments").select(
        "order_id", "destination_latitude", "destination_longitude"))
    out = enrich.nearest_facility(s, read_table(spark, root, "facilities"))
    return out.select("order_id", "fc_id", "fc_lat", "fc_lon", "distance_km")


def facility_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Orders and mean distance per nearest centre, orders beyond 500 km and a coverage flag."""
    return enrich.facility_coverage(read_table(spark, root, "shipments"), read_table(spark, root, "facilities"))


def _purchases(spark: SparkSession, root: str, keep_raw_title: bool = False) -> DataFrame:
    return purchases.clean_purchases(read_table(spark, root, "purchases_raw"), keep_raw_title=keep_raw_title)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue per calendar month, empty months as 0."""
    return purchases.monthly_sales(_purchases(spark, root))


def category_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly purchase spending per product category, with buyers and the category's share."""
    raw = read_table(spark, root, "purchases_raw")
    return purchases.category_sales_trend(purchases.clean_purchases(raw, keep=("survey_response_id",)))


def facility_placement(spark: SparkSession, root: str) -> DataFrame:
    """Every served city as the site of one more fulfilment centre, the best first by km saved."""
    return placement.facility_placement(read_table(spark, root, "shipments"), read_table(spark, root, "facilities"),
                                        read_table(spark, root, "cities"))


def product_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and quantity per product code."""
    return purchases.product_profiles(_purchases(spark, root))


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k titles with the highest purchase revenue."""
    return purchases.top_products(_purchases(spark, root, keep_raw_title=True), k)


def revenue_weights(spark: SparkSession, root: str) -> DataFrame:
    """Top product codes and states by revenue, weighted within the top group."""
    return purchases.revenue_weights(_purchases(spark, root))


def ingest_purchase_files(spark: SparkSession, files: str | list[str], out_dir: str | None = None) -> DataFrame:
    """Purchase history from exported CSV files, cleaned and stored as the purchases table.

    A file that is missing or can't be read is an error, and the stored table stays
    as it was: it is replaced only once all files are read.
    """
    shared_dir(spark)
    clean = purchases.clean_purchases(read_csv(spark, files, schemas.struct(schemas.PURCHASES_RAW).fieldNames())).checkpoint()
    return spark.read.parquet(write_table(clean, _out(spark, out_dir, "purchases"))).select(*clean.columns)


def ingest_route_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Route, package and travel-time documents from JSON files keyed by route id, stored as the documents table.

    The files lie in ``<folder>/source=<source>/kind=<kind>/``, any number in each.
    Bodies keep their text as written. Of several documents for one source, kind
    and route id, the smallest by byte order is taken. Files that aren't one whole
    JSON object give no rows and are listed in a table beside the documents.
    """
    members = read_json_members(spark, folder)
    write_table(members.where("key is null").select("path"), _out(spark, out_dir, "route_documents_unreadable"))
    place = [F.regexp_extract("path", f"/{part}=([^/]+)/", 1).alias(part) for part in ("source", "kind")]
    found = (members.where("key is not null").select(*place, F.col("key").alias("route_id"), "value")
             .groupBy("source", "kind", "route_id").agg(F.min("value").alias("body")))
    return spark.read.parquet(write_table(found, _out(spark, out_dir, "route_documents"))).select(*found.columns)
