"""Jobs over driven routes (route operations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.operators import metrics
from parcelspark.sources.tables import read_table


def _routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_ops")


def route_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet means per route and the share of High-scored routes."""
    return metrics.route_kpis(_routes(spark, root))


def route_score_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per route score: count and rounded means."""
    return metrics.route_score_profile(_routes(spark, root))


def route_savings(spark: SparkSession, root: str) -> DataFrame:
    """Km and hours Low routes would save at High-route means."""
    return metrics.route_savings(_routes(spark, root))


def route_histograms(spark: SparkSession, root: str, max_bins: int = 15) -> DataFrame:
    """Route counts per score in shared distance and duration bins."""
    return metrics.route_histograms(_routes(spark, root), max_bins)


def dedupe_routes(spark: SparkSession, root: str, order_by: list[str] | None = None) -> DataFrame:
    """One row per route id, the first by ``order_by`` (default all columns)."""
    return metrics.dedupe_routes(_routes(spark, root), order_by)


def station_route_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly route performance per station, with the change from its month before."""
    return metrics.station_route_history(_routes(spark, root))
