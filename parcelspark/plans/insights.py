"""Jobs over shipments: trends, top-k reports, findings and profiles.

Each also takes ``date_from``, ``date_to`` and ``city``, which narrow the
shipments before anything is computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import cube, customers, delays, findings, profiling, rankings, trends
from parcelspark.plans.ingest import _out
from parcelspark.plans.service import scoped_shipments
from parcelspark.sources.tables import read_optional_table, read_table, write_table


def on_time_trend(spark: SparkSession, root: str, n: int = 30, **scope) -> DataFrame:
    """On-time % of the latest n orders against all earlier ones."""
    return trends.on_time_trend(scoped_shipments(spark, root, **scope), n)


def volume_trend(spark: SparkSession, root: str, days: int = 7, **scope) -> DataFrame:
    """Mean daily orders of the latest observed days against all observed days."""
    return trends.volume_trend(scoped_shipments(spark, root, **scope), days)


def cost_trend(spark: SparkSession, root: str, n: int = 30, **scope) -> DataFrame:
    """Mean cost of the latest n orders against all earlier ones, banded."""
    return trends.cost_trend(scoped_shipments(spark, root, **scope), n)


def daily_cost_drift(spark: SparkSession, root: str, days: int = 7, **scope) -> DataFrame:
    """Whether recent daily mean costs drift above the earlier daily means."""
    return trends.daily_cost_drift(scoped_shipments(spark, root, **scope), days)


def top_cities_on_time(spark: SparkSession, root: str, k: int = 5, **scope) -> DataFrame:
    """The k cities with the best on-time %."""
    return rankings.top_cities_on_time(scoped_shipments(spark, root, **scope), k)


def costliest_cities(spark: SparkSession, root: str, k: int = 3, **scope) -> DataFrame:
    """The k cities with the highest mean delivery cost."""
    return rankings.costliest_cities(scoped_shipments(spark, root, **scope), k)


def late_deliveries(spark: SparkSession, root: str, k: int = 5, **scope) -> DataFrame:
    """Late order count and the first k late orders."""
    return rankings.late_deliveries(scoped_shipments(spark, root, **scope), k)


def value_frequencies(spark: SparkSession, root: str, column: str = "destination_city", k: int = 10, **scope) -> DataFrame:
    """The k most frequent values of a shipments column."""
    return rankings.value_frequencies(scoped_shipments(spark, root, **scope), column, k)


def performance_alerts(spark: SparkSession, root: str, city: str | None = None, **scope) -> DataFrame:
    """Service alerts: overall on-time rate, expensive carrier, worst city."""
    return findings.performance_alerts(scoped_shipments(spark, root, **scope), city)


def bottlenecks(spark: SparkSession, root: str, **scope) -> DataFrame:
    """The carrier with most late orders and the worst city."""
    return findings.bottlenecks(scoped_shipments(spark, root, **scope))


def cost_opportunities(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Carrier switch, expensive orders and member cost gap findings."""
    return findings.cost_opportunities(scoped_shipments(spark, root, **scope))


def dispatch_cost_findings(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Expensive carrier, expensive city, member cost gap and daily cost drift findings."""
    return findings.dispatch_cost_findings(scoped_shipments(spark, root, **scope))


def savings_levers(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Carrier gap, member expansion, low volume and costliest cities."""
    return findings.savings_levers(scoped_shipments(spark, root, **scope))


def data_quality_report(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Null counts, types, repeated rows and a quality score for shipments."""
    return profiling.data_quality_report(scoped_shipments(spark, root, **scope))


def numeric_profile(spark: SparkSession, root: str, by: str | None = None,
                    cols: Sequence[str] = profiling.DEFAULT_PROFILE_COLUMNS, **scope) -> DataFrame:
    """Exact numeric summaries of shipment columns."""
    return profiling.numeric_profile(scoped_shipments(spark, root, **scope), cols, by)


def numeric_profile_approx(spark: SparkSession, root: str, by: str | None = None,
                           cols: Sequence[str] = profiling.DEFAULT_PROFILE_COLUMNS, **scope) -> DataFrame:
    """Numeric summaries with sketch quartiles for large tables."""
    return profiling.numeric_profile_approx(scoped_shipments(spark, root, **scope), cols, by)


def scope_domain(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Date range and sorted distinct cities of shipments."""
    return profiling.scope_domain(scoped_shipments(spark, root, **scope))


def delivery_report_cube(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily totals per city, carrier and membership, stored by month.

    Filters on ``month`` (the first day, null for orders without a date) skip whole
    folders of the stored table; ``cube.cube_summary`` works reports out from its rows.
    """
    found = cube.delivery_cube(read_table(spark, root, "shipments"))
    path = write_table(found.withColumn("month", F.trunc("order_date", "MM")), _out(spark, out_dir, "delivery_report_cube"), ["month"])
    return spark.read.parquet(path).select(*found.columns)


def late_customer_priority(spark: SparkSession, root: str) -> DataFrame:
    """All customers with late orders, those first to whom service staff should turn first."""
    return customers.late_customer_priority(read_table(spark, root, "shipments"))


def weather_delay_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many more orders arrive late, per city and kind of weather alert."""
    return delays.weather_delay_impact(read_table(spark, root, "shipments"), read_optional_table(spark, root, "weather_alerts"))
