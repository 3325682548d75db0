"""Jobs over the shipments table: service, cost and scope reports.

Each job takes a session and the folder that holds the tables, reads what it
needs with the declared schema, and returns a lazy DataFrame; nothing runs
until the caller acts on it. Every report also takes ``date_from``, ``date_to``
and ``city``, which narrow the shipments before anything is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import metrics, shipments as ship
from parcelspark.settings import DEFAULT_AS_OF_DATE, US_HOLIDAYS_2024
from parcelspark.sources.tables import read_table


def scoped_shipments(spark: SparkSession, root: str, date_from=None, date_to=None, city: str | None = None) -> DataFrame:
    """The shipments ordered within an inclusive date range and bound for a city, each optional."""
    return ship.filter_scope(read_table(spark, root, "shipments"), date_from, date_to, city)


def carrier_scorecard(spark: SparkSession, root: str, date_from=None, date_to=None,
                      city: str | None = None) -> DataFrame:
    """Carriers ranked by on-time % per dollar of mean cost, optionally within a date range and a city."""
    df = scoped_shipments(spark, root, date_from, date_to, city)
    return metrics.carrier_scorecard(df).select(
        "carrier", "on_time_pct", "avg_cost", "order_count", "efficiency_score", "rank")


def service_level_kpis(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Members against standard customers: orders, delivery days, on-time % and the days gap."""
    return metrics.service_level_kpis(scoped_shipments(spark, root, **scope))


def delivery_days_pivot(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Orders by actual delivery days for members and standard customers."""
    return metrics.delivery_days_pivot(scoped_shipments(spark, root, **scope))


def carrier_mix(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Orders per carrier and its shares of member and standard orders."""
    return metrics.carrier_mix(scoped_shipments(spark, root, **scope)).select(
        "carrier", "orders", "member_share", "standard_share", "rank")


def cost_by_service(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Cost totals, means and counts with on-time % per service type."""
    return metrics.cost_by_service(scoped_shipments(spark, root, **scope))


def cost_per_success(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Cost per on-time delivery per service and the savings of member-level costs for standard orders."""
    return metrics.cost_per_success(scoped_shipments(spark, root, **scope))


def customer_tier_roi(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Cost and on-time % per lifetime-value tier with an on-time-per-dollar score."""
    return metrics.customer_tier_roi(scoped_shipments(spark, root, **scope))


def delivery_performance(spark: SparkSession, root: str, **scope) -> DataFrame:
    """On-time % and delivery days overall and per city, split by membership."""
    return metrics.delivery_performance(scoped_shipments(spark, root, **scope))


def cost_summary(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Headline cost figures and the cheapest carrier."""
    return metrics.cost_summary(scoped_shipments(spark, root, **scope))


def carrier_cost_comparison(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Per carrier mean cost against the overall mean."""
    return metrics.carrier_cost_comparison(scoped_shipments(spark, root, **scope))


def late_cost_penalty(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Mean cost of on-time against late orders."""
    return metrics.late_cost_penalty(scoped_shipments(spark, root, **scope))


def cost_histogram(spark: SparkSession, root: str, max_bins: int = 15, **scope) -> DataFrame:
    """Order counts in round delivery-cost bins."""
    return metrics.cost_histogram(scoped_shipments(spark, root, **scope), max_bins)


def delivery_points(spark: SparkSession, root: str, **scope) -> DataFrame:
    """Destination coordinates for mapping."""
    return ship.delivery_points(scoped_shipments(spark, root, **scope))


def relative_period_scope(spark: SparkSession, root: str, period: str = "week",
                          as_of=DEFAULT_AS_OF_DATE, **scope) -> DataFrame:
    """Shipments of yesterday, the past week or month before ``as_of``, falling back to all rows."""
    return ship.filter_relative_period(scoped_shipments(spark, root, **scope), period, as_of).select(
        "order_id", "order_date", "fell_back")


def mentioned_city_scope(spark: SparkSession, root: str,
                         text: str = "How are deliveries to Ashbury Falls doing this week?", **scope) -> DataFrame:
    """Shipments of the city named in a free-text question, or all of them when none is named."""
    return ship.filter_mentioned_city(scoped_shipments(spark, root, **scope), text).select(
        "order_id", "destination_city", "matched_city")


def calendar_features(spark: SparkSession, root: str, holidays=US_HOLIDAYS_2024, **scope) -> DataFrame:
    """Month, weekday, hour and holiday flag per order."""
    df = ship.distinct_orders(scoped_shipments(spark, root, **scope).select("order_id", "order_date"))
    return ship.calendar_features(df, holidays).select(
        "order_id", "order_month", "order_day_of_week", "order_hour_of_day", "is_us_holiday")


def price_shipments(spark: SparkSession, root: str, rates: dict | None = None, **scope) -> DataFrame:
    """Rate-card list price per order and its gap to the recorded cost; ``rates`` changes the card's values."""
    df = ship.distinct_orders(scoped_shipments(spark, root, **scope).select(
        "order_id", "carrier", "is_prime_member", "delivery_cost"))
    return ship.price_shipments(df, **(rates or {})).select("order_id", "carrier", "is_prime_member", "list_cost", "price_gap")
