"""Row-level shipment operators: typing, outcome, scoping filters and simple derivations."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import delivery_days
from parcelspark.settings import DEFAULT_AS_OF_DATE, OWN_CARRIER, US_HOLIDAYS_2024


def derive_delivery_outcome(shipments: DataFrame) -> DataFrame:
    """Add delivery_outcome ('Early', 'On-Time', 'Late' against the expected date) and delivery_days_actual."""
    actual, expected = F.col("actual_delivery_date"), F.col("expected_delivery_date")
    outcome = (F.when(actual < expected, "Early")
               .when(actual == expected, "On-Time")
               .when(actual > expected, "Late"))
    return shipments.withColumn("delivery_outcome", outcome).withColumn(
        "delivery_days_actual", delivery_days())


def distinct_orders(shipments: DataFrame) -> DataFrame:
    """One row per order_id; rows that repeat an order_id are copies and collapse to one."""
    return shipments.distinct()


def filter_scope(shipments: DataFrame, date_from=None, date_to=None, city: str | None = None) -> DataFrame:
    """Inclusive order_date range and exact destination city, each optional.

    A null order date fails any given bound. The predicates are on bare columns
    so they reach the Parquet scan.
    """
    out = shipments
    if date_from is not None:
        out = out.where(F.col("order_date") >= F.lit(_as_date(date_from)))
    if date_to is not None:
        out = out.where(F.col("order_date") <= F.lit(_as_date(date_to)))
    if city is not None:
        out = out.where(F.col("destination_city") == F.lit(city))
    return out


def _as_date(d):
    if isinstance(d, str):
        return _dt.date.fromisoformat(d)
    if isinstance(d, _dt.datetime):
        return d.date()
    return d


PERIODS = ("yesterday", "week", "month", "all")


def filter_relative_period(shipments: DataFrame, period: str = "all",
                           as_of: _dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Keep yesterday, the past week or the past month before ``as_of``; all rows when that is empty.

    Adds ``fell_back``. The number of matching rows is a one-row aggregate that
    is broadcast back to every row, so no rows pass through the driver.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    if period == "all":
        return shipments.withColumn("fell_back", F.lit(False))
    day = F.lit(_as_date(as_of))
    d = F.col("order_date")
    pred = {
        "yesterday": d == F.date_sub(day, 1),
        "week": d >= F.date_sub(day, 7),
        "month": d >= F.date_sub(day, 30),
    }[period]
    pred = F.coalesce(pred, F.lit(False))
    matched = shipments.agg(F.count_if(pred).alias("_matched"))
    joined = shipments.crossJoin(F.broadcast(matched))
    fell_back = F.col("_matched") == 0
    return joined.where(pred | fell_back).withColumn("fell_back", fell_back).drop("_matched")


def filter_mentioned_city(shipments: DataFrame, text: str) -> DataFrame:
    """Keep the destination city named in ``text`` (lower-cased substring match); all rows when none is named.

    When several cities match, the one on the row with the smallest order_id
    wins. Adds ``matched_city``.
    """
    city = F.col("destination_city")
    hit = F.lit((text or "").lower()).contains(F.lower(city))
    chosen = (shipments.where(city.isNotNull() & hit)
              .agg(F.min_by(city, F.col("order_id")).alias("matched_city")))
    joined = shipments.crossJoin(F.broadcast(chosen))
    keep = F.col("matched_city").isNull() | (city == F.col("matched_city"))
    return joined.where(keep)


def delivery_points(shipments: DataFrame) -> DataFrame:
    """Destination coordinates for mapping, leaving out rows that lack either coordinate."""
    return (shipments
            .where(F.col("destination_latitude").isNotNull() & F.col("destination_longitude").isNotNull())
            .select(F.col("destination_latitude").alias("lat"), F.col("destination_longitude").alias("lon")))


def calendar_features(shipments: DataFrame, holidays: Sequence[str] = US_HOLIDAYS_2024,
                      date_col: str = "order_date") -> DataFrame:
    """Month, weekday (Monday 0), hour (0 for a date) and a 0/1 holiday flag of the order date."""
    d = F.col(date_col)
    days = [F.lit(_as_date(h)) for h in holidays]
    present = d.isNotNull()
    return (shipments
            .withColumn("order_month", F.month(d))
            .withColumn("order_day_of_week", F.weekday(d))
            .withColumn("order_hour_of_day", F.when(present, F.lit(0)))
            .withColumn("is_us_holiday", F.when(present, d.isin(*days).cast("int"))))


def price_shipments(shipments: DataFrame, own_carrier: str = OWN_CARRIER, own_rate: float = 5.0,
                    other_rate: float = 4.0, member_premium: float = 1.2) -> DataFrame:
    """List price from a rate card: own fleet or other carrier, times a member premium, to 2 places."""
    base = F.when(F.col("carrier") == F.lit(own_carrier), F.lit(own_rate)).otherwise(F.lit(other_rate))
    member = F.coalesce(F.col("is_prime_member"), F.lit(False))
    raw = F.when(member, base * F.lit(member_premium)).otherwise(base)
    list_cost = F.round(raw.cast("decimal(20,10)"), 2).cast("double")
    return (shipments
            .withColumn("list_cost", list_cost)
            .withColumn("price_gap", F.col("delivery_cost") - F.col("list_cost")))
