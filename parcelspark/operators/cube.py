"""Daily totals that reports of any date range and city can be worked out from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import MONEY, count_on_time, delivery_days, is_late, rows

KEYS = ("order_date", "destination_city", "carrier", "is_prime_member")
TOTALS = ("orders", "on_time_orders", "late_orders", "cost_orders", "cost_total", "costly_orders", "days_orders", "days_total")


def _sum(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def delivery_cube(shipments: DataFrame, costly: float = 10.0) -> DataFrame:
    """Orders, punctuality, cost and delivery days for each day, city, carrier and membership that occurs.

    Every total adds up over any set of rows: means are kept as a sum and a count.
    Costs are summed exactly. Null is a key value like any other, and sums over
    nothing are 0.
    """
    days = delivery_days()
    return shipments.groupBy(*KEYS).agg(
        rows().alias("orders"), count_on_time().alias("on_time_orders"), F.count_if(is_late()).alias("late_orders"),
        F.count("delivery_cost").alias("cost_orders"), _sum(F.col("delivery_cost").cast(MONEY)).cast("double").alias("cost_total"),
        F.count_if(F.col("delivery_cost") > costly).alias("costly_orders"),
        F.count(days).alias("days_orders"), _sum(days).cast("long").alias("days_total"))


def cube_summary(cube: DataFrame, *by: str) -> DataFrame:
    """Orders, on-time rate, mean cost and mean delivery days from the totals, overall or for each value of some keys."""
    t = cube.groupBy(*by).agg(*(_sum(c).alias(c) for c in TOTALS))
    return t.select(*by, "orders", F.try_divide(F.col("on_time_orders") * 100.0, F.col("orders")).alias("on_time_pct"),
                    F.try_divide(F.col("cost_total"), F.col("cost_orders")).alias("mean_cost"),
                    F.try_divide(F.col("days_total"), F.col("days_orders")).alias("mean_days"))
