"""Customers with late deliveries, in the order in which service staff should turn to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import is_late, rows
from parcelspark.operators.rankings import numbered
from parcelspark.operators.shipments import distinct_orders

TIERS = ("High", "Medium", "Low")


def late_customer_priority(shipments: DataFrame) -> DataFrame:
    """Every customer with a late order: tier, orders, days late and a gapless priority.

    The most valuable tier comes first, then the most days late, then the smaller
    id. A customer's tier is that of the newest order that has one. One business
    customer with very many orders is summed up in partial aggregates.
    """
    orders = distinct_orders(shipments.select(
        "order_id", "customer_id", "order_date", "delivery_status", "expected_delivery_date", "actual_delivery_date",
        F.col("customer_lifetime_value_tier").alias("tier")))
    days = F.when(is_late(), F.coalesce(F.datediff("actual_delivery_date", "expected_delivery_date"), F.lit(0)))
    found = orders.groupBy("customer_id").agg(
        F.max_by("tier", F.when(F.col("tier").isNotNull(), F.struct("order_date", "order_id"))).alias("tier"),
        rows().alias("orders"), F.count_if(is_late()).alias("late_orders"), F.sum(days).alias("days_late"),
        F.max(days).cast("int").alias("worst_days_late")).where("late_orders > 0")
    tier = F.coalesce(F.array_position(F.array(*map(F.lit, TIERS)), F.col("tier")), F.lit(0))
    first = F.when(tier > 0, tier).otherwise(len(TIERS) + 1)
    return numbered(found, "priority", first, F.desc("days_late"), F.asc("customer_id"))
