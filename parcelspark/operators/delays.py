"""How weather alerts and late deliveries go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import is_late, rows
from parcelspark.operators.enrich import bounded_broadcast
from parcelspark.operators.feed_history import day_of
from parcelspark.operators.shipments import distinct_orders


def weather_delay_impact(shipments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per city and kind of alert: orders that an alert met while they were due, the others, and how many more were late.

    An alert meets an order when it is in force on a day from the order to the
    promised delivery. Orders are first counted by city and both days, and alerts
    reduced to the days they cover, so the comparison doesn't grow with the orders.
    """
    orders = distinct_orders(shipments.select("order_id", "order_date", "expected_delivery_date", "destination_city",
                                              "delivery_status")).dropna()
    counts = orders.groupBy(F.col("destination_city").alias("city"), F.unix_date("order_date").alias("ordered"),
                            F.unix_date("expected_delivery_date").alias("due")).agg(
        rows().alias("n"), F.count_if(is_late()).alias("late"))
    spans = (alerts.where((F.col("start_ts") <= F.col("end_ts")) & F.col("city").isNotNull())
             .select("city", "event", day_of(F.col("start_ts")).alias("first"), day_of(F.col("end_ts")).alias("last")).distinct())
    met = (counts.join(bounded_broadcast(spans), "city").where("first <= due and last >= ordered")
           .select("city", "event", "ordered", "due", "n", "late").distinct()
           .groupBy("city", "event").agg(F.sum("n").alias("met_orders"), F.sum("late").alias("met_late")))
    all_orders = counts.groupBy("city").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    found = (spans.select("city", "event").distinct().join(all_orders, "city", "left")
             .join(met, ["city", "event"], "left").fillna(0))
    others, late = F.col("n") - F.col("met_orders"), F.col("late") - F.col("met_late")
    return found.select("city", "event", "met_orders", "met_late", others.alias("other_orders"), late.alias("other_late"), (
        F.col("met_late") - F.try_divide(F.col("met_orders") * late, others)).alias("extra_late"))
