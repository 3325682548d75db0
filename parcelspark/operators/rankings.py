"""Top-k reports. The limit is the feature here: each report lists the k best entries.

Groups are aggregated map-side first; the k entries are then taken with a
bounded top-k (TakeOrderedAndProject) and ranked among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import count_on_time, delivery_days, is_late, pct_r2, rows
from parcelspark.session import shared_dir


def rank_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows by ``order`` (a total order), with rank 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_cities_on_time(shipments: DataFrame, k: int = 5) -> DataFrame:
    """Cities with the highest rounded on-time %, with their order counts."""
    g = (shipments.where(F.col("destination_city").isNotNull())
         .groupBy(F.col("destination_city").alias("city"))
         .agg(pct_r2(count_on_time(), rows()).alias("on_time_pct"), rows().alias("orders")))
    return rank_top(g, k, [F.col("on_time_pct").desc(), F.col("city")]).select("rank", "city", "on_time_pct", "orders")


def costliest_cities(shipments: DataFrame, k: int = 3) -> DataFrame:
    """Cities with the highest mean delivery cost."""
    g = (shipments.where(F.col("destination_city").isNotNull() & F.col("delivery_cost").isNotNull())
         .groupBy(F.col("destination_city").alias("city"))
         .agg(F.avg(F.col("delivery_cost").cast("decimal(18,8)")).cast("double").alias("avg_cost")))
    return rank_top(g, k, [F.col("avg_cost").desc(), F.col("city")]).select("rank", "city", "avg_cost")


def late_deliveries(shipments: DataFrame, k: int = 5) -> DataFrame:
    """Count of late orders and the first k late orders by order_id."""
    late = shipments.where(is_late())
    count = late.agg(rows().alias("late_count"))
    first = rank_top(late.select("order_id", "carrier", "delivery_status",
                                 delivery_days().alias("delivery_days_actual")),
                     k, [F.col("order_id"), F.col("carrier"), F.col("delivery_days_actual")])
    return (first.crossJoin(F.broadcast(count))
            .select("rank", "late_count", "order_id", "carrier", "delivery_status", "delivery_days_actual"))


def value_frequencies(df: DataFrame, column: str = "destination_city", k: int = 10) -> DataFrame:
    """The k most frequent non-null values of a column with counts and shares of all non-null rows."""
    v = df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
    g = v.groupBy("value").agg(rows().alias("count"))
    total = v.agg(rows().alias("_total"))
    top = rank_top(g, k, [F.col("count").desc(), F.col("value")])
    return (top.crossJoin(F.broadcast(total))
            .select("rank", "value", "count", (F.col("count") / F.col("_total")).alias("share")))


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add ``name``, the place of each row in a sorted table, from 1.

    The table is sorted in ranges, one for each task, and only their sizes are added
    up, so no task sees all rows.
    """
    shared_dir(df.sparkSession)
    parts = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33)
    starts, before = [], 0
    for number, n in sorted(tuple(r) for r in parts.groupBy(part).count().collect()):
        starts += [F.lit(number), F.lit(before)]
        before += n
    start = F.create_map(*starts)[part] if starts else F.lit(0)
    return parts.withColumn(name, (start + F.col("_row").bitwiseAND(2**33 - 1) + 1).cast("long")).drop("_row")
