"""Recent-against-history trends.

"Recent" is the latest N rows by (order_date, order_id) or the latest N
observed days. The latest rows come from a top-N (TakeOrderedAndProject, a
bounded heap per task, no global sort), and history is the whole-table total
minus the recent part, so no window ever spans the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import MONEY, count_on_time, pct, rows


def _dated(shipments: DataFrame) -> DataFrame:
    return shipments.where(F.col("order_date").isNotNull())


def _latest_rows(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.col("order_date").desc(), F.col("order_id").desc()).limit(n)


def on_time_trend(shipments: DataFrame, n: int = 30) -> DataFrame:
    """On-time % of the latest n rows against all earlier rows; no row with n or fewer rows."""
    df = _dated(shipments).select("order_date", "order_id", "delivery_status")
    recent = _latest_rows(df, n).agg(rows().alias("rn"), count_on_time().alias("ro"))
    total = df.agg(rows().alias("tn"), count_on_time().alias("to"))
    j = total.crossJoin(recent).where(F.col("tn") > n)
    r = pct(F.col("ro"), F.col("rn"))
    h = pct(F.col("to") - F.col("ro"), F.col("tn") - F.col("rn"))
    return j.select(r.alias("recent_on_time_pct"), h.alias("historical_on_time_pct"),
                    F.when(r > h, "improving").otherwise("declining").alias("direction"),
                    F.abs(r - h).alias("magnitude"))


def cost_trend(shipments: DataFrame, n: int = 30) -> DataFrame:
    """% change of mean cost, latest n rows against the rest, banded at +-5%."""
    df = _dated(shipments).select("order_date", "order_id", "delivery_cost")
    c = F.col("delivery_cost")
    recent = _latest_rows(df, n).agg(rows().alias("rn"), F.sum(c.cast(MONEY)).alias("rs"), F.count(c).alias("rc"))
    total = df.agg(rows().alias("tn"), F.sum(c.cast(MONEY)).alias("ts"), F.count(c).alias("tc"))
    j = total.crossJoin(recent).where(F.col("tn") > n)
    ra = F.try_divide(F.col("rs"), F.col("rc")).cast("double")
    ha = F.try_divide(F.coalesce(F.col("ts"), F.lit(0)) - F.coalesce(F.col("rs"), F.lit(0)),
                      F.col("tc") - F.col("rc")).cast("double")
    j = j.select(ra.alias("recent_avg_cost"), ha.alias("historical_avg_cost"))
    ha_, ra_ = F.col("historical_avg_cost"), F.col("recent_avg_cost")
    trend = F.when(ha_.isNull() | (ha_ <= 0), F.lit(0.0)).otherwise((ra_ - ha_) / ha_ * 100.0)
    j = j.withColumn("cost_trend_pct", trend)
    band = (F.when(F.col("cost_trend_pct") > 5, "rising").when(F.col("cost_trend_pct") < -5, "falling")
            .otherwise("flat"))
    return j.withColumn("band", band)


def volume_trend(shipments: DataFrame, days: int = 7, min_rows: int = 30) -> DataFrame:
    """Mean daily orders of the latest observed days against all observed days, as % change."""
    df = _dated(shipments).select("order_date")
    daily = df.groupBy("order_date").agg(rows().alias("n"))
    recent = (daily.orderBy(F.col("order_date").desc()).limit(days)
              .agg(F.avg("n").alias("recent_daily_orders")))
    total = daily.agg(F.sum("n").alias("_rows"), F.avg("n").alias("avg_daily_orders"))
    j = total.crossJoin(recent).where(F.col("_rows") > min_rows)
    return j.select(F.col("avg_daily_orders").cast("double"), F.col("recent_daily_orders").cast("double"),
                    ((F.col("recent_daily_orders") - F.col("avg_daily_orders")) / F.col("avg_daily_orders")
                     * 100.0).alias("volume_trend_pct"))


def daily_mean_cost(shipments: DataFrame) -> DataFrame:
    """Mean non-null delivery cost per observed order date (days without a cost left out)."""
    return (_dated(shipments).where(F.col("delivery_cost").isNotNull())
            .groupBy("order_date").agg(F.avg(F.col("delivery_cost").cast(MONEY)).cast("double").alias("m")))


def drift_of(daily: DataFrame, days: int = 7) -> DataFrame:
    """From (order_date, m) daily means: latest ``days`` mean against the earlier mean; one row when enough days."""
    w = Window.orderBy(F.col("order_date").desc())
    ranked = daily.withColumn("_r", F.row_number().over(w))
    a = ranked.agg(F.count(F.lit(1)).alias("_days"),
                   F.avg(F.when(F.col("_r") <= days, F.col("m"))).alias("recent_mean"),
                   F.avg(F.when(F.col("_r") > days, F.col("m"))).alias("earlier_mean"))
    a = a.where(F.col("_days") > days)
    return a.select("recent_mean", "earlier_mean",
                    (F.col("recent_mean") - F.col("earlier_mean")).alias("drift"))


def daily_cost_drift(shipments: DataFrame, days: int = 7, threshold: float = 0.5) -> DataFrame:
    """Whether the latest 7 daily mean costs exceed the earlier daily means by more than ``threshold``.

    The daily table holds one row per observed day, so ranking it is small.
    """
    d = drift_of(daily_mean_cost(shipments), days)
    return d.withColumn("flagged", F.col("drift") > threshold)
