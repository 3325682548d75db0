"""Service, cost and route aggregates.

Every aggregate here plans as a partial aggregate before the shuffle and a
final aggregate after it, so a hot key (the in-house carrier, a large city)
is combined map-side and never lands whole in one task. Rankings are taken
over the aggregated rows, whose count is bounded by the number of distinct
carriers, cities or tiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.bins import bin_bounds, bin_index, edge
from parcelspark.functions.columns import (
    MONEY, count_on_time, delivery_days, r2_dec, is_late, is_on_time, money_mean_r2, money_sum_r2,
    pct, pct_r2, r2, rows,
)



def member() -> F.Column:
    return F.col("is_prime_member") == F.lit(True)


def standard() -> F.Column:
    return F.col("is_prime_member") == F.lit(False)


def _rank(order: list) -> F.Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def carrier_scorecard(shipments: DataFrame) -> DataFrame:
    """Per carrier: on-time %, mean cost, orders, and on-time % per dollar, ranked best first."""
    g = (shipments.where(F.col("carrier").isNotNull()).groupBy("carrier")
         .agg(pct_r2(count_on_time(), rows()).alias("on_time_pct"),
              money_mean_r2("delivery_cost").alias("avg_cost"),
              rows().alias("order_count")))
    return finish_scorecard(g)


def finish_scorecard(g: DataFrame) -> DataFrame:
    """Efficiency score and rank from per-carrier rounded on-time % and mean cost."""
    eff = (F.when(F.col("avg_cost").isNull(), F.lit(None).cast("double"))
           .when(F.col("avg_cost") == 0, F.lit(0.0))
           .otherwise(r2(F.col("on_time_pct") / F.col("avg_cost"))))
    g = g.withColumn("efficiency_score", eff)
    return g.withColumn("rank", _rank([F.col("efficiency_score").desc_nulls_last(), F.col("carrier")]))


def service_level_kpis(shipments: DataFrame) -> DataFrame:
    """Members against standard customers: orders, mean delivery days, on-time %, days gap."""
    days = delivery_days()
    out = shipments.agg(
        rows().alias("total_orders"),
        F.count_if(member()).alias("member_orders"),
        F.avg(F.when(member(), days)).alias("member_avg_days"),
        F.avg(F.when(standard(), days)).alias("standard_avg_days"),
        pct(F.count_if(member() & is_on_time()), F.count_if(member())).alias("member_on_time_pct"),
        pct(F.count_if(standard() & is_on_time()), F.count_if(standard())).alias("standard_on_time_pct"),
    )
    return out.withColumn("days_gap", F.col("standard_avg_days") - F.col("member_avg_days"))


def delivery_days_pivot(shipments: DataFrame) -> DataFrame:
    """Orders by actual delivery days, members and standard customers side by side."""
    days = delivery_days()
    return (shipments.where(days.isNotNull() & F.col("is_prime_member").isNotNull())
            .groupBy(days.alias("delivery_days"))
            .agg(F.count_if(member()).alias("prime"), F.count_if(standard()).alias("standard")))


def carrier_mix(shipments: DataFrame) -> DataFrame:
    """Orders per carrier and its share of member and of standard orders."""
    g = (shipments.where(F.col("carrier").isNotNull()).groupBy("carrier")
         .agg(rows().alias("orders"), F.count_if(member()).alias("_m"), F.count_if(standard()).alias("_s")))
    total = Window.partitionBy()
    return (g.withColumn("member_share", F.try_divide(F.col("_m").cast("double"), F.sum("_m").over(total)))
            .withColumn("standard_share", F.try_divide(F.col("_s").cast("double"), F.sum("_s").over(total)))
            .withColumn("rank", _rank([F.col("orders").desc(), F.col("carrier")]))
            .drop("_m", "_s"))


def _service_measures(prefix: str, cond) -> list:
    cost = F.col("delivery_cost")
    return [
        F.count_if(cond).alias(f"{prefix}_rows"),
        F.coalesce(r2_dec(F.sum(F.when(cond, cost.cast(MONEY)))), F.lit(0.0)).alias(f"{prefix}_total"),
        r2_dec(F.avg(F.when(cond, cost.cast(MONEY)))).alias(f"{prefix}_avg"),
        F.count(F.when(cond, cost)).alias(f"{prefix}_count"),
        pct_r2(F.count_if(cond & is_on_time()), F.count_if(cond)).alias(f"{prefix}_on_time"),
    ]


def cost_by_service(shipments: DataFrame) -> DataFrame:
    """Per membership flag: total, mean and count of delivery cost, and on-time %."""
    return (shipments.where(F.col("is_prime_member").isNotNull()).groupBy("is_prime_member")
            .agg(F.coalesce(money_sum_r2("delivery_cost"), F.lit(0.0)).alias("total_cost"),
                 money_mean_r2("delivery_cost").alias("avg_cost"),
                 F.count("delivery_cost").alias("cost_count"),
                 pct_r2(count_on_time(), rows()).alias("on_time_pct")))


def cost_per_success(shipments: DataFrame) -> DataFrame:
    """Cost per on-time delivery per service, and savings if standard orders cost what member orders do.

    One pass of conditional aggregates; one row only when both services have rows.
    """
    a = shipments.agg(*_service_measures("m", member()), *_service_measures("s", standard()))

    def cps(p):
        divisor = F.col(f"{p}_count") * F.col(f"{p}_on_time") / 100.0
        return F.when(divisor != 0, F.col(f"{p}_total") / divisor)

    gap = (F.col("s_avg") - F.col("m_avg")) * F.col("s_count")
    return (a.where((F.col("m_rows") > 0) & (F.col("s_rows") > 0))
            .select(cps("m").alias("member_cost_per_success"),
                    cps("s").alias("standard_cost_per_success"),
                    F.coalesce(F.when(gap > 0, gap), F.lit(0.0)).alias("potential_savings")))


def customer_tier_roi(shipments: DataFrame) -> DataFrame:
    """Per lifetime-value tier: cost figures, on-time %, and on-time % per dollar."""
    g = (shipments.where(F.col("customer_lifetime_value_tier").isNotNull())
         .groupBy(F.col("customer_lifetime_value_tier").alias("tier"))
         .agg(money_mean_r2("delivery_cost").alias("avg_cost"),
              F.coalesce(money_sum_r2("delivery_cost"), F.lit(0.0)).alias("total_cost"),
              F.count("delivery_cost").alias("cost_count"),
              pct_r2(count_on_time(), rows()).alias("on_time_pct")))
    return g.withColumn("roi_score", F.when(F.col("avg_cost") != 0, F.col("on_time_pct") / F.col("avg_cost")))


def with_total(levels: DataFrame, key: str) -> DataFrame:
    """The rows of a rollup by ``key``, with a total also for an empty table: 0 orders, the rest null.

    ``levels`` has ``_g``, which is 1 for the total, and ``orders`` before its other figures.
    """
    none = levels.sparkSession.range(1).select(F.lit(1).cast("tinyint").alias("_g"), F.lit(0).cast("long").alias("orders"))
    figures = F.struct(*(c for c in levels.columns if c not in ("_g", key)))
    return (levels.unionByName(none, allowMissingColumns=True).groupBy("_g", key)
            .agg(F.max(figures).alias("_figures")).select("_g", key, "_figures.*"))


def delivery_performance(shipments: DataFrame) -> DataFrame:
    """On-time % and mean delivery days overall and per city, each also split by membership.

    One rollup pass gives both levels.
    """
    days = delivery_days()
    g = (shipments.rollup("destination_city")
         .agg(F.grouping("destination_city").alias("_g"),
              rows().alias("orders"),
              pct(count_on_time(), rows()).alias("on_time_pct"),
              F.avg(days).alias("avg_days"),
              pct(F.count_if(member() & is_on_time()), F.count_if(member())).alias("member_on_time_pct"),
              pct(F.count_if(standard() & is_on_time()), F.count_if(standard())).alias("standard_on_time_pct")))
    g = with_total(g.where((F.col("_g") == 1) | F.col("destination_city").isNotNull()), "destination_city")
    return g.select(F.when(F.col("_g") == 1, "overall").otherwise("city").alias("level"),
                    F.col("destination_city").alias("city"),
                    "orders", "on_time_pct", "avg_days", "member_on_time_pct", "standard_on_time_pct")


def _per_carrier_cost(shipments: DataFrame) -> DataFrame:
    """Per carrier (null carrier kept as its own group) partial cost sums; small, one row per carrier."""
    cost = F.col("delivery_cost")
    return shipments.groupBy("carrier").agg(
        F.sum(cost.cast(MONEY)).alias("_sum"),
        F.sum(cost).alias("_dsum"),
        F.count(cost).alias("_n"),
        F.min(cost).alias("_min"),
        F.max(cost).alias("_max"),
        rows().alias("_rows"),
        F.count_if(cost > 10).alias("_high"),
        count_on_time().alias("_on_time"),
    )


def cost_summary(shipments: DataFrame) -> DataFrame:
    """Total, mean, extremes and share of orders over 10, plus the cheapest carrier by mean cost."""
    g = _per_carrier_cost(shipments)
    mean = F.col("_sum") / F.col("_n")
    cheapest = F.min(F.when(F.col("carrier").isNotNull() & (F.col("_n") > 0),
                            F.struct(mean.cast("double").alias("m"), F.col("carrier").alias("c"))))
    total_rows = F.coalesce(F.sum("_rows"), F.lit(0))
    out = g.agg(
        F.coalesce(F.sum("_sum").cast("double"), F.lit(0.0)).alias("total_cost"),
        (F.sum("_sum") / F.sum("_n")).cast("double").alias("avg_cost"),
        F.min("_min").alias("min_cost"),
        F.max("_max").alias("max_cost"),
        F.when(total_rows > 0, F.sum("_high") * 100.0 / total_rows).otherwise(F.lit(0.0)).alias("high_cost_pct"),
        cheapest.alias("_c"),
    )
    return out.select("total_cost", "avg_cost", "min_cost", "max_cost", "high_cost_pct",
                      F.col("_c.c").alias("cheapest_carrier"), F.col("_c.m").alias("cheapest_carrier_cost"))


def carrier_cost_comparison(shipments: DataFrame) -> DataFrame:
    """Per carrier mean cost, cost count and on-time %, marking carriers at or below the overall mean."""
    g = _per_carrier_cost(shipments)
    overall = g.agg((F.sum("_sum") / F.sum("_n")).cast("double").alias("_overall"))
    c = g.where(F.col("carrier").isNotNull()).crossJoin(F.broadcast(overall))
    avg_cost = r2_dec(F.col("_sum") / F.col("_n"))
    c = c.select("carrier", avg_cost.alias("avg_cost"), F.col("_n").alias("cost_count"),
                 pct_r2(F.col("_on_time"), F.col("_rows")).alias("on_time_pct"), "_overall")
    c = c.withColumn("at_or_below_average",
                     F.when(F.col("avg_cost").isNotNull(), F.col("avg_cost") <= F.col("_overall")))
    return (c.withColumn("rank", _rank([F.col("avg_cost").asc_nulls_last(), F.col("carrier")]))
            .drop("_overall"))


def late_cost_penalty(shipments: DataFrame) -> DataFrame:
    """Mean cost of on-time and of late orders, and the extra cost of lateness when positive."""
    cost = F.col("delivery_cost")
    a = shipments.agg(F.avg(F.when(is_on_time(), cost)).alias("on_time_avg_cost"),
                      F.avg(F.when(is_late(), cost)).alias("late_avg_cost"))
    diff = F.col("late_avg_cost") - F.col("on_time_avg_cost")
    return a.withColumn("late_premium", F.when(diff > 0, diff))


def histogram(df: DataFrame, value: str, max_bins: int = 15, by: list[str] | None = None,
              count_name: str = "orders") -> DataFrame:
    """Counts in equal-width round bins of ``value``, per group in ``by``; empty bins give 0.

    The bounds are a small aggregate broadcast back to the rows; rows are then
    binned in place and counted with a partial aggregate.
    """
    by = by or []
    vals = df.where(F.col(value).isNotNull())
    bounds = bin_bounds(vals, value, max_bins, by=by)
    keys = list(by)
    binned = (vals.join(F.broadcast(bounds), on=keys, how="inner") if keys
              else vals.crossJoin(F.broadcast(bounds)))
    binned = binned.withColumn("bin_index", bin_index(F.col(value), F.col("start"), F.col("step"), F.col("bins")))
    counts = binned.groupBy(*keys, "bin_index").agg(rows().alias(count_name))
    spine = bounds.withColumn("bin_index", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    spine = spine.select(*keys, "bin_index",
                         edge(F.col("start"), F.col("step"), F.col("bin_index")).alias("bin_start"),
                         edge(F.col("start"), F.col("step"), F.col("bin_index") + 1).alias("bin_end"))
    out = spine.join(counts, on=[*keys, "bin_index"], how="left").fillna(0, subset=[count_name])
    return out.select(*keys, F.col("bin_index").cast("int"), "bin_start", "bin_end", count_name)


def cost_histogram(shipments: DataFrame, max_bins: int = 15) -> DataFrame:
    """Order counts in equal-width delivery cost bins with round edges."""
    return histogram(shipments.select("delivery_cost"), "delivery_cost", max_bins)


def route_kpis(route_ops: DataFrame) -> DataFrame:
    """Fleet means of deliveries, km and hours per route, and the % of routes scored High."""
    return route_ops.agg(
        F.avg("num_deliveries").cast("double").alias("avg_deliveries"),
        F.avg("actual_route_distance_km").alias("avg_distance_km"),
        F.avg("actual_route_duration_hours").alias("avg_duration_hours"),
        pct(F.count_if(F.col("route_score") == "High"), rows()).alias("high_pct"),
    )


def _mean_r2(c: str):
    return r2_dec(F.avg(F.col(c).cast("decimal(30,10)")))


def route_score_profile(route_ops: DataFrame) -> DataFrame:
    """Per route score: route count and rounded means of deliveries, km, hours and volume."""
    return (route_ops.where(F.col("route_score").isNotNull()).groupBy("route_score")
            .agg(F.count("num_deliveries").alias("route_count"),
                 _mean_r2("num_deliveries").alias("avg_deliveries"),
                 _mean_r2("actual_route_distance_km").alias("avg_distance_km"),
                 _mean_r2("actual_route_duration_hours").alias("avg_duration_hours"),
                 _mean_r2("total_calculated_volume_cm3").alias("avg_volume_cm3")))


def route_savings(route_ops: DataFrame) -> DataFrame:
    """Km and hours Low routes would save at High-route means, as totals; no row unless both exist."""
    low = F.col("route_score") == "Low"
    high = F.col("route_score") == "High"
    km, hrs = F.col("actual_route_distance_km"), F.col("actual_route_duration_hours")
    a = route_ops.agg(F.count_if(low).alias("low_routes"), F.count_if(high).alias("_high"),
                      F.avg(F.when(low, km)).alias("_lk"), F.avg(F.when(high, km)).alias("_hk"),
                      F.avg(F.when(low, hrs)).alias("_lh"), F.avg(F.when(high, hrs)).alias("_hh"))
    return (a.where((F.col("low_routes") > 0) & (F.col("_high") > 0))
            .select("low_routes",
                    ((F.col("_lk") - F.col("_hk")) * F.col("low_routes")).alias("km_savings"),
                    ((F.col("_lh") - F.col("_hh")) * F.col("low_routes")).alias("hours_savings")))


def route_histograms(route_ops: DataFrame, max_bins: int = 15) -> DataFrame:
    """Route counts per score in distance bins and in duration bins shared by all scores."""
    long = (route_ops.where(F.col("route_score").isNotNull())
            .select("route_score",
                    F.inline(F.array(
                        F.struct(F.lit("distance_km").alias("measure"),
                                 F.col("actual_route_distance_km").alias("value")),
                        F.struct(F.lit("duration_hours").alias("measure"),
                                 F.col("actual_route_duration_hours").alias("value")))))
            .where(F.col("value").isNotNull()))
    bounds = bin_bounds(long, "value", max_bins, by=["measure"])
    binned = long.join(F.broadcast(bounds), on="measure")
    binned = binned.withColumn("bin_index", bin_index(F.col("value"), F.col("start"), F.col("step"), F.col("bins")))
    counts = binned.groupBy("measure", "route_score", "bin_index").agg(rows().alias("routes"))
    present = counts.select("measure", "route_score").distinct()
    spine = (present.join(F.broadcast(bounds), on="measure")
             .withColumn("bin_index", F.explode(F.sequence(F.lit(0), F.col("bins") - 1))))
    spine = spine.select("measure", "route_score", "bin_index",
                         edge(F.col("start"), F.col("step"), F.col("bin_index")).alias("bin_start"),
                         edge(F.col("start"), F.col("step"), F.col("bin_index") + 1).alias("bin_end"))
    out = spine.join(counts, on=["measure", "route_score", "bin_index"], how="left").fillna(0, subset=["routes"])
    return out.select("measure", "route_score", F.col("bin_index").cast("int"), "bin_start", "bin_end", "routes")


ROUTE_OPS_COLUMNS = (
    "route_id", "order_date", "city", "station_code", "route_score", "origin_latitude", "origin_longitude",
    "vehicle_capacity_cm3", "num_deliveries", "total_calculated_volume_cm3", "actual_route_duration_hours",
    "actual_route_distance_km",
)


def dedupe_routes(route_ops: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """One row per route_id: the row that sorts first by ``order_by`` (ascending, nulls last).

    Written as a min over a struct, which aggregates map-side, so a route id
    repeated very many times never sorts as one group in one task.
    """
    cols = list(route_ops.columns)
    order_by = list(order_by or cols)
    rest = [c for c in cols if c not in order_by]
    fields = []
    for i, c in enumerate(order_by + rest):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    best = route_ops.groupBy("route_id").agg(F.min(F.struct(*fields)).alias("_b"))
    names = order_by + rest
    return best.select(*[F.col(f"_b._v{names.index(c)}").alias(c) for c in cols])


def station_route_history(route_ops: DataFrame) -> DataFrame:
    """Routes, deliveries per hour and km per delivery of each station and month, and the change from its month before.

    Routes count once, and those without a date are left out. The month before is
    the station's latest earlier one with routes.
    """
    km, hours, n = F.col("actual_route_distance_km"), F.col("actual_route_duration_hours"), F.col("num_deliveries")
    months = dedupe_routes(route_ops).where(F.col("order_date").isNotNull()).groupBy(
        "station_code", F.trunc("order_date", "MM").alias("month")).agg(
        rows().alias("routes"),
        F.try_divide(F.sum(F.when(hours.isNotNull(), n)), F.sum(hours)).alias("deliveries_per_hour"),
        F.try_divide(F.sum(km), F.sum(F.when(km.isNotNull(), n))).alias("km_per_delivery"))
    before = F.lag("deliveries_per_hour").over(Window.partitionBy("station_code").orderBy("month"))
    change = 100 * (F.try_divide(F.col("deliveries_per_hour"), before) - 1)
    return months.withColumn("change_pct", change)
