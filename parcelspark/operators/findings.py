"""Threshold findings: alerts and savings levers as rule rows.

Each report makes one grouping-sets pass over the shipments (overall, per
carrier, per city, per membership, per day as needed). The pass expands each
row once per set and aggregates map-side, so it shuffles only grouped
partials. The extremes are then picked from the small grouped result and
each rule that fires emits one row; no rows means all clear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import MONEY, count_on_time, is_late, r2_dec, rows
from parcelspark.operators.rankings import rank_top
from parcelspark.operators.trends import drift_of
from parcelspark.settings import DEFAULT_THRESHOLDS, Thresholds


def level_groups(shipments: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group partial figures for the empty set and each key alone, tagged by ``_level``."""
    cost = F.col("delivery_cost")
    sets = [[]] + [[k] for k in keys]
    g = shipments.groupingSets(sets, *keys).agg(
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
        rows().alias("rows"),
        count_on_time().alias("on_time"),
        F.count_if(is_late()).alias("late"),
        F.sum(cost.cast(MONEY)).alias("cost_sum"),
        F.count(cost).alias("cost_n"),
        F.count_if(cost > 10).alias("high_cost"),
    )
    level = F.lit("all")
    for k in keys:
        level = F.when(F.col(f"_g_{k}") == 0, F.lit(k)).otherwise(level)
    g = g.withColumn("_level", level)
    g = g.withColumn("mean", F.try_divide(F.col("cost_sum"), F.col("cost_n")).cast("double"))
    g = g.withColumn("rate", F.try_divide(F.col("on_time").cast("double"), F.col("rows")))
    return g


def _at(level: str, value: Column) -> Column:
    return F.when(F.col("_level") == level, value)


def _key_at(level: str, key: str) -> Column:
    """True on rows of this level whose key is non-null."""
    return (F.col("_level") == level) & F.col(key).isNotNull()


def dearest(level: str, key: str) -> Column:
    """Aggregate over level groups: struct(m, k, rows) of the highest mean cost, ties by key ascending."""
    return F.min(F.when(_key_at(level, key) & F.col("mean").isNotNull(),
                        F.struct((-F.col("mean")).alias("o"), F.col(key).alias("k"),
                                 F.col("mean").alias("m"), F.col("rows").alias("rows"))))


def cheapest(level: str, key: str) -> Column:
    return F.min(F.when(_key_at(level, key) & F.col("mean").isNotNull(),
                        F.struct(F.col("mean").alias("o"), F.col(key).alias("k"),
                                 F.col("mean").alias("m"), F.col("rows").alias("rows"))))


def worst_rate(level: str, key: str) -> Column:
    return F.min(F.when(_key_at(level, key),
                        F.struct(F.col("rate").alias("o"), F.col(key).alias("k"), F.col("rate").alias("m"))))


def emit(facts: DataFrame, rules: list[tuple[Column, dict]], fields: list[tuple[str, str]]) -> DataFrame:
    """One output row per rule whose condition holds on the one-row ``facts``."""
    structs = []
    for cond, values in rules:
        s = F.struct(*[(values.get(name, F.lit(None))).cast(dtype).alias(name) for name, dtype in fields])
        structs.append(F.when(F.coalesce(cond, F.lit(False)), s))
    arr = F.filter(F.array(*structs), lambda x: x.isNotNull())
    return facts.select(F.inline(arr))


def _service_facts() -> list[Column]:
    return [
        F.max(_at("is_prime_member", F.when(F.col("is_prime_member") == True, F.col("mean")))).alias("_mm"),
        F.max(_at("is_prime_member", F.when(F.col("is_prime_member") == False, F.col("mean")))).alias("_sm"),
    ]


def _service_gap_rule(t: Thresholds, fields_extra: dict | None = None):
    gap = F.col("_mm") - F.col("_sm")
    values = {"rule": F.lit("service_gap"),
              "subject": F.when(gap > 0, "member_dearer").otherwise("member_cheaper"),
              "metric": gap, "threshold": F.lit(t.service_gap)}
    values.update(fields_extra or {})
    return F.abs(gap) > t.service_gap, values


RULE_FIELDS = [("rule", "string"), ("subject", "string"), ("detail", "string"), ("metric", "double"),
               ("threshold", "double"), ("amount", "double")]


def performance_alerts(shipments: DataFrame, city: str | None = None,
                       t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Low overall on-time rate, an expensive carrier, and the worst city when no city is selected."""
    df = shipments if city is None else shipments.where(F.col("destination_city") == F.lit(city))
    g = level_groups(df, ["carrier", "destination_city"])
    facts = g.agg(F.max(_at("all", F.col("rate"))).alias("_rate"),
                  F.max(_at("all", F.col("rows"))).alias("_rows"),
                  dearest("carrier", "carrier").alias("_dc"),
                  worst_rate("destination_city", "destination_city").alias("_wc"))
    facts = facts.where(F.col("_rows") > 0)
    rules = [
        (F.col("_rate") < t.on_time_error,
         {"rule": F.lit("low_on_time"), "level": F.lit("error"), "metric": F.col("_rate"),
          "threshold": F.lit(t.on_time_error)}),
        (F.col("_dc.m") > t.carrier_cost_warning,
         {"rule": F.lit("high_carrier_cost"), "level": F.lit("warning"), "subject": F.col("_dc.k"),
          "metric": F.col("_dc.m"), "threshold": F.lit(t.carrier_cost_warning)}),
    ]
    if city is None:
        rules.append((F.col("_wc.m") < t.city_on_time_error,
                      {"rule": F.lit("low_city_on_time"), "level": F.lit("error"), "subject": F.col("_wc.k"),
                       "metric": F.col("_wc.m"), "threshold": F.lit(t.city_on_time_error)}))
    fields = [("rule", "string"), ("level", "string"), ("subject", "string"), ("metric", "double"),
              ("threshold", "double")]
    return emit(facts, rules, fields)


def bottlenecks(shipments: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The carrier with the most late rows, and the worst city when its on-time rate is below 0.8."""
    g = level_groups(shipments, ["carrier", "destination_city"])
    facts = g.agg(
        F.min(F.when(_key_at("carrier", "carrier") & (F.col("late") > 0),
                     F.struct((-F.col("late")).alias("o"), F.col("carrier").alias("k"),
                              F.col("late").alias("m")))).alias("_lc"),
        worst_rate("destination_city", "destination_city").alias("_wc"))
    rules = [
        (F.col("_lc").isNotNull(),
         {"rule": F.lit("late_carrier"), "subject": F.col("_lc.k"), "metric": F.col("_lc.m")}),
        (F.col("_wc.m") < t.city_on_time_error,
         {"rule": F.lit("low_city_on_time"), "subject": F.col("_wc.k"), "metric": F.col("_wc.m"),
          "threshold": F.lit(t.city_on_time_error)}),
    ]
    return emit(facts, rules, [("rule", "string"), ("subject", "string"), ("metric", "double"),
                               ("threshold", "double")])


def cost_opportunities(shipments: DataFrame, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """A carrier switch, too many expensive orders, and a member/standard cost gap."""
    g = level_groups(shipments, ["carrier", "is_prime_member"])
    facts = g.agg(
        dearest("carrier", "carrier").alias("_d"), cheapest("carrier", "carrier").alias("_c"),
        F.count_if(_key_at("carrier", "carrier") & F.col("mean").isNotNull()).alias("_nc"),
        F.max(_at("all", F.col("rows"))).alias("_rows"),
        F.max(_at("all", F.col("high_cost"))).alias("_high"),
        *_service_facts())
    gap = F.col("_d.m") - F.col("_c.m")
    high_pct = F.try_divide(F.col("_high") * 100.0, F.col("_rows"))
    rules = [
        ((F.col("_nc") >= 2) & (gap > t.carrier_switch_gap),
         {"rule": F.lit("carrier_switch"), "subject": F.col("_d.k"), "detail": F.col("_c.k"), "metric": gap,
          "threshold": F.lit(t.carrier_switch_gap), "amount": gap * F.col("_d.rows")}),
        (high_pct > t.high_cost_share_pct,
         {"rule": F.lit("high_cost_orders"), "metric": high_pct, "threshold": F.lit(t.high_cost_share_pct)}),
        _service_gap_rule(t),
    ]
    return emit(facts, rules, RULE_FIELDS)


def dispatch_cost_findings(shipments: DataFrame, days: int = 7, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """An expensive carrier, an expensive city, a member cost gap and rising daily costs."""
    g = level_groups(shipments, ["carrier", "destination_city", "is_prime_member", "order_date"])
    daily = (g.where(_key_at("order_date", "order_date") & F.col("mean").isNotNull())
             .select("order_date", F.col("mean").alias("m")))
    drift = drift_of(daily, days).select(F.col("drift").alias("_drift"))
    facts = g.agg(
        dearest("carrier", "carrier").alias("_d"), cheapest("carrier", "carrier").alias("_c"),
        dearest("destination_city", "destination_city").alias("_dcity"),
        *_service_facts())
    facts = facts.crossJoin(drift.agg(F.max("_drift").alias("_drift")))
    gap = F.col("_d.m") - F.col("_c.m")
    rules = [
        (F.col("_d.m") > t.dispatch_carrier_cost,
         {"rule": F.lit("carrier_cost"), "subject": F.col("_d.k"), "detail": F.col("_c.k"), "metric": gap,
          "threshold": F.lit(t.dispatch_carrier_cost), "amount": gap * F.col("_d.rows")}),
        (F.col("_dcity.m") > t.dispatch_city_cost,
         {"rule": F.lit("city_cost"), "subject": F.col("_dcity.k"), "metric": F.col("_dcity.m"),
          "threshold": F.lit(t.dispatch_city_cost)}),
        _service_gap_rule(t),
        (F.col("_drift") > t.cost_drift,
         {"rule": F.lit("cost_drift"), "metric": F.col("_drift"), "threshold": F.lit(t.cost_drift)}),
    ]
    return emit(facts, rules, RULE_FIELDS)


def savings_levers(shipments: DataFrame, k: int = 3, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Carrier cost gap, member expansion savings, low daily volume and the k costliest cities."""
    df = shipments
    g = level_groups(df, ["carrier", "is_prime_member", "destination_city"])
    member = F.col("is_prime_member") == True
    standard = F.col("is_prime_member") == False
    svc = F.col("_level") == "is_prime_member"
    rounded_mean = r2_dec(F.try_divide(F.col("cost_sum"), F.col("cost_n")))
    span = df.agg(F.count(F.lit(1)).alias("_all"),
                  F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"))
    facts = g.agg(
        dearest("carrier", "carrier").alias("_d"), cheapest("carrier", "carrier").alias("_c"),
        F.count_if(_key_at("carrier", "carrier") & F.col("mean").isNotNull()).alias("_nc"),
        F.count_if(svc & member).alias("_has_m"), F.count_if(svc & standard).alias("_has_s"),
        F.max(F.when(svc & member, rounded_mean)).alias("_m_avg"),
        F.max(F.when(svc & standard, rounded_mean)).alias("_s_avg"),
        F.max(F.when(svc & standard, F.col("cost_n"))).alias("_s_n"),
    ).crossJoin(span)
    amount = (F.col("_s_avg") - F.col("_m_avg")) * F.col("_s_n")
    rate = F.col("_all") / F.greatest(F.lit(1), F.coalesce(F.col("_span"), F.lit(0)))
    fields = [("rule", "string"), ("rank", "int"), ("subject", "string"), ("detail", "string"),
              ("metric", "double"), ("threshold", "double"), ("amount", "double")]
    rules = [
        (F.col("_nc") >= 2,
         {"rule": F.lit("carrier_gap"), "subject": F.col("_d.k"), "detail": F.col("_c.k"),
          "metric": F.col("_d.m") - F.col("_c.m")}),
        ((F.col("_has_m") > 0) & (F.col("_has_s") > 0) & (amount > 0),
         {"rule": F.lit("member_expansion"), "amount": amount}),
        (rate < t.low_daily_volume,
         {"rule": F.lit("low_volume"), "metric": rate, "threshold": F.lit(t.low_daily_volume)}),
    ]
    top = emit(facts, rules, fields)
    cities = (g.where(_key_at("destination_city", "destination_city") & F.col("mean").isNotNull())
              .select(F.col("destination_city").alias("city"), "mean"))
    costly = rank_top(cities, k, [F.col("mean").desc(), F.col("city")]).select(
        F.lit("costly_city").alias("rule"), F.col("rank").cast("int"), F.col("city").alias("subject"),
        F.lit(None).cast("string").alias("detail"), F.col("mean").alias("metric"),
        F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("double").alias("amount"))
    return top.unionByName(costly)


def predicted_delay_concentration(scored: DataFrame, share_bound: float = 0.5,
                                  class_col: str = "predicted_class") -> DataFrame:
    """Among predicted-late rows with a carrier: the top carrier when it holds more than half and
    more than one carrier appears."""
    late = scored.where((F.col(class_col) == 1) & F.col("carrier").isNotNull())
    per = late.groupBy("carrier").agg(rows().alias("n"))
    facts = per.agg(F.min(F.struct((-F.col("n")).alias("o"), F.col("carrier").alias("k"),
                                   F.col("n").alias("m"))).alias("_top"),
                    F.sum("n").alias("late_predictions"), F.count(F.lit(1)).alias("_carriers"))
    share = F.col("_top.m") / F.col("late_predictions")
    return (facts.where((F.col("_carriers") > 1) & (share > share_bound))
            .select(F.col("_top.k").alias("carrier"), share.alias("share"),
                    F.col("late_predictions").cast("long")))
