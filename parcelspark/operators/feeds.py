"""Landed feed responses to rows, and the weather, news and traffic rules over those rows.

A landed response body is parsed once with ``from_json`` against a typed
schema whose leaves are text, so a stray value type nulls one field rather
than the whole body; numbers are then read with ``try_cast``. A body that is
not JSON parses to null and gives no rows. Repeated payload ids are copies
and collapse to one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import contains_any, haversine_km, lookup, r2
from parcelspark.operators.enrich import bounded_broadcast
from parcelspark.settings import ALERT_SEVERITY, DEFAULT_AS_OF, DISRUPTION_KEYWORDS, MODEL_SEVERITY

WEATHER_BODY = "struct<alerts: array<map<string,string>>>"
NEWS_BODY = "struct<articles: array<struct<title: string, source: map<string,string>, publishedAt: string, url: string>>>"
TRAFFIC_BODY = ("struct<status: string, routes: array<struct<legs: array<struct<duration: struct<value: string>, "
                "duration_in_traffic: struct<value: string>, distance: struct<value: string>>>>>>")
QUOTE_BODY = "struct<routes: array<struct<duration: string, distanceMeters: string>>>"


def payloads_of(feed_payloads: DataFrame, feed: str) -> DataFrame:
    """Payloads of one feed, one row per payload id."""
    return feed_payloads.where(F.col("feed") == F.lit(feed)).dropDuplicates(["payload_id"])


def _num(c: Column) -> Column:
    v = c.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _field_or(m: Column, key: str, default: Column) -> Column:
    """Value of ``key`` in a map, or ``default`` when the key is absent (a JSON null stays null)."""
    return F.when(F.map_contains_key(m, F.lit(key)), F.element_at(m, F.lit(key))).otherwise(default)


def normalize_weather(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per alert of each weather payload, tagged with the requested city and state.

    ``keep`` names payload columns that the alerts keep.
    """
    parsed = payloads.select("payload_id", "origin", "state", *keep,
                             F.from_json("body", WEATHER_BODY)["alerts"].alias("alerts"))
    ex = parsed.select("payload_id", "origin", "state", *keep, F.posexplode("alerts").alias("alert_index", "a"))
    a = F.col("a")
    na = F.lit("N/A")
    start = _field_or(a, "start", F.lit("0"))
    end = _field_or(a, "end", F.lit("0"))
    return ex.select(
        "payload_id", F.col("alert_index").cast("int"), F.col("origin").alias("city"), "state",
        _field_or(a, "event", na).alias("event"), _field_or(a, "severity", na).alias("severity"),
        _field_or(a, "description", na).alias("description"),
        F.timestamp_seconds(_num(start)).alias("start_ts"), F.timestamp_seconds(_num(end)).alias("end_ts"), *keep)


def landing_counts(payloads: DataFrame, schema: str, field: str) -> DataFrame:
    """One row: payloads seen, payloads whose body is a JSON object, and unparseable payloads, plus how many
    carried a non-empty ``field`` array."""
    parsed = F.from_json("body", "map<string,string>")
    items = F.from_json("body", schema)[field]
    return payloads.agg(F.count(F.lit(1)).alias("payloads"),
                        F.count_if(parsed.isNotNull()).alias("parsed"),
                        F.count_if(parsed.isNull()).alias("unparseable"),
                        F.count_if(F.coalesce(F.size(items) > 0, F.lit(False))).alias("with_items"))


def normalize_news(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per article of each news payload; the feed carries no score, so every article scores 1.

    ``keep`` names payload columns that the articles keep.
    """
    parsed = payloads.select("payload_id", "origin", *keep, F.from_json("body", NEWS_BODY)["articles"].alias("arts"))
    ex = parsed.select("payload_id", "origin", *keep, F.posexplode("arts").alias("article_index", "x"))
    x = F.col("x")
    return ex.select(
        "payload_id", F.col("article_index").cast("int"), x["title"].alias("title"),
        F.element_at(x["source"], F.lit("name")).alias("source"),
        x["publishedAt"].try_cast("timestamp").alias("published_at"), x["url"].alias("url"),
        F.col("origin").alias("city"), F.lit(1).alias("score"), *keep)


def _first_leg(b: Column) -> Column:
    return F.get(F.get(b["routes"], 0)["legs"], 0)


def _has_lane(b: Column) -> Column:
    return (b["status"] == "OK") & _first_leg(b).isNotNull()


def payload_items() -> Column:
    """How many rows a payload yields in its feed's table."""
    def parsed(schema: str) -> Column:
        return F.from_json("body", schema)

    found = (F.when(F.col("feed") == "weather", F.size(parsed(WEATHER_BODY)["alerts"]))
             .when(F.col("feed") == "news", F.size(parsed(NEWS_BODY)["articles"]))
             .when(F.col("feed") == "traffic", _has_lane(parsed(TRAFFIC_BODY)).cast("int"))
             .when(F.col("feed") == "route_quote", (F.size(parsed(QUOTE_BODY)["routes"]) > 0).cast("int")))
    return F.greatest(F.coalesce(found, F.lit(0)), F.lit(0))


def payload_status(items: str) -> Column:
    """'rejected' for a body that isn't a JSON object, else 'landed' with rows and 'empty' without."""
    return F.when(F.from_json("body", "map<string,string>").isNull(), "rejected").when(F.col(items) > 0, "landed").otherwise("empty")


def normalize_traffic(payloads: DataFrame, incident_ratio: float = 1.2) -> DataFrame:
    """One lane row per OK traffic payload, read from the first leg of the first route."""
    b = F.from_json("body", TRAFFIC_BODY)
    parsed = payloads.select("payload_id", "origin", "destination", "fetched_at", b.alias("b"))
    kept = parsed.where(_has_lane(F.col("b"))).withColumn("leg", _first_leg(F.col("b")))
    base = _num(F.col("leg.duration.value"))
    in_traffic = _num(F.col("leg.duration_in_traffic.value"))
    dur = F.coalesce(in_traffic, base)
    incident = F.when(in_traffic.isNotNull() & (in_traffic > F.lit(incident_ratio) * base), 1).otherwise(0)
    return kept.select(
        "payload_id", F.col("origin").alias("origin_city"), F.col("destination").alias("destination_city"),
        dur.cast("long").alias("duration_in_traffic_seconds"),
        r2(_num(F.col("leg.distance.value")) / 1000.0).alias("distance_km"),
        incident.cast("int").alias("incident_present"), "fetched_at")


def normalize_route_quotes(payloads: DataFrame) -> DataFrame:
    """Seconds, minutes, hours and km of the first route of each quote, or an error when none came back."""
    parsed = payloads.select("payload_id", "origin", "destination", "fetched_at",
                             F.from_json("body", QUOTE_BODY)["routes"].alias("routes"))
    ok = F.coalesce(F.size("routes") > 0, F.lit(False))
    first = F.get(F.col("routes"), 0)
    secs = F.coalesce(_num(F.regexp_replace(first["duration"], "s$", "")), F.lit(0.0)).cast("long")
    km = F.coalesce(_num(first["distanceMeters"]), F.lit(0.0)) / 1000.0
    return parsed.select(
        "payload_id", F.col("origin").alias("fc_id"), F.col("destination").alias("destination_city"),
        F.when(ok, secs).alias("duration_seconds"), F.when(ok, km).alias("distance_km"),
        F.when(ok, secs / 60.0).alias("duration_minutes"), F.when(ok, secs / 3600.0).alias("estimated_hours"),
        F.when(~ok, F.lit("No route found")).alias("error"), "fetched_at")


def route_delay_factors(quotes: DataFrame, facilities: DataFrame | None = None, cities: DataFrame | None = None,
                        detour_rule: bool = False, long_km: float = 500.0, long_hours: float = 8.0,
                        slow_kmh: float = 40.0, detour_ratio: float = 1.3) -> DataFrame:
    """Delay factors per quote: long distance, long duration, slow speed and optionally detour;
    'optimal' when none applies and 'no_data' for a failed quote."""
    q = quotes
    if detour_rule:
        fac = bounded_broadcast(facilities.select(F.col("fc_id"), F.col("lat").alias("_flat"),
                                                  F.col("lon").alias("_flon")))
        cit = bounded_broadcast(cities.select(F.col("city").alias("destination_city"), F.col("lat").alias("_clat"),
                                              F.col("lon").alias("_clon")))
        q = q.join(fac, "fc_id", "left").join(cit, "destination_city", "left")
    km, hrs = F.col("distance_km"), F.col("estimated_hours")
    speed = F.when(hrs == 0, F.lit(0.0)).otherwise(km / hrs)

    def factor(cond, name, value):
        return F.when(cond, F.struct(F.lit(name).alias("factor"), value.cast("double").alias("value")))

    parts = [factor(km > long_km, "long_distance", km), factor(hrs > long_hours, "long_duration", hrs),
             factor((speed > 0) & (speed < slow_kmh), "slow_speed", speed)]
    if detour_rule:
        ratio = F.try_divide(km, haversine_km(F.col("_flat"), F.col("_flon"), F.col("_clat"), F.col("_clon")))
        parts.append(factor(ratio > detour_ratio, "detour", ratio))
    found = F.filter(F.array(*parts), lambda s: s.isNotNull())
    none = F.struct(F.lit(None).cast("string").alias("factor"), F.lit(None).cast("double").alias("value"))
    single = lambda name: F.array(none.withField("factor", F.lit(name)))
    all_f = (F.when(F.col("error").isNotNull(), single("no_data"))
             .when(F.size(found) == 0, single("optimal")).otherwise(found))
    return q.select("payload_id", "fc_id", "destination_city", F.inline(all_f))


def model_severity(c: str | Column = "severity") -> Column:
    """Minor 1, Moderate 2, Severe 3, Extreme 4, anything else 0."""
    return lookup(c, MODEL_SEVERITY, 0)


def alert_severity(c: str | Column = "severity") -> Column:
    """The alert scale: one higher than the model scale, and 1 for anything else."""
    return lookup(c, ALERT_SEVERITY, 1)


def active_weather(alerts: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, min_severity: int | None = None,
                   city: str | None = None) -> DataFrame:
    """Alerts in force at ``as_of`` (both bounds inclusive), with their model-scale severity_score."""
    t = F.lit(as_of)
    out = (alerts.where((F.col("start_ts") <= t) & (F.col("end_ts") >= t))
           .withColumn("severity_score", model_severity()))
    if min_severity is not None:
        out = out.where(F.col("severity_score") >= min_severity)
    if city is not None:
        out = out.where(F.col("city") == F.lit(city))
    return out


def recent_news(news: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 2, min_score: int | None = None,
                city: str | None = None, keywords=DISRUPTION_KEYWORDS) -> DataFrame:
    """Articles published at or after ``as_of`` - ``days``, marked when the title holds a disruption word."""
    since = F.lit(as_of - _dt.timedelta(days=days))
    out = news.where(F.col("published_at") >= since).withColumn("is_disruption", contains_any("title", keywords))
    if min_score is not None:
        out = out.where(F.col("score") >= min_score)
    if city is not None:
        out = out.where(F.lower(F.col("city")) == F.lit(city.lower()))
    return out


def newest_per_group(df: DataFrame, group: Column, k: int, order: list) -> DataFrame:
    """The first k rows per group by ``order``.

    Written as row_number() <= k, which Spark plans with a partial group limit
    before the shuffle, so a hot group contributes at most k rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def city_alert_context(cities: DataFrame, alerts: DataFrame, news: DataFrame, k: int = 2) -> DataFrame:
    """For each served city: all its weather alerts and its k newest news items, with no time filter."""
    cty = bounded_broadcast(cities.select(F.col("city").alias("_c")).distinct())
    w = alerts.join(cty, alerts["city"] == cty["_c"], "inner").select(
        F.col("_c").alias("city"), F.lit("weather").alias("kind"), F.col("alert_id").alias("item_id"),
        F.col("event").alias("text"), F.col("start_ts").alias("at"))
    lc = cities.select(F.col("city").alias("_c"), F.lower("city").alias("_lc"))
    n = news.withColumn("_lc", F.lower("city")).join(bounded_broadcast(lc), "_lc", "inner")
    n = newest_per_group(n, F.col("_c"), k, [F.col("published_at").desc_nulls_last(), F.col("news_id")])
    n = n.select(F.col("_c").alias("city"), F.lit("news").alias("kind"), F.col("news_id").alias("item_id"),
                 F.col("title").alias("text"), F.col("published_at").alias("at"))
    return w.unionByName(n)


EXTERNAL_FIELDS = [("rule", "string"), ("level", "string"), ("item_id", "long"), ("subject", "string"),
                   ("detail", "string"), ("metric", "double")]


def _shape(df: DataFrame, values: dict) -> DataFrame:
    return df.select(*[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in EXTERNAL_FIELDS])


def external_alerts(alerts: DataFrame, news: DataFrame, traffic: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                    city: str | None = None, weather_min: int = 3, weather_error: int = 4, news_min_score: int = 4,
                    days: int = 2, k: int = 2) -> DataFrame:
    """Alert rows from severe active weather, high-impact recent news and traffic incidents."""
    t = F.lit(as_of)
    wa = alerts.where((F.col("start_ts") <= t) & (F.col("end_ts") >= t)).withColumn("_sev", alert_severity())
    wa = wa.where(F.col("_sev") >= weather_min)
    if city is not None:
        wa = wa.where(F.col("city") == F.lit(city))
    weather = _shape(wa, {"rule": F.lit("weather"),
                          "level": F.when(F.col("_sev") >= weather_error, "error").otherwise("warning"),
                          "item_id": F.col("alert_id"), "subject": F.col("city"), "metric": F.col("_sev")})

    nw = news.where((F.col("published_at") >= F.lit(as_of - _dt.timedelta(days=days)))
                    & (F.col("score") >= news_min_score))
    if city is not None:
        nw = nw.where(F.lower(F.col("city")) == F.lit(city.lower()))
    news_count = nw.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    news_head = _shape(news_count, {"rule": F.lit("news"), "level": F.lit("warning"), "metric": F.col("_n")})
    news_top = nw.orderBy(F.col("published_at").desc(), F.col("news_id")).limit(k)
    news_items = _shape(news_top, {"rule": F.lit("news_item"), "level": F.lit("info"), "item_id": F.col("news_id"),
                                   "subject": F.col("city"), "detail": F.col("title")})

    tr = traffic.where(F.col("incident_present") == 1)
    if city is not None:
        tr = tr.where(F.col("origin_city") == F.lit(city))
    tr_count = tr.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    tr_head = _shape(tr_count, {"rule": F.lit("traffic"), "level": F.lit("warning"), "metric": F.col("_n")})
    tr_top = tr.orderBy("lane_id").limit(k)
    tr_items = _shape(tr_top, {"rule": F.lit("traffic_item"), "level": F.lit("info"), "item_id": F.col("lane_id"),
                               "subject": F.col("origin_city"), "detail": F.col("destination_city")})
    return (weather.unionByName(news_head).unionByName(news_items).unionByName(tr_head).unionByName(tr_items))


def annotate_traffic(traffic: DataFrame) -> DataFrame:
    """Severity 4 for a lane with an incident, else 1; the lane's city is its origin; a readable description."""
    inc = F.coalesce(F.col("incident_present") == 1, F.lit(False))
    desc = F.format_string("%s from %s to %s, %.2f km", F.when(inc, "Incident").otherwise("Normal traffic"),
                           F.coalesce("origin_city", F.lit("?")), F.coalesce("destination_city", F.lit("?")),
                           F.coalesce("distance_km", F.lit(0.0)))
    return (traffic.withColumn("severity", F.when(inc, 4).otherwise(1))
            .withColumn("city", F.col("origin_city")).withColumn("description", desc))
