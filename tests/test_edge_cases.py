"""Edge cases on small rows built here. Every row in this file is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelspark.functions.columns import zero_pad5
from parcelspark.operators import enrich, feeds, findings, metrics, shipments as ship, trends
from parcelspark.sources import schemas
from parcelspark.sources.tables import read_table

D = dt.date


def _ship(spark, rows):
    """Shipments from partial dicts; unspecified columns are null."""
    cols = schemas.struct(schemas.SHIPMENTS).fieldNames()
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.struct(schemas.SHIPMENTS))


def test_rounding_halves_follow_binary_values(spark):
    df = _ship(spark, [
        {"order_id": "1", "carrier": "A", "delivery_cost": 0.125, "delivery_status": "On-Time"},
        {"order_id": "2", "carrier": "B", "delivery_cost": 1.015, "delivery_status": "Early"},
        {"order_id": "3", "carrier": "B", "delivery_cost": 1.015, "delivery_status": None},
        {"order_id": "4", "carrier": "C", "delivery_cost": 0.0, "delivery_status": "On-Time"},
        {"order_id": "5", "carrier": "D", "delivery_cost": None, "delivery_status": "On-Time"},
        {"order_id": "6", "carrier": None, "delivery_cost": 3.0, "delivery_status": "On-Time"},
    ])
    out = {r.carrier: r for r in metrics.carrier_scorecard(df).collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert out["A"].avg_cost == 0.12 and out["A"].on_time_pct == 100.0
    assert out["B"].avg_cost == 1.01 and out["B"].on_time_pct == 0.0 and out["B"].order_count == 2
    assert out["C"].efficiency_score == 0.0
    assert out["D"].avg_cost is None and out["D"].efficiency_score is None and out["D"].rank == 4


def _dated(spark, n, status="On-Time"):
    return _ship(spark, [{"order_id": f"{i:04d}", "order_date": D(2024, 1, 1) + dt.timedelta(days=i // 3),
                          "delivery_status": status if i >= n - 5 else "Late", "delivery_cost": 5.0 + (i % 3)}
                         for i in range(n)])


def test_trend_guards_at_thirty_rows(spark):
    assert trends.on_time_trend(_dated(spark, 30)).count() == 0
    r = trends.on_time_trend(_dated(spark, 31)).first()
    assert r.direction == "improving" and r.recent_on_time_pct == pytest.approx(100 * 5 / 30)
    same = _ship(spark, [{"order_id": f"{i:03d}", "order_date": D(2024, 1, 1), "delivery_status": "On-Time"}
                         for i in range(40)])
    assert trends.on_time_trend(same).first().direction == "declining"
    assert trends.volume_trend(_dated(spark, 30)).count() == 0


def test_daily_drift_needs_more_than_seven_days(spark):
    rows = lambda days: _ship(spark, [{"order_id": str(d), "order_date": D(2024, 1, 1) + dt.timedelta(days=d),
                                       "delivery_cost": 10.0 if d >= days - 7 else 5.0} for d in range(days)])
    assert trends.daily_cost_drift(rows(7)).count() == 0
    r = trends.daily_cost_drift(rows(8)).first()
    assert r.drift == pytest.approx(5.0) and r.flagged


def test_histogram_edges_and_constant_column(spark):
    df = _ship(spark, [{"order_id": str(i), "delivery_cost": v} for i, v in enumerate([0.3, 1.5, 2.0, 2.0, 1.0])])
    h = {r.bin_index: r for r in metrics.cost_histogram(df).collect()}
    # span 1.7 needs a step of 0.2 (0.1 would give 17 bins); the first edge is floor(0.3 / 0.2) * 0.2.
    assert h[0].bin_start == 0.2 and h[0].bin_end == 0.4 and len(h) == 9
    assert sum(r.orders for r in h.values()) == 5 and h[8].orders == 2 and h[8].bin_start == 1.8
    assert h[4].orders == 1 and h[4].bin_start == 1.0
    const = _ship(spark, [{"order_id": str(i), "delivery_cost": 7.0} for i in range(3)])
    rows = metrics.cost_histogram(const).collect()
    assert len(rows) == 1 and rows[0].orders == 3 and rows[0].bin_start == 7.0 and rows[0].bin_end == 8.0
    assert metrics.cost_histogram(_ship(spark, [{"order_id": "x"}])).count() == 0


def test_alert_thresholds_are_strict(spark):
    rows = [{"order_id": str(i), "carrier": "A", "destination_city": "Q", "delivery_cost": 12.0,
             "delivery_status": "On-Time" if i < 85 else "Late"} for i in range(100)]
    assert findings.performance_alerts(_ship(spark, rows)).count() == 0
    rows[0]["delivery_cost"] = 12.5
    rows[1]["delivery_status"] = "Early"
    got = {r.rule: r for r in findings.performance_alerts(_ship(spark, rows)).collect()}
    assert set(got) == {"low_on_time", "high_carrier_cost"}
    got = findings.performance_alerts(_ship(spark, rows), city="nowhere").collect()
    assert got == []


def test_calendar_and_padding(spark):
    df = _ship(spark, [{"order_id": "a", "order_date": D(2024, 1, 1)}, {"order_id": "b", "order_date": D(2024, 1, 7)},
                       {"order_id": "c"}])
    rows = {r.order_id: r for r in ship.calendar_features(df).collect()}
    assert (rows["a"].order_day_of_week, rows["a"].is_us_holiday) == (0, 1)
    assert (rows["b"].order_day_of_week, rows["b"].is_us_holiday, rows["b"].order_hour_of_day) == (6, 0, 0)
    assert rows["c"].order_month is None and rows["c"].is_us_holiday is None
    z = spark.createDataFrame([("501",), ("1234567",), (None,)], "z string").select(zero_pad5("z").alias("p")).collect()
    assert [r.p for r in z] == ["00501", "1234567", None]


def test_nearest_facility_ties_and_nulls(spark):
    fac = spark.createDataFrame([("F2", 1, 0.0, 1.0), ("F1", 0, 0.0, -1.0)], schemas.struct(schemas.FACILITIES))
    pts = spark.createDataFrame([("o1", 0.0, 0.0), ("o2", None, 3.0)],
                                "order_id string, destination_latitude double, destination_longitude double")
    out = {r.order_id: r for r in enrich.nearest_facility(pts, fac).collect()}
    assert out["o1"].fc_id == "F1" and out["o1"].distance_km == pytest.approx(111.19, abs=0.01)
    assert out["o2"].fc_id is None and out["o2"].distance_km is None


def test_news_words_and_traffic_bound(spark):
    news = spark.createDataFrame([(1, "Ceasefire talks", "x"), (2, None, "x"), (3, "Calm day", "x")],
                                 "news_id long, title string, city string")
    flags = {r.news_id: r.d for r in news.select("news_id", feeds.contains_any("title", feeds.DISRUPTION_KEYWORDS)
                                                 .alias("d")).collect()}
    assert flags == {1: True, 2: False, 3: False}
    body = '{"status": "OK", "routes": [{"legs": [{"duration": {"value": 100}, "duration_in_traffic": {"value": %s}, "distance": {"value": 1234}}]}]}'
    p = spark.createDataFrame([(1, "traffic", "A", "B", None, dt.datetime(2024, 1, 1), body % 120),
                               (2, "traffic", "A", "B", None, dt.datetime(2024, 1, 1), body % 121)],
                              schemas.struct(schemas.FEED_PAYLOADS))
    got = {r.payload_id: r for r in feeds.normalize_traffic(p).collect()}
    assert got[1].incident_present == 0 and got[2].incident_present == 1 and got[1].distance_km == 1.23


def test_severity_scales(spark):
    df = spark.createDataFrame([("Minor",), ("Extreme",), ("Unknown",), (None,)], "severity string")
    rows = df.select(feeds.model_severity().alias("m"), feeds.alert_severity().alias("a")).collect()
    assert [(r.m, r.a) for r in rows] == [(1, 2), (4, 5), (0, 1), (0, 1)]


def test_dedupe_routes_puts_nulls_last(spark):
    cols = schemas.struct(schemas.ROUTE_OPS)
    mk = lambda rid, date, city: (rid, date, city, "S", "High", None, None, 1.0, 1, 1.0, 1.0, 1.0)
    df = spark.createDataFrame([mk("R", None, "b"), mk("R", D(2024, 1, 2), "a"), mk("R", D(2024, 1, 2), None),
                                mk("S", None, None)], cols)
    out = {r.route_id: r for r in metrics.dedupe_routes(df).collect()}
    assert out["R"].order_date == D(2024, 1, 2) and out["R"].city == "a"
    assert out["S"].order_date is None


def test_relative_period_falls_back(spark):
    df = _ship(spark, [{"order_id": "a", "order_date": D(2024, 6, 29)}, {"order_id": "b", "order_date": D(2024, 1, 1)},
                       {"order_id": "c"}])
    y = ship.filter_relative_period(df, "yesterday", D(2024, 6, 30)).collect()
    assert [(r.order_id, r.fell_back) for r in y] == [("a", False)]
    none = ship.filter_relative_period(df, "yesterday", D(2025, 1, 1)).collect()
    assert len(none) == 3 and all(r.fell_back for r in none)


def test_mentioned_city_prefers_smallest_order(spark):
    df = _ship(spark, [{"order_id": "2", "destination_city": "Oak"}, {"order_id": "1", "destination_city": "Oakmere"},
                       {"order_id": "3", "destination_city": "Pine"}])
    got = ship.filter_mentioned_city(df, "Deliveries to OAKMERE?").select("order_id", "matched_city").collect()
    assert sorted(got) == [("1", "Oakmere")]
    allrows = ship.filter_mentioned_city(df, "no city here").collect()
    assert len(allrows) == 3 and all(r.matched_city is None for r in allrows)


def test_weather_landing_counts(spark):
    # Payload bodies made up for the test: one error page, one empty alert list, one alert.
    p = spark.createDataFrame([
        (1, "weather", "A", None, "CA", dt.datetime(2024, 1, 1), "<html>502</html>"),
        (2, "weather", "A", None, "CA", dt.datetime(2024, 1, 1), '{"alerts": []}'),
        (3, "weather", "A", None, "CA", dt.datetime(2024, 1, 1), '{"alerts": [{"event": "Wind", "start": 10}]}'),
    ], schemas.struct(schemas.FEED_PAYLOADS))
    c = feeds.landing_counts(p, feeds.WEATHER_BODY, "alerts").first()
    assert (c.payloads, c.parsed, c.unparseable, c.with_items) == (3, 2, 1, 1)
    rows = feeds.normalize_weather(p).collect()
    assert len(rows) == 1 and rows[0].severity == "N/A" and rows[0].end_ts == dt.datetime(1970, 1, 1)


def test_nearest_facility_is_the_same_in_several_chunks(spark, monkeypatch):
    places = [(i % 7 * 11.0 - 30, i * 13.0 % 170) for i in range(40)]
    fac = spark.createDataFrame([(i, f"F{i}", *p) for i, p in enumerate(places)],
                                "position int, fc_id string, lat double, lon double")
    pts = spark.createDataFrame([(i, *p) for i, p in enumerate(places[::3])] + [(99, None, 1.0), (0, *places[0])],
                                "id int, destination_latitude double, destination_longitude double")
    whole = sorted(enrich.nearest_facility(pts, fac).collect(), key=str)
    monkeypatch.setattr(enrich, "MAX_FACILITIES_PER_PASS", 9)
    assert sorted(enrich.nearest_facility(pts, fac).collect(), key=str) == whole
    assert len(whole) == 16
    none = enrich.nearest_facility(pts, fac.limit(0))
    assert none.where("fc_id is null").count() == 16


def test_interval_max_merges_overlaps_and_keeps_gaps(spark):
    at = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    spans = [("a", 0, 5, 1), ("a", 3, 30, 1), ("a", 32, 33, 1), ("a", 4, 4, 3), ("a", 9, 8, 9), ("b", 0, 50, None),
             (None, 0, 50, 7)] + [("a", 40 + i / 100, 41 + i / 100, 2) for i in range(200)]
    iv = spark.createDataFrame([(k, at(s), at(e), v) for k, s, e, v in spans], "k string, s timestamp, e timestamp, v int")
    asked = [(k, h) for k in ("a", "b", None) for h in (0, 4, 5, 8.5, 29, 30, 31, 32, 33, 39.99, 40, 42.99, 43.5)]
    pts = spark.createDataFrame([(i, k, at(h)) for i, (k, h) in enumerate(asked)], "id int, pk string, t timestamp")
    out = enrich.interval_max(pts, iv, F.col("pk"), "t", F.col("k"), F.col("s"), F.col("e"), F.col("v"), "best")
    got = {r.id: r.best for r in out.collect()}
    want = {i: max((v for kk, s, e, v in spans if k and kk == k and v is not None and s <= h <= e), default=None)
            for i, (k, h) in enumerate(asked)}
    assert got == want


def test_empty_tables_have_a_total(spark, sf001):
    none = read_table(spark, sf001, "shipments").where("false")
    overall = metrics.delivery_performance(none).collect()
    assert [(r.level, r.orders, r.on_time_pct) for r in overall] == [("overall", 0, None)]
    covered = enrich.facility_coverage(none, read_table(spark, sf001, "facilities")).collect()
    assert [(r.fc_id, r.orders, r.beyond_500) for r in covered] == [(None, 0, 0)]
