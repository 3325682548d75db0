-- Every city and day of an order against all responses fetched by then.
WITH s AS (SELECT DISTINCT order_id, order_date, destination_city AS city FROM shipments),
k AS (SELECT DISTINCT city, order_date, CAST(order_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS t FROM s
      WHERE city IS NOT NULL AND order_date IS NOT NULL),
p AS (SELECT DISTINCT ON (payload_id) payload_id, feed, origin, destination, fetched_at,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM feed_payloads),
wa AS (SELECT origin, fetched_at, b->'$.alerts' AS arr FROM p WHERE feed = 'weather' AND json_type(b->'$.alerts') = 'ARRAY'),
we AS (SELECT origin, fetched_at, arr->('$[' || i || ']') AS el FROM wa, range(0, CAST(json_array_length(arr) AS BIGINT)) r(i)),
w AS (SELECT origin, fetched_at, CASE el->>'$.severity' WHEN 'Minor' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3
                                      WHEN 'Extreme' THEN 4 ELSE 0 END AS sev,
             to_timestamp(CASE WHEN json_exists(el, '$.start') THEN TRY_CAST(el->>'$.start' AS DOUBLE) ELSE 0 END) AS a,
             to_timestamp(CASE WHEN json_exists(el, '$.end') THEN TRY_CAST(el->>'$.end' AS DOUBLE) ELSE 0 END) AS z FROM we),
na AS (SELECT origin, fetched_at, b->'$.articles' AS arr FROM p WHERE feed = 'news' AND json_type(b->'$.articles') = 'ARRAY'),
ne AS (SELECT origin, fetched_at, arr->('$[' || i || ']') AS el FROM na, range(0, CAST(json_array_length(arr) AS BIGINT)) r(i)),
n AS (SELECT lower(origin) AS lc, fetched_at, TRY_CAST(el->>'$.publishedAt' AS TIMESTAMPTZ) AS pub FROM ne
      WHERE regexp_matches(lower(el->>'$.title'), 'accident|fire|strike|closure|disruption|outage|collapse|flood|tornado|blizzard')),
l AS (SELECT payload_id, destination, fetched_at, b->'$.routes[0].legs[0]' AS leg FROM p
      WHERE feed = 'traffic' AND (b->>'$.status') = 'OK' AND (b->'$.routes[0].legs[0]') IS NOT NULL),
t AS (SELECT *, TRY_CAST(leg->>'$.duration.value' AS DOUBLE) AS base, TRY_CAST(leg->>'$.duration_in_traffic.value' AS DOUBLE) AS tr,
             TRY_CAST(leg->>'$.distance.value' AS DOUBLE) AS dist FROM l),
kw AS (SELECT k.city, k.t, max(sev) AS sev FROM k JOIN w ON w.origin = k.city AND w.fetched_at <= t AND a <= t AND z >= t GROUP BY ALL),
kn AS (SELECT DISTINCT k.city, k.t FROM k JOIN n ON lc = lower(k.city) AND n.fetched_at <= t AND pub <= t AND pub >= t - INTERVAL 2 DAY),
kt AS (SELECT k.city, k.t, t.* EXCLUDE (leg) FROM k JOIN t ON t.destination = k.city AND t.fetched_at <= k.t
       QUALIFY row_number() OVER (PARTITION BY k.city, k.t ORDER BY t.fetched_at DESC, payload_id DESC) = 1)
SELECT s.order_id, CASE WHEN kw.t IS NULL THEN 0 ELSE 1 END AS is_severe_weather_alert,
       CAST(coalesce(sev, 0) AS INTEGER) AS weather_severity_score,
       CASE WHEN kn.t IS NULL THEN 0 ELSE 1 END AS is_supply_chain_news_alert, CASE WHEN kn.t IS NULL THEN 0 ELSE 1 END AS news_disruption_score,
       CASE WHEN tr > 1.2 * base THEN 1 ELSE 0 END AS incident_present,
       CAST(coalesce(trunc(coalesce(tr, base)), 0) AS BIGINT) AS duration_in_traffic_seconds,
       coalesce(round_even(dist / 1000.0 * 100, 0) / 100, 0) AS distance_km_traffic
FROM s LEFT JOIN k ON k.city = s.city AND k.order_date = s.order_date
       LEFT JOIN kw ON kw.city = s.city AND kw.t = k.t LEFT JOIN kn ON kn.city = s.city AND kn.t = k.t
       LEFT JOIN kt ON kt.city = s.city AND kt.t = k.t
