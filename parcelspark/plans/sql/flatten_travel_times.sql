-- Chosen travel-time documents as one row per route and stop pair, values as numbers and as JSON text.
WITH d AS (SELECT DISTINCT * FROM route_documents WHERE kind = 'travel_time' AND route_id <> ''),
u AS (SELECT *, CASE source WHEN 'build' THEN 0 WHEN 'apply' THEN 1 ELSE 2 END AS p FROM d
      WHERE source IN ('build', 'apply', 'eval') AND json_valid(body) AND json_type(body) = 'OBJECT'),
m AS (SELECT route_id, arg_min(body, (p, body)) AS body FROM u GROUP BY route_id)
SELECT route_id, e.key AS stop_pair,
       CASE WHEN json_type(e.value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e.value AS DOUBLE) END AS travel_time,
       CAST(e.value AS VARCHAR) AS raw_value
FROM m, json_each(m.body) e
