-- Stops of the five most frequent route cities, from the chosen route documents.
WITH d AS (SELECT DISTINCT * FROM route_documents WHERE route_id <> ''),
u AS (SELECT *, CASE source WHEN 'build' THEN 0 WHEN 'apply' THEN 1 ELSE 2 END AS p FROM d
      WHERE source IN ('build', 'apply', 'eval') AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND len(json_keys(body)) > 0),
m AS (SELECT route_id, kind, arg_min(body, (p, body)) AS body FROM u GROUP BY route_id, kind),
r AS (SELECT route_id, body->>'$.city' AS city, body FROM m WHERE kind = 'route'),
top AS (SELECT city FROM r WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city COLLATE "C" LIMIT 5)
SELECT r.city, r.route_id, e.key AS stop_id,
       CASE WHEN json_type(e.value) = 'OBJECT' THEN TRY_CAST(e.value->>'$.travel_time_to_next_stop_in_seconds' AS DOUBLE) END AS travel_time_to_next_stop_in_seconds,
       CASE WHEN json_type(e.value) = 'OBJECT' THEN TRY_CAST(e.value->>'$.planned_service_time_seconds' AS DOUBLE) END AS planned_service_time_seconds
FROM r JOIN top USING (city), json_each(r.body->'$.stops') e
