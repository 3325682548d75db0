-- Route quotes: first route's seconds, minutes, hours and km, or 'No route found'.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads WHERE feed = 'route_quote'),
j AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body->'$.routes') = 'ARRAY'
                      AND json_array_length(body->'$.routes') > 0 THEN body->'$.routes[0]' END AS r FROM p),
v AS (SELECT *, CAST(trunc(coalesce(TRY_CAST(regexp_replace(r->>'$.duration', 's$', '') AS DOUBLE), 0)) AS BIGINT) AS s,
             coalesce(TRY_CAST(r->>'$.distanceMeters' AS DOUBLE), 0) / 1000.0 AS km FROM j)
SELECT payload_id, origin AS fc_id, destination AS destination_city,
       CASE WHEN r IS NOT NULL THEN s END AS duration_seconds, CASE WHEN r IS NOT NULL THEN km END AS distance_km,
       CASE WHEN r IS NOT NULL THEN s / 60.0 END AS duration_minutes,
       CASE WHEN r IS NOT NULL THEN s / 3600.0 END AS estimated_hours,
       CASE WHEN r IS NULL THEN 'No route found' END AS error
FROM v
