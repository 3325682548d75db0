-- Delay factors per route quote without the detour rule.
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads WHERE feed = 'route_quote'),
j AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body->'$.routes') = 'ARRAY'
                      AND json_array_length(body->'$.routes') > 0 THEN body->'$.routes[0]' END AS r FROM p),
q AS (SELECT payload_id, origin AS fc_id, destination AS destination_city, r IS NOT NULL AS ok,
             coalesce(TRY_CAST(r->>'$.distanceMeters' AS DOUBLE), 0) / 1000.0 AS km,
             CAST(trunc(coalesce(TRY_CAST(regexp_replace(r->>'$.duration', 's$', '') AS DOUBLE), 0)) AS BIGINT) / 3600.0 AS h FROM j),
f AS (SELECT *, CASE WHEN h = 0 THEN 0.0 ELSE km / h END AS sp FROM q),
x AS (SELECT payload_id, fc_id, destination_city, 'long_distance' AS factor, km AS value FROM f WHERE ok AND km > 500
      UNION ALL SELECT payload_id, fc_id, destination_city, 'long_duration', h FROM f WHERE ok AND h > 8
      UNION ALL SELECT payload_id, fc_id, destination_city, 'slow_speed', sp FROM f WHERE ok AND sp > 0 AND sp < 40)
SELECT * FROM x
UNION ALL SELECT payload_id, fc_id, destination_city, 'optimal', NULL FROM f
  WHERE ok AND NOT (km > 500 OR h > 8 OR (sp > 0 AND sp < 40))
UNION ALL SELECT payload_id, fc_id, destination_city, 'no_data', NULL FROM f WHERE NOT ok
