-- Lenient summary of every chosen route document with measured package counts and volumes.
WITH d AS (SELECT DISTINCT * FROM route_documents WHERE route_id <> ''),
u AS (SELECT *, CASE source WHEN 'build' THEN 0 WHEN 'apply' THEN 1 ELSE 2 END AS p FROM d
      WHERE source IN ('build', 'apply', 'eval') AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND len(json_keys(body)) > 0),
m AS (SELECT route_id, kind, arg_min(body, (p, body)) AS body FROM u GROUP BY route_id, kind),
r AS (SELECT route_id, body FROM m WHERE kind = 'route'),
p AS (SELECT route_id, body FROM m WHERE kind = 'package'),
st AS (SELECT r.route_id,
              sum(CASE WHEN json_type(e.value) = 'OBJECT' THEN
                    coalesce(CASE WHEN NOT isnan(TRY_CAST(e.value->>'$.travel_time_to_next_stop_in_seconds' AS DOUBLE))
                                  THEN TRY_CAST(e.value->>'$.travel_time_to_next_stop_in_seconds' AS DOUBLE) END, 0)
                  + coalesce(CASE WHEN NOT isnan(TRY_CAST(e.value->>'$.planned_service_time_seconds' AS DOUBLE))
                                  THEN TRY_CAST(e.value->>'$.planned_service_time_seconds' AS DOUBLE) END, 0)
                  ELSE 0 END) AS secs
       FROM r, json_each(r.body->'$.stops') e GROUP BY 1),
pp AS (SELECT p.route_id,
              coalesce(TRY_CAST(e.value->>'$.dimensions.depth_cm' AS DOUBLE), 0) AS a,
              coalesce(TRY_CAST(e.value->>'$.dimensions.height_cm' AS DOUBLE), 0) AS b,
              coalesce(TRY_CAST(e.value->>'$.dimensions.width_cm' AS DOUBLE), 0) AS c
       FROM p, json_each(p.body->'$.packages') e),
pa AS (SELECT p.route_id,
              coalesce(TRY_CAST(e.value->>'$.length_cm' AS DOUBLE), 0) AS a,
              coalesce(TRY_CAST(e.value->>'$.width_cm' AS DOUBLE), 0) AS b,
              coalesce(TRY_CAST(e.value->>'$.height_cm' AS DOUBLE), 0) AS c
       FROM p, json_each(p.body->'$.AD') e),
sp AS (SELECT route_id, count(*) AS n, sum(a * b * c) AS v FROM pp WHERE a <> 0 AND b <> 0 AND c <> 0 GROUP BY 1),
sa AS (SELECT route_id, count(*) AS n, sum(a * b * c) AS v FROM pa WHERE a <> 0 AND b <> 0 AND c <> 0 GROUP BY 1),
pv AS (SELECT p.route_id,
              coalesce(sp.n, 0) + CASE WHEN coalesce(sp.v, 0) = 0 THEN coalesce(sa.n, 0) ELSE 0 END AS n,
              coalesce(sp.v, 0) + CASE WHEN coalesce(sp.v, 0) = 0 THEN coalesce(sa.v, 0) ELSE 0 END AS v
       FROM p LEFT JOIN sp USING (route_id) LEFT JOIN sa USING (route_id)),
h AS (SELECT route_id, coalesce(body->>'$.city', 'Unknown') AS city,
             coalesce(body->>'$.date_YYYY_MM_DD', body->>'$.date') AS route_date,
             coalesce(body->>'$.station_code', '') AS station_code, coalesce(body->>'$.route_score', '') AS route_score,
             CASE WHEN body->>'$.executor_capacity_cm3' IS NOT NULL THEN body->>'$.executor_capacity_cm3'
                  ELSE body->>'$.vehicleCapacity' END AS cap,
             coalesce(body->>'$.origin.latitude', body->>'$.latitude') AS lat,
             coalesce(body->>'$.origin.longitude', body->>'$.longitude') AS lon
      FROM r)
SELECT h.route_id, city, route_date, station_code, route_score,
       coalesce(CASE WHEN NOT isnan(TRY_CAST(cap AS DOUBLE)) AND NOT isinf(TRY_CAST(cap AS DOUBLE)) THEN TRY_CAST(cap AS DOUBLE) END, 0) AS vehicle_capacity_cm3,
       coalesce(CASE WHEN NOT isnan(TRY_CAST(lat AS DOUBLE)) THEN TRY_CAST(lat AS DOUBLE) END, 0) AS origin_latitude,
       coalesce(CASE WHEN NOT isnan(TRY_CAST(lon AS DOUBLE)) THEN TRY_CAST(lon AS DOUBLE) END, 0) AS origin_longitude,
       coalesce(st.secs, 0) / 3600.0 AS actual_route_duration_hours,
       CAST(coalesce(pv.n, 0) AS INTEGER) AS num_deliveries, coalesce(pv.v, 0)::DOUBLE AS total_calculated_volume_cm3
FROM h LEFT JOIN pv USING (route_id) LEFT JOIN st USING (route_id)
