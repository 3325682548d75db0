-- Km and hours Low routes would save at High-route means, as totals.
WITH a AS (SELECT count_if(route_score = 'Low') AS low_routes, count_if(route_score = 'High') AS hi,
                  avg(actual_route_distance_km) FILTER (WHERE route_score = 'Low') AS lk,
                  avg(actual_route_distance_km) FILTER (WHERE route_score = 'High') AS hk,
                  avg(actual_route_duration_hours) FILTER (WHERE route_score = 'Low') AS lh,
                  avg(actual_route_duration_hours) FILTER (WHERE route_score = 'High') AS hh FROM route_ops)
SELECT CAST(low_routes AS BIGINT) AS low_routes, (lk - hk) * low_routes AS km_savings, (lh - hh) * low_routes AS hours_savings
FROM a WHERE low_routes > 0 AND hi > 0
