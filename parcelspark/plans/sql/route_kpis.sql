-- Fleet means per route and the share of High-scored routes.
SELECT avg(num_deliveries)::DOUBLE AS avg_deliveries, avg(actual_route_distance_km) AS avg_distance_km,
       avg(actual_route_duration_hours) AS avg_duration_hours,
       100.0::DOUBLE * count_if(route_score = 'High') / nullif(count(*), 0) AS high_pct
FROM route_ops
