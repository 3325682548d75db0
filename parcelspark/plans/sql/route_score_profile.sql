-- Per route score: count and rounded means of deliveries, km, hours and volume.
SELECT route_score, CAST(count(num_deliveries) AS BIGINT) AS route_count,
       round_even(avg(CAST(num_deliveries AS DECIMAL(30,10)))::DOUBLE * 100, 0) / 100 AS avg_deliveries,
       round_even(avg(CAST(actual_route_distance_km AS DECIMAL(30,10)))::DOUBLE * 100, 0) / 100 AS avg_distance_km,
       round_even(avg(CAST(actual_route_duration_hours AS DECIMAL(30,10)))::DOUBLE * 100, 0) / 100 AS avg_duration_hours,
       round_even(avg(CAST(total_calculated_volume_cm3 AS DECIMAL(30,10)))::DOUBLE * 100, 0) / 100 AS avg_volume_cm3
FROM route_ops WHERE route_score IS NOT NULL GROUP BY 1
