-- Monthly figures per station over one row per route, with the change from the station's month before.
WITH r AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY route_id COLLATE "C" NULLS LAST, order_date NULLS LAST,
         city COLLATE "C" NULLS LAST, station_code COLLATE "C" NULLS LAST, route_score COLLATE "C" NULLS LAST,
         origin_latitude NULLS LAST, origin_longitude NULLS LAST, vehicle_capacity_cm3 NULLS LAST,
         num_deliveries NULLS LAST, total_calculated_volume_cm3 NULLS LAST, actual_route_duration_hours NULLS LAST,
         actual_route_distance_km NULLS LAST) AS rn
  FROM route_ops) WHERE rn = 1),
m AS (SELECT station_code, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS routes,
             sum(num_deliveries) FILTER (actual_route_duration_hours IS NOT NULL) / nullif(sum(actual_route_duration_hours), 0) AS deliveries_per_hour,
             sum(actual_route_distance_km) / nullif(sum(num_deliveries) FILTER (actual_route_distance_km IS NOT NULL), 0) AS km_per_delivery
      FROM r WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT *, 100 * (deliveries_per_hour / nullif(lag(deliveries_per_hour) OVER (PARTITION BY station_code ORDER BY month), 0) - 1) AS change_pct
FROM m
