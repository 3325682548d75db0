-- One row per route id: the first by all twelve columns, ascending with nulls last.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY route_id COLLATE "C" NULLS LAST, order_date NULLS LAST,
         city COLLATE "C" NULLS LAST, station_code COLLATE "C" NULLS LAST, route_score COLLATE "C" NULLS LAST,
         origin_latitude NULLS LAST, origin_longitude NULLS LAST, vehicle_capacity_cm3 NULLS LAST,
         num_deliveries NULLS LAST, total_calculated_volume_cm3 NULLS LAST, actual_route_duration_hours NULLS LAST,
         actual_route_distance_km NULLS LAST) AS rn
  FROM route_ops) WHERE rn = 1
