-- Nearest fulfilment centre per order by haversine distance on a 6371 km sphere, ties to the lowest position.
WITH s AS (SELECT DISTINCT ON (order_id) order_id, destination_latitude AS la, destination_longitude AS lo FROM shipments),
d AS (
  SELECT s.order_id, f.fc_id, f.lat, f.lon, f.position,
         2 * 6371.0 * atan2(sqrt(least(1, greatest(0, a))), sqrt(1 - least(1, greatest(0, a)))) AS km
  FROM s, facilities f,
       LATERAL (SELECT pow(sin((radians(f.lat) - radians(s.la)) / 2), 2)
                       + cos(radians(s.la)) * cos(radians(f.lat)) * pow(sin((radians(f.lon) - radians(s.lo)) / 2), 2) AS a)
  WHERE s.la IS NOT NULL AND s.lo IS NOT NULL),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY km, position) = 1)
SELECT s.order_id, b.fc_id, b.lat AS fc_lat, b.lon AS fc_lon, b.km AS distance_km
FROM s LEFT JOIN b USING (order_id)
