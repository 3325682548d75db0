-- All orders against all facilities and cities.
WITH o AS (SELECT row_number() OVER () AS i, destination_latitude AS lat, destination_longitude AS lon FROM shipments
           WHERE destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL),
s AS (SELECT NULL AS city, lat AS slat, lon AS slon FROM facilities UNION ALL SELECT city, lat, lon FROM cities),
d AS (SELECT i, city, 2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(slat - lat) / 2), 2)
             + cos(radians(lat)) * cos(radians(slat)) * pow(sin(radians(slon - lon) / 2), 2)))) AS km FROM o, s),
n AS (SELECT i, min(km) AS km FROM d WHERE city IS NULL GROUP BY i),
g AS (SELECT city, avg(n.km) AS current_mean_km, avg(least(n.km, d.km)) AS new_mean_km,
             count(*) FILTER (d.km < n.km) AS orders_gained, coalesce(sum(n.km - d.km) FILTER (d.km < n.km), 0) AS saved_km
      FROM d JOIN n USING (i) WHERE city IS NOT NULL GROUP BY city)
SELECT city, current_mean_km, new_mean_km, coalesce(orders_gained, 0) AS orders_gained, coalesce(saved_km, 0) AS saved_km,
       CAST(row_number() OVER (ORDER BY coalesce(saved_km, 0) DESC, city) AS INTEGER) AS placement_rank
FROM cities LEFT JOIN g USING (city)
