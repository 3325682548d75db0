-- Orders, mean distance and orders beyond 500 km per nearest centre, plus a total row.
WITH s AS (SELECT row_number() OVER () AS rid, destination_latitude AS la, destination_longitude AS lo FROM shipments
           WHERE destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL),
d AS (
  SELECT s.rid, f.fc_id, f.position,
         2 * 6371.0 * atan2(sqrt(least(1, greatest(0, a))), sqrt(1 - least(1, greatest(0, a)))) AS km
  FROM s, facilities f,
       LATERAL (SELECT pow(sin((radians(f.lat) - radians(s.la)) / 2), 2)
                       + cos(radians(s.la)) * cos(radians(f.lat)) * pow(sin((radians(f.lon) - radians(s.lo)) / 2), 2) AS a)),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY rid ORDER BY km, position) = 1),
g AS (SELECT fc_id, count(*) AS orders, avg(km) AS avg_km, count_if(km > 500) AS beyond_500 FROM b GROUP BY ROLLUP (fc_id))
SELECT fc_id, CAST(orders AS BIGINT) AS orders, avg_km, CAST(beyond_500 AS BIGINT) AS beyond_500, avg_km > 200 AS poorly_covered
FROM g
