-- On-time rate and delivery days overall and per city.
WITH s AS (SELECT *, date_diff('day', order_date, actual_delivery_date) AS d FROM shipments),
lv AS (
  SELECT 'overall' AS level, NULL::VARCHAR AS city, * EXCLUDE (destination_city) FROM s
  UNION ALL
  SELECT 'city', destination_city, * EXCLUDE (destination_city) FROM s WHERE destination_city IS NOT NULL
)
SELECT level, city, CAST(count(*) AS BIGINT) AS orders,
       100.0::DOUBLE * count_if(delivery_status = 'On-Time') / count(*) AS on_time_pct,
       avg(d) AS avg_days,
       100.0::DOUBLE * count_if(is_prime_member AND delivery_status = 'On-Time') / nullif(count_if(is_prime_member), 0) AS member_on_time_pct,
       100.0::DOUBLE * count_if(NOT is_prime_member AND delivery_status = 'On-Time') / nullif(count_if(NOT is_prime_member), 0) AS standard_on_time_pct
FROM lv GROUP BY level, city
