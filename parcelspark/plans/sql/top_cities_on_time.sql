-- The 5 destination cities with the best rounded on-time percentage.
WITH g AS (SELECT destination_city AS city,
                  round_even(100.0::DOUBLE * count_if(delivery_status = 'On-Time') / count(*) * 100, 0) / 100 AS on_time_pct,
                  count(*) AS orders
           FROM shipments WHERE destination_city IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY on_time_pct DESC, city) AS INTEGER) AS rank, city, on_time_pct,
       CAST(orders AS BIGINT) AS orders
FROM g ORDER BY on_time_pct DESC, city LIMIT 5
