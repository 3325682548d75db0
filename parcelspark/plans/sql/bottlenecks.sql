-- The carrier with most late deliveries and the worst city under 80% on time.
WITH c AS (SELECT carrier, count_if(delivery_status = 'Late') AS n FROM shipments WHERE carrier IS NOT NULL
           GROUP BY 1 HAVING count_if(delivery_status = 'Late') > 0 ORDER BY n DESC, carrier LIMIT 1),
w AS (SELECT destination_city AS city, count_if(delivery_status = 'On-Time')::DOUBLE / count(*) AS r FROM shipments
      WHERE destination_city IS NOT NULL GROUP BY 1 ORDER BY r, city LIMIT 1)
SELECT 'late_carrier' AS rule, carrier AS subject, n::DOUBLE AS metric, NULL::DOUBLE AS threshold FROM c
UNION ALL SELECT 'low_city_on_time', city, r, 0.8 FROM w WHERE r < 0.8
