-- Service alerts over all shipments (no city selected).
WITH c AS (SELECT carrier, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m FROM shipments
           WHERE carrier IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY 1 ORDER BY m DESC, carrier LIMIT 1),
w AS (SELECT destination_city AS city, count_if(delivery_status = 'On-Time')::DOUBLE / count(*) AS r FROM shipments
      WHERE destination_city IS NOT NULL GROUP BY 1 ORDER BY r, city LIMIT 1),
o AS (SELECT count(*) AS n, count_if(delivery_status = 'On-Time')::DOUBLE / nullif(count(*), 0) AS r FROM shipments)
SELECT 'low_on_time' AS rule, 'error' AS level, NULL::VARCHAR AS subject, r AS metric, 0.85 AS threshold FROM o WHERE n > 0 AND r < 0.85
UNION ALL SELECT 'high_carrier_cost', 'warning', carrier, m, 12.0 FROM c WHERE m > 12
UNION ALL SELECT 'low_city_on_time', 'error', city, r, 0.8 FROM w WHERE r < 0.8
