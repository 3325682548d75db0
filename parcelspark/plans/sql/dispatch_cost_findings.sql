-- Expensive carrier, expensive city, member cost gap and rising daily cost findings.
WITH c AS (SELECT carrier, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m, count(*) AS rows_all FROM shipments
           WHERE carrier IS NOT NULL GROUP BY 1 HAVING count(delivery_cost) > 0),
d AS (SELECT * FROM c ORDER BY m DESC, carrier LIMIT 1),
ch AS (SELECT * FROM c ORDER BY m, carrier LIMIT 1),
ci AS (SELECT destination_city AS city, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m FROM shipments
       WHERE destination_city IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY 1 ORDER BY m DESC, city LIMIT 1),
s AS (SELECT avg(CAST(delivery_cost AS DECIMAL(18,8))) FILTER (WHERE is_prime_member)::DOUBLE AS mm,
             avg(CAST(delivery_cost AS DECIMAL(18,8))) FILTER (WHERE NOT is_prime_member)::DOUBLE AS sm FROM shipments),
daily AS (SELECT order_date, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m FROM shipments
          WHERE order_date IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY 1),
r AS (SELECT m, row_number() OVER (ORDER BY order_date DESC) AS rn FROM daily),
dr AS (SELECT avg(m) FILTER (WHERE rn <= 7) - avg(m) FILTER (WHERE rn > 7) AS drift FROM r HAVING count(*) > 7)
SELECT 'carrier_cost' AS rule, d.carrier AS subject, ch.carrier AS detail, d.m - ch.m AS metric, 10.0 AS threshold,
       (d.m - ch.m) * d.rows_all AS amount
FROM d, ch WHERE d.m > 10
UNION ALL SELECT 'city_cost', city, NULL, m, 8.0, NULL FROM ci WHERE m > 8
UNION ALL SELECT 'service_gap', CASE WHEN mm - sm > 0 THEN 'member_dearer' ELSE 'member_cheaper' END, NULL, mm - sm, 1.0, NULL
FROM s WHERE abs(mm - sm) > 1
UNION ALL SELECT 'cost_drift', NULL, NULL, drift, 0.5, NULL FROM dr WHERE drift > 0.5
