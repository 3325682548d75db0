-- Carrier switch, expensive orders and member/standard cost gap findings.
WITH c AS (SELECT carrier, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m, count(*) AS rows_all FROM shipments
           WHERE carrier IS NOT NULL GROUP BY 1 HAVING count(delivery_cost) > 0),
d AS (SELECT * FROM c ORDER BY m DESC, carrier LIMIT 1),
ch AS (SELECT * FROM c ORDER BY m, carrier LIMIT 1),
s AS (SELECT avg(CAST(delivery_cost AS DECIMAL(18,8))) FILTER (WHERE is_prime_member)::DOUBLE AS mm,
             avg(CAST(delivery_cost AS DECIMAL(18,8))) FILTER (WHERE NOT is_prime_member)::DOUBLE AS sm,
             count(*) AS n, count_if(delivery_cost > 10) AS hi FROM shipments)
SELECT 'carrier_switch' AS rule, d.carrier AS subject, ch.carrier AS detail, d.m - ch.m AS metric, 2.0 AS threshold,
       (d.m - ch.m) * d.rows_all AS amount
FROM d, ch WHERE (SELECT count(*) FROM c) >= 2 AND d.m - ch.m > 2
UNION ALL SELECT 'high_cost_orders', NULL, NULL, 100.0 * hi / n, 10.0, NULL FROM s WHERE n > 0 AND 100.0 * hi / n > 10
UNION ALL SELECT 'service_gap', CASE WHEN mm - sm > 0 THEN 'member_dearer' ELSE 'member_cheaper' END, NULL, mm - sm, 1.0, NULL
FROM s WHERE abs(mm - sm) > 1
