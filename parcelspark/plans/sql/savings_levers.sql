-- Carrier gap, member expansion, low daily volume and the 3 costliest cities.
WITH c AS (SELECT carrier, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m FROM shipments
           WHERE carrier IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY 1),
d AS (SELECT * FROM c ORDER BY m DESC, carrier LIMIT 1),
ch AS (SELECT * FROM c ORDER BY m, carrier LIMIT 1),
sv AS (SELECT is_prime_member AS p,
              round_even(avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE * 100, 0) / 100 AS a,
              count(delivery_cost) AS n FROM shipments WHERE is_prime_member IS NOT NULL GROUP BY 1),
me AS (SELECT (SELECT a FROM sv WHERE NOT p) - (SELECT a FROM sv WHERE p) AS gap, (SELECT n FROM sv WHERE NOT p) AS sn
       WHERE (SELECT count(*) FROM sv) = 2),
v AS (SELECT count(*)::DOUBLE / greatest(1, coalesce(date_diff('day', min(order_date), max(order_date)), 0)) AS rate
      FROM shipments),
ci AS (SELECT destination_city AS city, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m FROM shipments
       WHERE destination_city IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY 1)
SELECT 'carrier_gap' AS rule, NULL::INTEGER AS rank, d.carrier AS subject, ch.carrier AS detail, d.m - ch.m AS metric,
       NULL::DOUBLE AS threshold, NULL::DOUBLE AS amount
FROM d, ch WHERE (SELECT count(*) FROM c) >= 2
UNION ALL SELECT 'member_expansion', NULL, NULL, NULL, NULL, NULL, gap * sn FROM me WHERE gap * sn > 0
UNION ALL SELECT 'low_volume', NULL, NULL, NULL, rate, 100.0, NULL FROM v WHERE rate < 100
UNION ALL SELECT * FROM (SELECT 'costly_city', CAST(row_number() OVER (ORDER BY m DESC, city) AS INTEGER), city, NULL, m,
                                NULL, NULL FROM ci ORDER BY m DESC, city LIMIT 3)
