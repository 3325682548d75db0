-- Cost and on-time figures per service type.
SELECT is_prime_member,
       round_even(coalesce(sum(CAST(delivery_cost AS DECIMAL(18,8))), 0)::DOUBLE * 100, 0) / 100 AS total_cost,
       round_even(avg(CAST(delivery_cost AS DECIMAL(18,8))) * 100, 0) / 100 AS avg_cost,
       CAST(count(delivery_cost) AS BIGINT) AS cost_count,
       round_even(100.0::DOUBLE * count_if(delivery_status = 'On-Time') / count(*) * 100, 0) / 100 AS on_time_pct
FROM shipments WHERE is_prime_member IS NOT NULL GROUP BY is_prime_member
