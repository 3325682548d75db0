-- Cost per on-time delivery per service and member-level savings for standard orders.
WITH g AS (
  SELECT is_prime_member AS m,
         round_even(coalesce(sum(CAST(delivery_cost AS DECIMAL(18,8))), 0)::DOUBLE * 100, 0) / 100 AS total_cost,
         round_even(avg(CAST(delivery_cost AS DECIMAL(18,8))) * 100, 0) / 100 AS avg_cost,
         count(delivery_cost) AS cost_count,
         round_even(100.0::DOUBLE * count_if(delivery_status = 'On-Time') / count(*) * 100, 0) / 100 AS on_time_pct
  FROM shipments WHERE is_prime_member IS NOT NULL GROUP BY 1
), w AS (
  SELECT (SELECT total_cost / nullif(cost_count * on_time_pct / 100.0, 0) FROM g WHERE m) AS member_cost_per_success,
         (SELECT total_cost / nullif(cost_count * on_time_pct / 100.0, 0) FROM g WHERE NOT m) AS standard_cost_per_success,
         (SELECT avg_cost FROM g WHERE NOT m) - (SELECT avg_cost FROM g WHERE m) AS gap,
         (SELECT cost_count FROM g WHERE NOT m) AS s_count
)
SELECT member_cost_per_success::DOUBLE AS member_cost_per_success,
       standard_cost_per_success::DOUBLE AS standard_cost_per_success,
       CASE WHEN gap * s_count > 0 THEN gap * s_count ELSE 0.0 END::DOUBLE AS potential_savings
FROM w
WHERE (SELECT count(*) FROM g) = 2
