-- Cost and on-time rate per lifetime-value tier.
WITH g AS (
  SELECT customer_lifetime_value_tier AS tier,
         round_even(avg(CAST(delivery_cost AS DECIMAL(18,8))) * 100, 0) / 100 AS avg_cost,
         round_even(coalesce(sum(CAST(delivery_cost AS DECIMAL(18,8))), 0)::DOUBLE * 100, 0) / 100 AS total_cost,
         CAST(count(delivery_cost) AS BIGINT) AS cost_count,
         round_even(100.0::DOUBLE * count_if(delivery_status = 'On-Time') / count(*) * 100, 0) / 100 AS on_time_pct
  FROM shipments WHERE customer_lifetime_value_tier IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN avg_cost <> 0 THEN on_time_pct / avg_cost END AS roi_score FROM g
