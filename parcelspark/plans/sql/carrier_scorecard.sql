-- Carriers ranked by on-time percentage per dollar of mean delivery cost.
WITH g AS (
  SELECT carrier,
         round_even(100.0::DOUBLE * count_if(delivery_status = 'On-Time') / count(*) * 100, 0) / 100 AS on_time_pct,
         round_even(avg(CAST(delivery_cost AS DECIMAL(18,8))) * 100, 0) / 100 AS avg_cost,
         count(*) AS order_count
  FROM shipments WHERE carrier IS NOT NULL GROUP BY carrier
), e AS (
  SELECT *, CASE WHEN avg_cost IS NULL THEN NULL WHEN avg_cost = 0 THEN 0.0
                 ELSE round_even(on_time_pct / avg_cost * 100, 0) / 100 END AS efficiency_score
  FROM g
)
SELECT carrier, on_time_pct, avg_cost, CAST(order_count AS BIGINT) AS order_count, efficiency_score,
       CAST(row_number() OVER (ORDER BY efficiency_score DESC NULLS LAST, carrier) AS INTEGER) AS rank
FROM e
