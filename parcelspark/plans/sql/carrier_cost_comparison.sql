-- Per carrier mean cost against the overall mean cost.
WITH g AS (
  SELECT carrier, round_even(avg(CAST(delivery_cost AS DECIMAL(18,8))) * 100, 0) / 100 AS avg_cost, CAST(count(delivery_cost) AS BIGINT) AS cost_count,
         round_even(100.0::DOUBLE * count_if(delivery_status = 'On-Time') / count(*) * 100, 0) / 100 AS on_time_pct
  FROM shipments WHERE carrier IS NOT NULL GROUP BY carrier
), o AS (SELECT avg(delivery_cost) AS overall FROM shipments)
SELECT carrier, avg_cost, cost_count, on_time_pct,
       CASE WHEN avg_cost IS NULL THEN NULL ELSE avg_cost <= overall END AS at_or_below_average,
       CAST(row_number() OVER (ORDER BY avg_cost ASC NULLS LAST, carrier) AS INTEGER) AS rank
FROM g, o
