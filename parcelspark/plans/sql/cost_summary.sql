-- Headline delivery cost figures and the cheapest carrier.
WITH c AS (
  SELECT carrier, avg(delivery_cost) AS m FROM shipments
  WHERE carrier IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY carrier
), best AS (SELECT carrier, m FROM c ORDER BY m, carrier LIMIT 1)
SELECT coalesce(sum(delivery_cost), 0)::DOUBLE AS total_cost,
       avg(delivery_cost) AS avg_cost, min(delivery_cost) AS min_cost, max(delivery_cost) AS max_cost,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0::DOUBLE * count_if(delivery_cost > 10) / count(*) END AS high_cost_pct,
       (SELECT carrier FROM best) AS cheapest_carrier,
       (SELECT m FROM best) AS cheapest_carrier_cost
FROM shipments
