-- Mean cost of on-time against late orders.
WITH a AS (
  SELECT avg(delivery_cost) FILTER (WHERE delivery_status = 'On-Time') AS on_time_avg_cost,
         avg(delivery_cost) FILTER (WHERE delivery_status = 'Late') AS late_avg_cost
  FROM shipments
)
SELECT on_time_avg_cost, late_avg_cost,
       CASE WHEN late_avg_cost - on_time_avg_cost > 0 THEN late_avg_cost - on_time_avg_cost END AS late_premium
FROM a
