-- Latest 7 daily mean costs against the earlier daily means.
WITH daily AS (SELECT order_date, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS m FROM shipments
               WHERE order_date IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY 1),
r AS (SELECT m, row_number() OVER (ORDER BY order_date DESC) AS rn FROM daily),
a AS (SELECT count(*) AS days, avg(m) FILTER (WHERE rn <= 7) AS recent_mean, avg(m) FILTER (WHERE rn > 7) AS earlier_mean FROM r)
SELECT recent_mean, earlier_mean, recent_mean - earlier_mean AS drift, recent_mean - earlier_mean > 0.5 AS flagged
FROM a WHERE days > 7
