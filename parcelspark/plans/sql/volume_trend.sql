-- Mean daily orders of the latest 7 observed days against all observed days.
WITH daily AS (SELECT order_date, count(*) AS n FROM shipments WHERE order_date IS NOT NULL GROUP BY 1),
a AS (SELECT sum(n) AS total, avg(n) AS avg_daily,
             (SELECT avg(n) FROM (SELECT n FROM daily ORDER BY order_date DESC LIMIT 7)) AS recent FROM daily)
SELECT avg_daily::DOUBLE AS avg_daily_orders, recent::DOUBLE AS recent_daily_orders,
       (recent - avg_daily) / avg_daily * 100.0 AS volume_trend_pct
FROM a WHERE total > 30
