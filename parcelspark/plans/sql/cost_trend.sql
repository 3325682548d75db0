-- Mean delivery cost of the latest 30 dated orders against all earlier dated orders, banded at 5%.
WITH d AS (SELECT row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS rn, delivery_cost
           FROM shipments WHERE order_date IS NOT NULL),
a AS (SELECT count(*) AS n,
             avg(CAST(delivery_cost AS DECIMAL(18,8))) FILTER (WHERE rn <= 30) AS ra,
             avg(CAST(delivery_cost AS DECIMAL(18,8))) FILTER (WHERE rn > 30) AS ha FROM d),
t AS (SELECT ra::DOUBLE AS recent_avg_cost, ha::DOUBLE AS historical_avg_cost,
             CASE WHEN ha IS NULL OR ha <= 0 THEN 0.0 ELSE (ra::DOUBLE - ha::DOUBLE) / ha::DOUBLE * 100.0 END AS cost_trend_pct
      FROM a WHERE n > 30)
SELECT *, CASE WHEN cost_trend_pct > 5 THEN 'rising' WHEN cost_trend_pct < -5 THEN 'falling' ELSE 'flat' END AS band FROM t
