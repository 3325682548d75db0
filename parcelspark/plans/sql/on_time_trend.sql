-- On-time percentage of the latest 30 dated orders against all earlier dated orders.
WITH d AS (SELECT * FROM shipments WHERE order_date IS NOT NULL),
r AS (SELECT * FROM d ORDER BY order_date DESC, order_id DESC LIMIT 30),
a AS (SELECT (SELECT count(*) FROM d) AS tn, (SELECT count_if(delivery_status = 'On-Time') FROM d) AS t_on,
             (SELECT count(*) FROM r) AS rn, (SELECT count_if(delivery_status = 'On-Time') FROM r) AS r_on),
p AS (SELECT 100.0::DOUBLE * r_on / rn AS rp, 100.0::DOUBLE * (t_on - r_on) / (tn - rn) AS hp FROM a WHERE tn > 30)
SELECT rp AS recent_on_time_pct, hp AS historical_on_time_pct,
       CASE WHEN rp > hp THEN 'improving' ELSE 'declining' END AS direction, abs(rp - hp) AS magnitude
FROM p
