-- Every order against every alert for its city.
WITH o AS (SELECT DISTINCT order_id, order_date, expected_delivery_date AS due, destination_city AS city, delivery_status = 'Late' AS late
           FROM shipments WHERE order_date IS NOT NULL AND expected_delivery_date IS NOT NULL AND destination_city IS NOT NULL
             AND delivery_status IS NOT NULL),
a AS (SELECT DISTINCT city, event, start_ts AT TIME ZONE 'UTC' AS s, end_ts AT TIME ZONE 'UTC' AS e FROM weather_alerts WHERE start_ts <= end_ts),
k AS (SELECT DISTINCT city, event FROM a),
m AS (SELECT k.city, k.event, o.late, EXISTS (SELECT 1 FROM a WHERE a.city = k.city AND a.event = k.event
             AND a.s < o.due + INTERVAL 1 DAY AND a.e >= o.order_date) AS met FROM k LEFT JOIN o ON o.city = k.city),
g AS (SELECT city, event, count(late) FILTER (met) AS met_orders, count(*) FILTER (met AND late) AS met_late,
             count(late) FILTER (NOT met) AS other_orders, count(*) FILTER (NOT met AND late) AS other_late FROM m GROUP BY ALL)
SELECT *, met_late - met_orders * other_late / nullif(CAST(other_orders AS DOUBLE), 0) AS extra_late FROM g
