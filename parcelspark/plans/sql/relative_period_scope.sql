-- Shipments of the past week before 2024-06-30, or all rows when that week is empty.
WITH m AS (SELECT count(*) AS n FROM shipments WHERE order_date >= DATE '2024-06-30' - INTERVAL 7 DAY)
SELECT order_id, order_date, (m.n = 0) AS fell_back
FROM shipments, m
WHERE m.n = 0 OR order_date >= DATE '2024-06-30' - INTERVAL 7 DAY
