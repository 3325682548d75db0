-- Order date range and the sorted distinct destination cities.
SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       coalesce((SELECT list(c ORDER BY c COLLATE "C") FROM (SELECT DISTINCT destination_city AS c FROM shipments
                 WHERE destination_city IS NOT NULL)), []::VARCHAR[]) AS cities
FROM shipments
