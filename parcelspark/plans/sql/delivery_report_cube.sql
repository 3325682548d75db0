-- Totals per day, city, carrier and membership; every row counts.
SELECT order_date, destination_city, carrier, is_prime_member, count(*) AS orders,
       count(*) FILTER (delivery_status = 'On-Time') AS on_time_orders, count(*) FILTER (delivery_status = 'Late') AS late_orders,
       count(delivery_cost) AS cost_orders, coalesce(sum(delivery_cost), 0) AS cost_total,
       count(*) FILTER (delivery_cost > 10) AS costly_orders,
       count(date_diff('day', order_date, actual_delivery_date)) AS days_orders,
       CAST(coalesce(sum(date_diff('day', order_date, actual_delivery_date)), 0) AS BIGINT) AS days_total
FROM shipments GROUP BY ALL
