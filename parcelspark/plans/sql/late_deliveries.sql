-- Late order count and the first 5 late orders by order id.
WITH l AS (SELECT * FROM shipments WHERE delivery_status = 'Late'),
f AS (SELECT order_id, carrier, delivery_status,
             CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS delivery_days_actual
      FROM l ORDER BY order_id LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS rank, (SELECT count(*) FROM l)::BIGINT AS late_count, *
FROM f
