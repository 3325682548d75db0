-- Typed shipments: one row per order id with delivery outcome and delivery days.
SELECT DISTINCT ON (order_id) *,
       CASE WHEN actual_delivery_date < expected_delivery_date THEN 'Early'
            WHEN actual_delivery_date = expected_delivery_date THEN 'On-Time'
            WHEN actual_delivery_date > expected_delivery_date THEN 'Late' END AS delivery_outcome,
       CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS delivery_days_actual
FROM shipments
