-- Month, weekday (Monday 0), hour and 2024 federal holiday flag per order.
SELECT DISTINCT ON (order_id) order_id,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(isodow(order_date) - 1 AS INTEGER) AS order_day_of_week,
       CASE WHEN order_date IS NOT NULL THEN 0 END::INTEGER AS order_hour_of_day,
       CASE WHEN order_date IS NULL THEN NULL
            WHEN order_date IN (DATE '2024-01-01', DATE '2024-01-15', DATE '2024-02-19', DATE '2024-05-27',
                                DATE '2024-06-19', DATE '2024-07-04', DATE '2024-09-02', DATE '2024-10-14',
                                DATE '2024-11-11', DATE '2024-11-28', DATE '2024-12-25') THEN 1 ELSE 0 END::INTEGER AS is_us_holiday
FROM shipments
