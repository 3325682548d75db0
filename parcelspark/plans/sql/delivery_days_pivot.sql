-- Orders by actual delivery days, members and standard side by side.
SELECT CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS delivery_days,
       CAST(count_if(is_prime_member) AS BIGINT) AS prime,
       CAST(count_if(NOT is_prime_member) AS BIGINT) AS standard
FROM shipments
WHERE order_date IS NOT NULL AND actual_delivery_date IS NOT NULL AND is_prime_member IS NOT NULL
GROUP BY 1
