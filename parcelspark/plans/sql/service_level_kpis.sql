-- Members against standard customers.
WITH s AS (SELECT *, date_diff('day', order_date, actual_delivery_date) AS d FROM shipments)
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count_if(is_prime_member) AS BIGINT) AS member_orders,
       avg(d) FILTER (WHERE is_prime_member) AS member_avg_days,
       avg(d) FILTER (WHERE NOT is_prime_member) AS standard_avg_days,
       100.0::DOUBLE * count_if(is_prime_member AND delivery_status = 'On-Time') / nullif(count_if(is_prime_member), 0) AS member_on_time_pct,
       100.0::DOUBLE * count_if(NOT is_prime_member AND delivery_status = 'On-Time') / nullif(count_if(NOT is_prime_member), 0) AS standard_on_time_pct,
       avg(d) FILTER (WHERE NOT is_prime_member) - avg(d) FILTER (WHERE is_prime_member) AS days_gap
FROM s
