-- Customers with late orders: the most valuable first, then those with the most days late.
WITH o AS (SELECT DISTINCT * FROM shipments),
l AS (SELECT *, delivery_status IS NOT DISTINCT FROM 'Late' AS late,
             coalesce(date_diff('day', expected_delivery_date, actual_delivery_date), 0) AS days FROM o),
t AS (SELECT customer_id, customer_lifetime_value_tier AS tier FROM o WHERE customer_lifetime_value_tier IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC) = 1),
c AS (SELECT customer_id, count(*) AS orders, count(*) FILTER (late) AS late_orders,
             CAST(sum(days) FILTER (late) AS BIGINT) AS days_late, CAST(max(days) FILTER (late) AS INTEGER) AS worst_days_late
      FROM l GROUP BY customer_id)
SELECT customer_id, tier, orders, late_orders, days_late, worst_days_late,
       row_number() OVER (ORDER BY CASE tier WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END,
                          days_late DESC, customer_id) AS priority
FROM c LEFT JOIN t USING (customer_id) WHERE late_orders > 0
