-- Null counts and declared types per shipments column, with repeated rows and a quality score.
WITH t AS (SELECT count(*) AS n FROM shipments),
dd AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM shipments)),
u AS (UNPIVOT (SELECT
        count_if(order_id IS NULL) AS order_id, count_if(customer_id IS NULL) AS customer_id,
        count_if(order_date IS NULL) AS order_date, count_if(is_prime_member IS NULL) AS is_prime_member,
        count_if(expected_delivery_date IS NULL) AS expected_delivery_date,
        count_if(actual_delivery_date IS NULL) AS actual_delivery_date,
        count_if(delivery_status IS NULL) AS delivery_status, count_if(carrier IS NULL) AS carrier,
        count_if(delivery_cost IS NULL) AS delivery_cost, count_if(product_id IS NULL) AS product_id,
        count_if(order_quantity IS NULL) AS order_quantity, count_if(price_usd IS NULL) AS price_usd,
        count_if(line_item_total_usd IS NULL) AS line_item_total_usd,
        count_if(destination_zip_code IS NULL) AS destination_zip_code,
        count_if(destination_city IS NULL) AS destination_city,
        count_if(destination_state_code IS NULL) AS destination_state_code,
        count_if(destination_latitude IS NULL) AS destination_latitude,
        count_if(destination_longitude IS NULL) AS destination_longitude,
        count_if(customer_lifetime_value_tier IS NULL) AS customer_lifetime_value_tier,
        count_if(customer_churn_risk_score IS NULL) AS customer_churn_risk_score,
        count_if(order_is_gift_purchase IS NULL) AS order_is_gift_purchase,
        count_if(customer_past_return_rate_for_delayed_items IS NULL) AS customer_past_return_rate_for_delayed_items
      FROM shipments) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
ty AS (SELECT * FROM (VALUES ('order_id', 'string'), ('customer_id', 'string'), ('order_date', 'date'),
        ('is_prime_member', 'boolean'), ('expected_delivery_date', 'date'), ('actual_delivery_date', 'date'),
        ('delivery_status', 'string'), ('carrier', 'string'), ('delivery_cost', 'double'), ('product_id', 'string'),
        ('order_quantity', 'int'), ('price_usd', 'double'), ('line_item_total_usd', 'double'),
        ('destination_zip_code', 'string'), ('destination_city', 'string'), ('destination_state_code', 'string'),
        ('destination_latitude', 'double'), ('destination_longitude', 'double'),
        ('customer_lifetime_value_tier', 'string'), ('customer_churn_risk_score', 'int'),
        ('order_is_gift_purchase', 'boolean'), ('customer_past_return_rate_for_delayed_items', 'double')) v(c, t)),
s AS (SELECT sum(null_count) AS nulls FROM u)
SELECT u.column_name, ty.t AS data_type, CAST(u.null_count AS BIGINT) AS null_count, CAST(t.n AS BIGINT) AS row_count,
       CAST(t.n - dd.d AS BIGINT) AS duplicate_rows,
       CASE WHEN t.n = 0 THEN 0.0 ELSE round_even(greatest(0.0, (t.n * 22 - s.nulls - 0.1 * (t.n - dd.d)) / (t.n * 22) * 100.0)::DOUBLE * 100, 0) / 100 END AS quality_score
FROM u JOIN ty ON ty.c = u.column_name, t, dd, s
