-- Monthly revenue, purchases and buyers per category, with the category's share of the month.
WITH p AS (
  SELECT last_day(TRY_CAST(order_date AS DATE)) AS month_end, survey_response_id,
         CASE WHEN category IS NULL OR category = '' THEN 'UNKNOWN_CATEGORY_TYPE' ELSE category END AS product_category,
         TRY_CAST(purchase_price_per_unit AS DOUBLE) AS pr, TRY_CAST(quantity AS DOUBLE) AS q
  FROM purchases_raw
  WHERE regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(order_date AS DATE) IS NOT NULL
    AND upper(regexp_replace(shipping_address_state, '^\s+|\s+$', '', 'g')) IN (
        'AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN',
        'MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA',
        'WA','WV','WI','WY','DC')),
g AS (
  SELECT month_end, product_category, count(*) AS purchases, count(DISTINCT survey_response_id) AS buyers,
         sum(CASE WHEN pr IS NULL OR q IS NULL OR isnan(pr) OR isnan(q) OR isinf(pr) OR isinf(q) THEN 0 ELSE pr * trunc(q) END) AS revenue
  FROM p GROUP BY ALL)
SELECT month_end, product_category, revenue, purchases, buyers,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month_end), 0) AS revenue_share
FROM g
