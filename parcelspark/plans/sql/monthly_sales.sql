-- Purchase revenue per calendar month labelled by month end, empty months inside the range as 0.
WITH p AS (
  SELECT upper(regexp_replace(shipping_address_state, '^\s+|\s+$', '', 'g')) AS st,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(order_date AS DATE) END AS d,
         TRY_CAST(purchase_price_per_unit AS DOUBLE) AS pr, TRY_CAST(quantity AS DOUBLE) AS q
  FROM purchases_raw),
c AS (
  SELECT d, CASE WHEN pr IS NULL OR isnan(pr) OR isinf(pr) THEN 0.0 ELSE pr END
            * CASE WHEN q IS NULL OR isnan(q) OR isinf(q) THEN 0 ELSE CAST(trunc(q) AS INTEGER) END AS rev
  FROM p
  WHERE d IS NOT NULL AND st IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',
               'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',
               'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC')),
s AS (SELECT last_day(d) AS month_end, sum(rev) AS revenue FROM c GROUP BY 1),
sp AS (SELECT last_day(CAST(m AS DATE)) AS month_end
       FROM (SELECT date_trunc('month', min(d)) AS lo, date_trunc('month', max(d)) AS hi FROM c WHERE d IS NOT NULL) b,
            generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m) WHERE b.lo IS NOT NULL)
SELECT sp.month_end, coalesce(s.revenue, 0.0) AS revenue FROM sp LEFT JOIN s USING (month_end)
