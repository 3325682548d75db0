-- The 10 product titles with the highest revenue over cleaned, titled purchase lines.
WITH p AS (
  SELECT upper(regexp_replace(shipping_address_state, '^\s+|\s+$', '', 'g')) AS st, title,
         TRY_CAST(purchase_price_per_unit AS DOUBLE) AS pr, TRY_CAST(quantity AS DOUBLE) AS q
  FROM purchases_raw),
c AS (
  SELECT title, CASE WHEN pr IS NULL OR isnan(pr) OR isinf(pr) THEN 0.0 ELSE pr END
               * CASE WHEN q IS NULL OR isnan(q) OR isinf(q) THEN 0 ELSE CAST(trunc(q) AS INTEGER) END AS rev
  FROM p
  WHERE title IS NOT NULL AND title <> '' AND st IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',
               'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',
               'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC')),
g AS (SELECT title AS product_title, sum(rev) AS revenue FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_title COLLATE "C") AS INTEGER) AS rank, product_title, revenue
FROM g ORDER BY revenue DESC, product_title COLLATE "C" LIMIT 10
