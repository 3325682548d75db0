-- Top 50 product codes and top 15 states by revenue, weighted within the top group.
WITH p AS (
  SELECT upper(regexp_replace(shipping_address_state, '^\s+|\s+$', '', 'g')) AS st, product_code,
         TRY_CAST(purchase_price_per_unit AS DOUBLE) AS pr, TRY_CAST(quantity AS DOUBLE) AS q
  FROM purchases_raw),
c AS (
  SELECT product_code, st, CASE WHEN pr IS NULL OR isnan(pr) OR isinf(pr) THEN 0.0 ELSE pr END
               * CASE WHEN q IS NULL OR isnan(q) OR isinf(q) THEN 0 ELSE CAST(trunc(q) AS INTEGER) END AS rev
  FROM p
  WHERE st IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',
               'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',
               'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC')),
pc AS (SELECT product_code AS k, sum(rev) AS revenue FROM c GROUP BY 1 ORDER BY revenue DESC, k COLLATE "C" LIMIT 50),
sc AS (SELECT st AS k, sum(rev) AS revenue FROM c GROUP BY 1 ORDER BY revenue DESC, k COLLATE "C" LIMIT 15)
SELECT 'product_code' AS kind, CAST(row_number() OVER (ORDER BY revenue DESC, k COLLATE "C") AS INTEGER) AS rank,
       k AS key_value, revenue, revenue / (SELECT sum(revenue) FROM pc) AS weight FROM pc
UNION ALL
SELECT 'state', CAST(row_number() OVER (ORDER BY revenue DESC, k COLLATE "C") AS INTEGER), k, revenue,
       revenue / (SELECT sum(revenue) FROM sc) FROM sc
