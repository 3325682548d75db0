-- The 10 most frequent destination cities with counts and shares.
WITH g AS (SELECT destination_city AS value, count(*) AS n FROM shipments WHERE destination_city IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS count,
       n::DOUBLE / (SELECT sum(n) FROM g) AS share
FROM g ORDER BY n DESC, value LIMIT 10
