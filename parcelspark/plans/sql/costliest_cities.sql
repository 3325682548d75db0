-- The 3 destination cities with the highest mean delivery cost.
WITH g AS (SELECT destination_city AS city, avg(CAST(delivery_cost AS DECIMAL(18,8)))::DOUBLE AS avg_cost
           FROM shipments WHERE destination_city IS NOT NULL AND delivery_cost IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_cost DESC, city) AS INTEGER) AS rank, city, avg_cost
FROM g ORDER BY avg_cost DESC, city LIMIT 3
