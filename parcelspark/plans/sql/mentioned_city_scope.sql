-- Shipments of the city named in the question 'How are deliveries to Ashbury Falls doing this week?'.
WITH c AS (
  SELECT arg_min(destination_city, order_id) AS chosen FROM shipments
  WHERE destination_city IS NOT NULL
    AND contains(lower('How are deliveries to Ashbury Falls doing this week?'), lower(destination_city))
)
SELECT order_id, destination_city, chosen AS matched_city
FROM shipments, c WHERE chosen IS NULL OR destination_city = chosen
