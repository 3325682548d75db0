-- Destination coordinates without rows lacking either coordinate.
SELECT destination_latitude AS lat, destination_longitude AS lon FROM shipments
WHERE destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL
