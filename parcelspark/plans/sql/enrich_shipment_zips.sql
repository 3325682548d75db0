-- Shipments with destination city and state replaced by the zero-padded zip lookup.
WITH z AS (
  SELECT DISTINCT ON (zip5) zip5, city, state_id FROM (
    SELECT CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip5, * FROM zip_codes)
  ORDER BY zip5, position),
s AS (SELECT * REPLACE (CASE WHEN length(destination_zip_code) < 5 THEN lpad(destination_zip_code, 5, '0')
                             ELSE destination_zip_code END AS destination_zip_code) FROM shipments)
SELECT s.* REPLACE (coalesce(z.city, 'Unknown City') AS destination_city,
                    coalesce(z.state_id, 'XX') AS destination_state_code)
FROM s LEFT JOIN z ON s.destination_zip_code = z.zip5
