-- Shipments whose zero-padded zip matches no zip-code listing, against all shipments.
WITH z AS (SELECT DISTINCT CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip5 FROM zip_codes),
s AS (SELECT CASE WHEN length(destination_zip_code) < 5 THEN lpad(destination_zip_code, 5, '0')
                  ELSE destination_zip_code END AS z FROM shipments),
a AS (SELECT count(*) AS total_orders, count_if(z.zip5 IS NULL) AS unmapped_orders FROM s LEFT JOIN z ON s.z = z.zip5)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(unmapped_orders AS BIGINT) AS unmapped_orders,
       100.0::DOUBLE * unmapped_orders / nullif(total_orders, 0) AS unmapped_pct FROM a
