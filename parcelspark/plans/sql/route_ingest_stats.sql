-- Route records processed and failed, and processed records per city, with a total row.
WITH r AS (SELECT *, route_id <> '' AND json_valid(body) AND json_type(body) = 'OBJECT' AS ok
           FROM route_documents WHERE kind = 'route'),
c AS (SELECT coalesce(body->>'$.city', 'Unknown') AS city FROM r WHERE ok)
SELECT city, CAST(count(*) AS BIGINT) AS records, NULL::BIGINT AS failed FROM c GROUP BY city
UNION ALL
SELECT NULL, CAST(count_if(ok) AS BIGINT), CAST(count_if(NOT ok) AS BIGINT) FROM r
