-- One document per route id and kind from the first source (build, apply, eval) with a non-empty JSON object.
WITH d AS (SELECT DISTINCT * FROM route_documents WHERE route_id <> ''),
u AS (SELECT *, CASE source WHEN 'build' THEN 0 WHEN 'apply' THEN 1 ELSE 2 END AS p FROM d
      WHERE source IN ('build', 'apply', 'eval') AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND len(json_keys(body)) > 0)
SELECT route_id, kind, arg_min(source, (p, body)) AS source, arg_min(body, (p, body)) AS body,
       CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM u GROUP BY route_id, kind
