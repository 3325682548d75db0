-- Route counts per score in shared distance and duration bins (edge arithmetic in integer units of 1e-10).
WITH l AS (
  SELECT 'distance_km' AS measure, route_score, CAST(round(actual_route_distance_km * 1e10) AS HUGEINT) AS x
  FROM route_ops WHERE route_score IS NOT NULL AND actual_route_distance_km IS NOT NULL
  UNION ALL
  SELECT 'duration_hours', route_score, CAST(round(actual_route_duration_hours * 1e10) AS HUGEINT)
  FROM route_ops WHERE route_score IS NOT NULL AND actual_route_duration_hours IS NOT NULL),
b AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM l GROUP BY 1),
cand AS (SELECT CAST(m AS HUGEINT) * CAST(pow(10, k) AS HUGEINT) AS s FROM (VALUES (1), (2), (5)) t(m), range(0, 23) r(k)),
st AS (SELECT measure, lo, hi, CASE WHEN hi = lo THEN CAST(10000000000 AS HUGEINT)
                                    ELSE (SELECT min(s) FROM cand WHERE hi - lo <= 15 * s) END AS step FROM b),
sb AS (SELECT *, CAST(floor(lo::DOUBLE / step) AS HUGEINT) * step AS start FROM st),
bb AS (SELECT *, greatest(1, CAST(ceil((hi - start)::DOUBLE / step) AS BIGINT)) AS bins FROM sb),
idx AS (SELECT l.measure, route_score, least(bins - 1, CAST(floor((x - start)::DOUBLE / step) AS BIGINT)) AS i
        FROM l JOIN bb USING (measure)),
cnt AS (SELECT measure, route_score, i, count(*) AS n FROM idx GROUP BY ALL),
sp AS (SELECT DISTINCT measure, route_score FROM l),
grid AS (SELECT sp.measure, sp.route_score, bb.start, bb.step, unnest(range(0, bb.bins)) AS i FROM sp JOIN bb USING (measure))
SELECT g.measure, g.route_score, CAST(g.i AS INTEGER) AS bin_index,
       (g.start + g.i * g.step)::DOUBLE / 1e10 AS bin_start, (g.start + (g.i + 1) * g.step)::DOUBLE / 1e10 AS bin_end,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS routes
FROM grid g LEFT JOIN cnt ON cnt.measure = g.measure AND cnt.route_score = g.route_score AND cnt.i = g.i
