-- Order counts in round-edged delivery cost bins, at most about 15 bins.
-- Edge arithmetic runs on integers in units of 1e-10.
WITH v AS (SELECT CAST(round(delivery_cost * 1e10) AS HUGEINT) AS x FROM shipments WHERE delivery_cost IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v HAVING count(*) > 0),
cand AS (SELECT CAST(m AS HUGEINT) * CAST(pow(10, k) AS HUGEINT) AS s FROM (VALUES (1), (2), (5)) t(m), range(0, 23) r(k)),
st AS (SELECT lo, hi, CASE WHEN hi = lo THEN CAST(10000000000 AS HUGEINT)
                           ELSE (SELECT min(s) FROM cand WHERE hi - lo <= 15 * s) END AS step FROM b),
sb AS (SELECT lo, hi, step, CAST(floor(lo::DOUBLE / step) AS HUGEINT) * step AS start FROM st),
bb AS (SELECT *, greatest(1, CAST(ceil((hi - start)::DOUBLE / step) AS BIGINT)) AS bins FROM sb),
idx AS (SELECT least(bins - 1, CAST(floor((x - start)::DOUBLE / step) AS BIGINT)) AS i FROM v, bb),
cnt AS (SELECT i, count(*) AS n FROM idx GROUP BY i)
SELECT CAST(r.i AS INTEGER) AS bin_index,
       (start + r.i * step)::DOUBLE / 1e10 AS bin_start,
       (start + (r.i + 1) * step)::DOUBLE / 1e10 AS bin_end,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS orders
FROM bb, range(0, (SELECT bins FROM bb)) r(i) LEFT JOIN cnt ON cnt.i = r.i
