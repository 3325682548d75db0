-- Orders per carrier and shares of member and standard orders.
WITH g AS (
  SELECT carrier, count(*) AS orders, count_if(is_prime_member) AS m, count_if(NOT is_prime_member) AS s
  FROM shipments WHERE carrier IS NOT NULL GROUP BY carrier
)
SELECT carrier, CAST(orders AS BIGINT) AS orders,
       m::DOUBLE / nullif(sum(m) OVER (), 0) AS member_share,
       s::DOUBLE / nullif(sum(s) OVER (), 0) AS standard_share,
       CAST(row_number() OVER (ORDER BY orders DESC, carrier) AS INTEGER) AS rank
FROM g
