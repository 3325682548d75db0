-- Rate-card list price per order and its gap to the recorded cost.
WITH s AS (SELECT DISTINCT ON (order_id) order_id, carrier, is_prime_member, delivery_cost FROM shipments),
p AS (
  SELECT *, round(CASE WHEN coalesce(is_prime_member, false)
                       THEN (CASE WHEN carrier = 'OWNFLEET' THEN 5.0 ELSE 4.0 END) * 1.2
                       ELSE (CASE WHEN carrier = 'OWNFLEET' THEN 5.0 ELSE 4.0 END) END, 2)::DOUBLE AS list_cost
  FROM s
)
SELECT order_id, carrier, is_prime_member, list_cost, delivery_cost - list_cost AS price_gap FROM p
