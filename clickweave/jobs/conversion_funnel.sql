-- Per product: users who viewed it, then put it into the cart, then bought it.
WITH b AS (SELECT DISTINCT ON (seq) * FROM behaviors WHERE product IS NOT NULL),
v AS (SELECT DISTINCT product, user_id FROM b WHERE behavior = 'pv'),
c AS (SELECT DISTINCT c.product, c.user_id, c.ts FROM b c JOIN b p ON p.product = c.product AND p.user_id = c.user_id
      WHERE c.behavior = 'cart' AND p.behavior = 'pv' AND p.ts <= c.ts),
o AS (SELECT DISTINCT o.product, o.user_id FROM b o JOIN c ON c.product = o.product AND c.user_id = o.user_id
      WHERE o.behavior = 'buy' AND c.ts <= o.ts)
SELECT v.product, count(*) AS viewers,
       count(*) FILTER (WHERE (v.product, v.user_id) IN (SELECT (product, user_id) FROM c)) AS carters,
       count(*) FILTER (WHERE (v.product, v.user_id) IN (SELECT (product, user_id) FROM o)) AS buyers,
       buyers::DOUBLE / viewers AS conversion
FROM v GROUP BY v.product
