-- For every two products bought by one user: buyers of both, of each, and lift over chance.
WITH b AS (SELECT DISTINCT user_id, product FROM behaviors WHERE behavior = 'buy' AND product IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product < y.product GROUP BY ALL)
SELECT p.*, a.n AS buyers_a, o.n AS buyers_b,
       buyers * (SELECT count(DISTINCT user_id) FROM b) / (a.n::DOUBLE * o.n) AS lift
FROM p JOIN n a ON a.product = product_a JOIN n o ON o.product = product_b
