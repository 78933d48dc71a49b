-- Running number of buys over all users.
WITH b AS (SELECT DISTINCT ON (seq) * FROM behaviors WHERE behavior = 'buy')
SELECT seq, count(*) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total FROM b
