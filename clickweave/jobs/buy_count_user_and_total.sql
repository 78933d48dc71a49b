-- Running buys of the user and of all users.
WITH b AS (SELECT DISTINCT ON (seq) * FROM behaviors WHERE behavior = 'buy')
SELECT seq, user_id, count(*) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS user_buys,
       count(*) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total FROM b
