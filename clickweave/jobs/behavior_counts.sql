-- Running count per user and behaviour.
WITH b AS (SELECT DISTINCT ON (seq) * FROM behaviors WHERE behavior IS NOT NULL)
SELECT seq, user_id, behavior, count(*) OVER (PARTITION BY user_id, behavior ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt FROM b
