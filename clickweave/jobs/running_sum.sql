-- Running quantity per user over rows with a quantity.
WITH b AS (SELECT DISTINCT ON (seq) * FROM behaviors WHERE qty IS NOT NULL)
SELECT seq, user_id, sum(qty) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS qty_sum FROM b
