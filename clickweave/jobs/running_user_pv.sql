-- Each click with its user's clicks so far.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL)
SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS pv FROM c
