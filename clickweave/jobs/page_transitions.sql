-- Consecutive clicks of a user, counted per (from URL, to URL) with distinct users.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL),
p AS (SELECT "user", lag(url) OVER (PARTITION BY "user" ORDER BY seq) AS from_url,
             lag(seq) OVER (PARTITION BY "user" ORDER BY seq) AS prev_seq, url AS to_url FROM c)
SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT "user") AS users
FROM p WHERE prev_seq IS NOT NULL AND from_url IS NOT NULL AND to_url IS NOT NULL GROUP BY ALL
