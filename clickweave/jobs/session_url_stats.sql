-- Per user session: span, clicks and distinct URLs.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) <= 2000 THEN 0 ELSE 1 END AS st FROM c),
s AS (SELECT *, sum(st) OVER (PARTITION BY "user" ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT "user", min(ts_ms) AS session_start, max(ts_ms) + 2000 AS session_end, count(*) AS clicks,
       count(DISTINCT url) AS distinct_urls, max(ts_ms) - min(ts_ms) AS duration_ms
FROM s GROUP BY "user", sid
