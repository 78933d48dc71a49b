-- Views, exact unique users and views per user in 10 s windows starting every 2 s.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log),
w AS (SELECT "user", (ts_ms - ts_ms % 2000) - k * 2000 AS window_start FROM c, range(5) t(k)
      WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL)
SELECT window_start, window_start + 10000 AS window_end, count(*) AS pv, count(DISTINCT "user") AS uv,
       count(*) / count(DISTINCT "user") AS pv_per_uv
FROM w GROUP BY ALL
