-- Two most active users per 10 s tumbling window.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log),
n AS (SELECT ts_ms - ts_ms % 10000 AS window_start, "user", count(*) AS cnt FROM c
      WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL)
SELECT window_start, window_start + 10000 AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, "user" COLLATE "binary") AS rank, "user", cnt
FROM n QUALIFY rank <= 2
