-- Two most visited URLs per 10 s window sliding by 5 s, ranked by count then URL.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log),
w AS (
  SELECT (ts_ms - ts_ms % 5000) - k * 5000 AS window_start, url
  FROM c, range(2) t(k)
  WHERE url IS NOT NULL AND ts_ms IS NOT NULL
), n AS (
  SELECT window_start, window_start + 10000 AS window_end, url, count(*) AS cnt FROM w GROUP BY ALL
)
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url COLLATE "binary") AS rank, url, cnt
FROM n QUALIFY rank <= 2
