-- Clicks per URL in 10 s windows starting every 5 s.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log),
w AS (SELECT url, (ts_ms - ts_ms % 5000) - k * 5000 AS window_start FROM c, range(2) t(k)
      WHERE url IS NOT NULL AND ts_ms IS NOT NULL)
SELECT url, window_start, window_start + 10000 AS window_end, count(*) AS cnt FROM w GROUP BY ALL
