-- Clicks per URL per 10 s tumbling window.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)
SELECT url, ts_ms - ts_ms % 10000 AS window_start, ts_ms - ts_ms % 10000 + 10000 AS window_end, count(*) AS cnt
FROM c WHERE url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
