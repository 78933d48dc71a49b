-- Per-URL 10 s tumbling counts rendered as UrlViewCount lines.
CREATE OR REPLACE MACRO readable(ms) AS CASE WHEN ms IS NULL THEN NULL ELSE
  strftime(make_timestamp((ms // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') || '.' ||
  coalesce(nullif(rtrim(lpad((ms % 1000)::VARCHAR, 3, '0'), '0'), ''), '0') END;
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
n AS (SELECT url, ts_ms - ts_ms % 10000 AS window_start, ts_ms - ts_ms % 10000 + 10000 AS window_end, count(*) AS cnt
      FROM c GROUP BY ALL)
SELECT *, 'UrlViewCount{url=''' || url || ''', count=' || cnt || ', windowStart=' || readable(window_start) ||
          ', windowEnd=' || readable(window_end) || '}' AS line FROM n
