-- One report per sliding window listing its two most visited URLs.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT (ts_ms - ts_ms % 5000) - k * 5000 AS window_start, url FROM c, range(2) t(k)),
n AS (SELECT window_start, url, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rk FROM n QUALIFY rk <= 2)
SELECT window_start, window_start + 10000 AS window_end, list(url ORDER BY rk) AS urls, list(cnt ORDER BY rk) AS counts,
       string_agg('No. ' || rk || ' url: ' || url || ' count: ' || cnt, chr(10) ORDER BY rk) AS report
FROM r GROUP BY window_start
