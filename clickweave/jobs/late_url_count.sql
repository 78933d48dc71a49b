-- On-time count per URL window, then one corrected count per allowed-late click.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
             ts_ms - ts_ms % 10000 AS ws FROM c),
k AS (SELECT *, ws + 10000 AS we,
             CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time' WHEN wm < ws + 9999 + 60000 THEN 'correction' ELSE 'late' END AS cls
      FROM w),
o AS (SELECT url, ws, we, count(*) AS n FROM k WHERE cls = 'on_time' GROUP BY ALL)
SELECT url, ws AS window_start, we AS window_end, n AS cnt, 'on_time' AS kind FROM o
UNION ALL
SELECT k.url, k.ws, k.we, coalesce(o.n, 0) + row_number() OVER (PARTITION BY k.url, k.ws ORDER BY k.seq), 'correction'
FROM k LEFT JOIN o USING (url, ws) WHERE k.cls = 'correction'
