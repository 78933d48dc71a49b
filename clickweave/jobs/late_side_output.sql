-- Clicks too late even for one minute of allowed lateness (10 s windows, 2 s disorder).
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
             ts_ms - ts_ms % 10000 AS ws FROM c),
k AS (SELECT *, ws + 10000 AS we,
             CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time' WHEN wm < ws + 9999 + 60000 THEN 'correction' ELSE 'late' END AS cls
      FROM w)
SELECT seq, "user", url, ts_ms, wm AS watermark FROM k WHERE cls = 'late'
