-- Each click with the watermark (2 s disorder) it met and how late it was.
WITH c AS (SELECT DISTINCT ON (seq) seq, ts_ms FROM click_log WHERE ts_ms IS NOT NULL),
w AS (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark FROM c)
SELECT seq, ts_ms, watermark, coalesce(ts_ms <= watermark, false) AS is_late,
       CASE WHEN ts_ms <= watermark THEN watermark - ts_ms ELSE 0 END AS late_ms FROM w
