-- Per-URL 10 s counts emitted after the first later rise of the watermark to the window's last millisecond.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL),
m AS (SELECT seq, max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS hi,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hi FROM c),
rises AS (SELECT seq, hi FROM m WHERE prev_hi IS NULL OR hi > prev_hi),
t AS (SELECT c.url, c.ts_ms - c.ts_ms % 10000 AS ws,
             (SELECT min(r.seq) FROM rises r WHERE r.seq > c.seq AND r.hi - 1 >= c.ts_ms - c.ts_ms % 10000 + 9999) AS fire FROM c),
g AS (SELECT url, ws, fire, count(*) AS cnt FROM t GROUP BY ALL)
SELECT url, ws AS window_start, ws + 10000 AS window_end,
       row_number() OVER (PARTITION BY url, ws ORDER BY fire NULLS LAST) AS emission, cnt, fire AS fired_after_seq
FROM g
