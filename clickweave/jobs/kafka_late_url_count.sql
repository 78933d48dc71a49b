-- Topic clicks in arrival order counted per URL and 10 s window with 2 s disorder and one minute of lateness.
WITH f AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_records WHERE value IS NOT NULL),
d AS (SELECT "partition", "offset", "timestamp", string_split(decode(value, 'replace'), ',') AS p FROM f),
c AS (SELECT "partition", "offset", epoch_us("timestamp") AS t, trim(p[2], chr(9) || chr(10) || chr(13) || ' ') AS url,
             TRY_CAST(trim(p[3], chr(9) || chr(10) || chr(13) || ' ') AS BIGINT) AS ts_ms
      FROM d WHERE len(p) >= 3 AND regexp_full_match(trim(p[3], chr(9) || chr(10) || chr(13) || ' '), '[+-]?[0-9]+')),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY t, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
             ts_ms - (ts_ms % 10000 + 10000) % 10000 AS ws FROM c WHERE ts_ms IS NOT NULL),
k AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time' WHEN wm < ws + 9999 + 60000 THEN 'correction' ELSE 'late' END AS cls FROM w),
o AS (SELECT url, ws, count(*) AS n FROM k WHERE cls = 'on_time' GROUP BY ALL)
SELECT url, ws AS window_start, ws + 10000 AS window_end, n AS cnt, 'on_time' AS kind FROM o
UNION ALL
SELECT k.url, k.ws, k.ws + 10000, coalesce(o.n, 0) + row_number() OVER (PARTITION BY k.url, k.ws ORDER BY k.t, k."partition", k."offset"), 'correction'
FROM k LEFT JOIN o USING (url, ws) WHERE k.cls = 'correction'
