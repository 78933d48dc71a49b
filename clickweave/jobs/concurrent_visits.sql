-- Visits open per 10 s window and their peak. 30 s without a click end a visit.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) > 30000, true)::INT AS first FROM c),
n AS (SELECT *, sum(first) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS visit FROM g),
v AS (SELECT min(ts_ms) AS a, max(ts_ms) + 30000 AS b FROM n GROUP BY "user", visit),
w AS (SELECT *, unnest(range(a - a % 10000, b, 10000)) AS window_start FROM v),
e AS (SELECT window_start, greatest(a, window_start) AS moment, 1 AS more FROM w
      UNION ALL SELECT window_start, b, -1 FROM w WHERE b < window_start + 10000),
l AS (SELECT window_start, sum(more) OVER (PARTITION BY window_start ORDER BY moment) AS open FROM e),
p AS (SELECT window_start, max(open) AS peak FROM l GROUP BY window_start)
SELECT window_start, window_start + 10000 AS window_end, count(*) FILTER (WHERE a >= window_start) AS started,
       count(*) AS visits, any_value(peak) AS peak
FROM w JOIN p USING (window_start) GROUP BY window_start
