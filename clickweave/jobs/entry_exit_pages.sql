-- Per page: visits that begin there, end there, or are that one click. 30 s without a click end a visit.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
e AS (SELECT url, coalesce(ts_ms - lag(ts_ms) OVER w > 30000, true) AS first, coalesce(lead(ts_ms) OVER w - ts_ms > 30000, true) AS last
      FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, seq))
SELECT url, count(*) FILTER (WHERE first) AS entries, count(*) FILTER (WHERE last) AS exits,
       count(*) FILTER (WHERE first AND last) AS bounces
FROM e WHERE first OR last GROUP BY url
