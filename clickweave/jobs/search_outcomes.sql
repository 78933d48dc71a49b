-- Per search term: searches, searchers, and searches with an item page within 30 s and before the next search.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS pos FROM c),
q AS (SELECT "user", ts_ms, pos, substr(url, 12) AS term,
             coalesce(lead(pos) OVER (PARTITION BY "user" ORDER BY pos), 9e18) AS next_pos
      FROM s WHERE starts_with(url, './search?q=')),
a AS (SELECT DISTINCT q."user", q.pos FROM q JOIN s ON s."user" = q."user" AND s.pos > q.pos AND s.pos < q.next_pos
      WHERE starts_with(s.url, './item?') AND s.ts_ms <= q.ts_ms + 30000)
SELECT term, count(*) AS searches, count(DISTINCT q."user") AS searchers, count(a.pos) AS answered,
       answered::DOUBLE / searches AS answered_share
FROM q LEFT JOIN a ON a."user" = q."user" AND a.pos = q.pos GROUP BY term
