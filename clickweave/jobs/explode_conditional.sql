-- The url for the crawler's clicks, all three fields for the empty-string user.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)
SELECT seq, 0::BIGINT AS pos, url AS value FROM c WHERE "user" = 'svc-prefetch'
UNION ALL SELECT seq, 0, "user" FROM c WHERE "user" = ''
UNION ALL SELECT seq, 1, url FROM c WHERE "user" = ''
UNION ALL SELECT seq, 2, ts_ms::VARCHAR FROM c WHERE "user" = ''
