-- Three text rows per click: user, url and event time.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)
SELECT seq, 0::BIGINT AS pos, "user" AS value FROM c
UNION ALL SELECT seq, 1, url FROM c
UNION ALL SELECT seq, 2, ts_ms::VARCHAR FROM c
