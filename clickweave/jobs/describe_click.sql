-- One sentence per click naming user, event time and URL.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)
SELECT seq, '用户' || coalesce("user", 'null') || '在' || coalesce(ts_ms::VARCHAR, 'null') || '访问了' || coalesce(url, 'null') AS line FROM c
