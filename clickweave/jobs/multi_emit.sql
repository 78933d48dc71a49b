-- Extra lines for the crawler and the empty-string user, then every click's Event line.
CREATE OR REPLACE MACRO readable(ms) AS CASE WHEN ms IS NULL THEN NULL ELSE
  strftime(make_timestamp((ms // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') || '.' ||
  coalesce(nullif(rtrim(lpad((ms % 1000)::VARCHAR, 3, '0'), '0'), ''), '0') END;
WITH c AS (SELECT DISTINCT ON (seq) *, 'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') ||
            ''', timestamp=' || coalesce(readable(ts_ms), 'null') || '}' AS ev FROM click_log)
SELECT seq, 0::BIGINT AS pos, "user" || ' clicks ' || coalesce(url, 'null') AS line FROM c WHERE "user" = 'svc-prefetch'
UNION ALL SELECT seq, 1, ev FROM c WHERE "user" = 'svc-prefetch'
UNION ALL SELECT seq, 0, "user" FROM c WHERE "user" = ''
UNION ALL SELECT seq, 1, "user" FROM c WHERE "user" = ''
UNION ALL SELECT seq, 2, ev FROM c WHERE "user" = ''
UNION ALL SELECT seq, 0, ev FROM c WHERE "user" IS NULL OR "user" NOT IN ('svc-prefetch', '')
