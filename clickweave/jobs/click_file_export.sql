-- Every click as an Event line with the UTC hour of its arrival.
CREATE OR REPLACE MACRO readable(ms) AS CASE WHEN ms IS NULL THEN NULL ELSE
  strftime(make_timestamp((ms // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') || '.' ||
  coalesce(nullif(rtrim(lpad((ms % 1000)::VARCHAR, 3, '0'), '0'), ''), '0') END;
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)
SELECT seq, 'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp=' ||
            coalesce(readable(ts_ms), 'null') || '}' AS line,
       strftime(ingest_time AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket FROM c
