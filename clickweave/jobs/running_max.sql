-- Latest event time per user so far, with the url of the user's first click.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL)
SELECT seq, "user", first_value(url) OVER w AS url, max(ts_ms) OVER w AS max_ts_ms
FROM c WINDOW w AS (PARTITION BY "user" ORDER BY seq ROWS UNBOUNDED PRECEDING)
