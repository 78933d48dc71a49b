-- Occurrences of each URL path segment and the clicks containing it.
WITH c AS (SELECT DISTINCT ON (seq) seq, url FROM click_log WHERE url IS NOT NULL),
s AS (SELECT seq, unnest(list_filter(string_split(url, '/'), lambda x: x <> '')) AS segment FROM c)
SELECT segment, count(*) AS cnt, count(DISTINCT seq) AS clicks FROM s GROUP BY ALL
