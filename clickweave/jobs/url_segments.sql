-- Non-empty path segments of every URL with their positions.
WITH c AS (SELECT DISTINCT ON (seq) seq, list_filter(string_split(url, '/'), lambda x: x <> '') AS s FROM click_log WHERE url IS NOT NULL)
SELECT seq, generate_subscripts(s, 1) - 1 AS pos, unnest(s) AS segment FROM c
