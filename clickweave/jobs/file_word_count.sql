-- Occurrences of every token over all lines.
WITH t AS (SELECT file, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines),
p AS (SELECT file, line_no, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS word FROM t)
SELECT word, count(*) AS cnt FROM p GROUP BY word
