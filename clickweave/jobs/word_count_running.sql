-- For every token in arrival order, the equal tokens so far.
WITH t AS (SELECT file, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines),
p AS (SELECT file, line_no, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS word FROM t)
SELECT file, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file, line_no, pos ROWS UNBOUNDED PRECEDING) AS cnt FROM p
