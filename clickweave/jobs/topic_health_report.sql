-- Per partition: records, redeliveries, gaps in the offsets, empty values and lines whose third field is no 64-bit integer.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") *, regexp_replace(CAST(value AS VARCHAR), '\\x[8-9A-F][0-9A-F]', '?', 'g') AS line
           FROM feed_records),
p AS (SELECT *, regexp_extract(string_split(line, ',')[3], '^(?:\\x[01][0-9A-F]| )*([+-]?[0-9]+)(?:\\x[01][0-9A-F]| )*$', 1) AS millis FROM r)
SELECT "partition", count(*) AS records,
       (SELECT count(*) FROM feed_records f WHERE f."partition" = p."partition") - count(*) AS redelivered,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND TRY_CAST(nullif(millis, '') AS BIGINT) IS NULL) AS rejects
FROM p GROUP BY "partition"
