-- Rows the CLICKS table gains: clicks with user and url present and at most 100 characters.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)
SELECT "user" AS "USER", url AS "URL", ts_ms AS "timestamp" FROM c
WHERE "user" IS NOT NULL AND url IS NOT NULL AND length("user") <= 100 AND length(url) <= 100
