-- Outputs of three independent filters: the crawler, the empty-string user, and neither.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log)
SELECT seq, 'a' AS output FROM c WHERE "user" = 'svc-prefetch'
UNION ALL SELECT seq, 'b' FROM c WHERE "user" = ''
UNION ALL SELECT seq, 'neither' FROM c WHERE "user" <> 'svc-prefetch' AND "user" <> ''
