-- On every second click of a user, its last ten clicks summarised.
WITH c AS (SELECT DISTINCT ON (seq) seq, "user", url FROM click_log WHERE "user" IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY seq) AS n, min(seq) OVER w AS first_seq,
             count(*) OVER w AS cnt, list(url) OVER w AS urls
      FROM c WINDOW w AS (PARTITION BY "user" ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT "user", seq AS end_seq, first_seq, cnt,
       length(list_distinct(list_filter(urls, lambda x: x IS NOT NULL))) AS distinct_urls
FROM r WHERE n % 2 = 0
