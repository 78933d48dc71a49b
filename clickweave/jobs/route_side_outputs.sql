-- Route per click: a for the crawler, b for the empty-string user, main otherwise.
SELECT DISTINCT seq, CASE WHEN "user" = 'svc-prefetch' THEN 'a' WHEN "user" = '' THEN 'b' ELSE 'main' END AS route
FROM click_log
