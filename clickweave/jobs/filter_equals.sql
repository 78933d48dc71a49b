-- Clicks of the crawler account, compared exactly.
SELECT DISTINCT seq, "user", url, ts_ms FROM click_log WHERE "user" = 'svc-prefetch'
