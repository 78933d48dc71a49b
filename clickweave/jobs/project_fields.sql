-- Each click as user, url and the constant one.
SELECT DISTINCT seq, "user", url, 1::BIGINT AS one FROM click_log
