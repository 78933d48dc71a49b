-- URL length in code points.
SELECT DISTINCT seq, length(url)::INTEGER AS url_length FROM click_log
