-- Arrival records and one wall-clock timer per user and arrival time plus 10 s.
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log WHERE "user" IS NOT NULL)
SELECT 'arrival' AS kind, seq, "user", ingest_time AS at FROM c
UNION ALL
SELECT 'timer', min(seq), "user", ingest_time + INTERVAL 10 SECOND FROM c GROUP BY "user", ingest_time + INTERVAL 10 SECOND
