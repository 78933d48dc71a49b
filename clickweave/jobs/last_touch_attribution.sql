-- Each response with the latest impression of its key at or before it.
SELECT r.seq, r.key, r.tag, r.ts_ms,
       (SELECT max({'t': l.ts_ms, 's': l.seq}) FROM tag_stream l WHERE l.side = 'L' AND l.key = r.key AND l.ts_ms <= r.ts_ms).s AS impression_seq,
       r.ts_ms - (SELECT max(l.ts_ms) FROM tag_stream l WHERE l.side = 'L' AND l.key = r.key AND l.ts_ms <= r.ts_ms) AS delay_ms
FROM tag_stream r WHERE r.side = 'R'
