-- The oldest person so far per gender (earliest on equal ages).
WITH p AS (SELECT * FROM person_feed WHERE gender IS NOT NULL AND age IS NOT NULL),
b AS (SELECT seq, gender, max({'a': age, 's': -seq, 'n': name}) OVER (PARTITION BY gender ORDER BY seq ROWS UNBOUNDED PRECEDING) AS r FROM p)
SELECT seq, gender, -r.s AS max_seq, r.n AS name, r.a AS age FROM b
