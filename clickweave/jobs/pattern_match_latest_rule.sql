-- Consecutive behaviours equal to the single rule in force at the second step.
WITH b AS (SELECT DISTINCT ON (seq) * FROM behaviors),
p AS (SELECT *, lag(seq) OVER w AS first_seq, lag(behavior) OVER w AS prev FROM b WINDOW w AS (PARTITION BY user_id ORDER BY seq)),
f AS (SELECT p.*, (SELECT max_by(rule_id, (epoch_ms(valid_from)::HUGEINT << 64) + rule_id) FROM behavior_rules r WHERE r.valid_from <= p.ts) AS rid FROM p)
SELECT user_id, first_seq, seq AS second_seq, r.rule_id, r.action1, r.action2
FROM f JOIN behavior_rules r ON r.rule_id = f.rid WHERE f.prev = r.action1 AND f.behavior = r.action2
