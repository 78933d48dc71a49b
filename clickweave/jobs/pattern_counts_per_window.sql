-- Matches and distinct users per pattern and 10 s window of the second step.
WITH b AS (SELECT DISTINCT ON (seq) * FROM behaviors),
p AS (SELECT *, lag(behavior) OVER (PARTITION BY user_id ORDER BY seq) AS prev, epoch_ms(ts) AS t FROM b),
r AS (SELECT DISTINCT action1, action2 FROM behavior_rules)
SELECT action1, action2, t - t % 10000 AS window_start, t - t % 10000 + 10000 AS window_end, count(*) AS matches,
       count(DISTINCT user_id) AS users
FROM p JOIN r ON p.prev = r.action1 AND p.behavior = r.action2 GROUP BY ALL
