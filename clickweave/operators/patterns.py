"""Two-step behaviour patterns: a user's consecutive actions equal a rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.windows import with_tumbling
from clickweave.plans.ordered import Agg, bucket_width, floor_bucket, running

# Rule tables are small by nature; above this many rows they are joined by shuffle.
MAX_BROADCAST_RULES = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Mark ``df`` for broadcasting only after checking that it is small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_previous(events: DataFrame, user: str = "user_id", action: str = "behavior", order: str = "seq",
                  width: int | None = None) -> DataFrame:
    """Add ``prev_seq`` and ``prev_action``: the user's row just before, in
    arrival order (its action may be null). Found as an exclusive running
    maximum of ``(seq, action)`` in arrival buckets, so a very active user is
    spread over many tasks."""
    wd = width if width is not None else bucket_width(events, order)
    prev = running(events, [order], {"_prev": Agg("max", F.struct(F.col(order).alias("s"), F.col(action).alias("a")))},
                   [floor_bucket(order, wd)], [user], exclusive=True)
    return prev.withColumn("prev_seq", F.col("_prev.s")).withColumn("prev_action", F.col("_prev.a")).drop("_prev")


def match_any(events: DataFrame, rules: DataFrame, user: str = "user_id", action: str = "behavior",
              order: str = "seq", width: int | None = None) -> DataFrame:
    """Every row whose previous action and own action equal a rule's
    ``(action1, action2)``; all rules apply at once, a rule published twice
    matches once. Returns ``user_id, first_seq, second_seq, action1, action2``
    plus the second row's other columns prefixed ``second_``."""
    pats = bounded_broadcast(rules.select("action1", "action2").where(
        F.col("action1").isNotNull() & F.col("action2").isNotNull()).distinct())
    prev = with_previous(events, user, action, order, width)
    m = prev.join(pats, (prev["prev_action"] == pats["action1"]) & (prev[action] == pats["action2"]), "inner")
    return m.select(F.col(user).alias("user_id"), F.col("prev_seq").alias("first_seq"),
                    F.col(order).alias("second_seq"), "action1", "action2", F.unix_millis("ts").alias("ts_ms"))


def rule_validity(rules: DataFrame, valid_from: str = "valid_from") -> DataFrame:
    """Each rule that is ever in force with ``[valid_from, valid_until)``: a rule is in
    force from its publication until the next one; of rules published at the
    same time the larger id wins. The rule table is small."""
    r = rules.withColumn("valid_from", F.col(valid_from))
    winner = Window.partitionBy("valid_from").orderBy(F.desc("rule_id"))
    latest = r.withColumn("_n", F.row_number().over(winner)).where("_n = 1").drop("_n")
    nxt = Window.orderBy("valid_from")
    return latest.withColumn("valid_until", F.lead("valid_from").over(nxt))


def in_force(pairs: DataFrame, ranges: DataFrame, action: str) -> Column:
    """Whether a rule of ``ranges`` matches a pair's actions and was in force at the second one."""
    return ((pairs["prev_action"] == ranges["action1"]) & (pairs[action] == ranges["action2"])
            & (pairs["ts"] >= ranges["valid_from"])
            & (ranges["valid_until"].isNull() | (pairs["ts"] < ranges["valid_until"])))


def match_latest_rule(events: DataFrame, rules: DataFrame, user: str = "user_id", action: str = "behavior",
                      order: str = "seq", width: int | None = None) -> DataFrame:
    """Rows whose previous and own actions equal the single rule in force at
    the row's event time. Equality on the actions keeps this an equi-join
    against the broadcast rule ranges."""
    ranges = bounded_broadcast(rule_validity(rules).select("rule_id", "action1", "action2", "valid_from", "valid_until"))
    prev = with_previous(events, user, action, order, width)
    m = prev.join(ranges, in_force(prev, ranges, action), "inner")
    return m.select(F.col(user).alias("user_id"), F.col("prev_seq").alias("first_seq"),
                    F.col(order).alias("second_seq"), "rule_id", "action1", "action2")


def pattern_counts(matches: DataFrame, size_ms: int) -> DataFrame:
    """Matches and distinct users per pattern and tumbling window of the second
    step's event time."""
    w = with_tumbling(matches, "ts_ms", size_ms)
    return w.groupBy("action1", "action2", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("user_id").alias("users"))
