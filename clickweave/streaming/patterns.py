"""Two-step behaviour patterns over a stream, with each user's last action kept between micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.operators.patterns import bounded_broadcast, in_force, rule_validity, with_previous
from clickweave.streaming.sinks import write_batch
from clickweave.streaming.timers import BatchState

_LAST = StructType().add("user_id", "long").add("s", "long").add("a", "string")


def pattern_handler(state_root: str, match: Callable[[DataFrame], DataFrame], out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that pairs each row with the same user's row
    before it, also from an earlier micro-batch, and writes what ``match`` makes
    of the pairs.

    Rows come with ``seq``, ``user_id``, ``behavior`` and ``ts``. A row at or below the
    user's last ``seq`` is a redelivered copy and is skipped; nothing else is
    dropped, however late. Inside a batch the previous row is found in buckets, so
    one busy user is spread over many tasks.
    """
    state = BatchState(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = state.latest(batch.sparkSession, "last", batch_id, _LAST, ["user_id"]).persist()
        fresh = (batch.select("seq", "user_id", "behavior", "ts").distinct().join(last, "user_id", "left")
                 .where(F.col("s").isNull() | (F.col("seq") > F.col("s"))).persist())
        pairs = (with_previous(fresh)
                 .withColumn("prev_action", F.when(F.col("prev_seq").isNull(), F.col("a")).otherwise(F.col("prev_action")))
                 .withColumn("prev_seq", F.coalesce("prev_seq", "s")).where(F.col("prev_seq").isNotNull()))
        write_batch(match(pairs), out, batch_id)
        newest = fresh.groupBy("user_id").agg(F.max(F.struct(F.col("seq").alias("s"), F.col("behavior").alias("a"))).alias("l"))
        state.change(newest.select("user_id", "l.s", "l.a"), last, "last", batch_id, ["user_id"])
        fresh.unpersist()
        last.unpersist()

    return handle


def any_rule(rules: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Matches of all published patterns at once; a pattern published twice counts once."""
    patterns = bounded_broadcast(rules.select("action1", "action2").dropna().distinct())

    def match(pairs: DataFrame) -> DataFrame:
        both = (pairs["prev_action"] == patterns["action1"]) & (pairs["behavior"] == patterns["action2"])
        return pairs.join(patterns, both).select(
            "user_id", F.col("prev_seq").alias("first_seq"), F.col("seq").alias("second_seq"), "action1", "action2")

    return match


def latest_rule(rules_path: str) -> Callable[[DataFrame], DataFrame]:
    """Matches of the one pattern in force at the second step. The rules are read
    again for every micro-batch, so new ones apply from the next batch on."""
    def match(pairs: DataFrame) -> DataFrame:
        ranges = bounded_broadcast(rule_validity(pairs.sparkSession.read.parquet(rules_path)))
        return pairs.join(ranges, in_force(pairs, ranges, "behavior")).select(
            "user_id", F.col("prev_seq").alias("first_seq"), F.col("seq").alias("second_seq"), "rule_id", "action1", "action2")

    return match
