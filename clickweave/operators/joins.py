"""Joins of two keyed event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.plans.ordered import Agg, bucket_width, floor_bucket, running


def split_sides(tags: DataFrame, side: str = "side") -> tuple[DataFrame, DataFrame]:
    return tags.where(F.col(side) == "L"), tags.where(F.col(side) == "R")


#: Joined pairs that one task should make at most for a single key.
PAIRS_PER_TASK = 1_000_000


def with_shares(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_shares``: over how many tasks a key's pairs are spread.

    A key's pairs are the product of its rows on both sides, known from one partial
    aggregation per side. Only keys above the limit are joined back, and each
    accounts for that many pairs of the result, so there are few of them.
    """
    l = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    r = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    shares = F.ceil(F.col("_l") * F.col("_r") / F.lit(pairs_per_task))
    large = l.join(r, key).select(key, shares.alias("_large")).where("_large > 1")
    one = F.coalesce("_large", F.lit(1).cast("bigint"))
    return tuple(side.join(large, key, "left").withColumn("_shares", one).drop("_large") for side in (left, right))


def join_two_streams(left: DataFrame, right: DataFrame, key: str = "key", ts: str = "ts_ms",
                     max_gap_ms: int | None = None, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Inner equi-join over all history: every left row with every right row of
    the same key (null keys match nothing), optionally only pairs at most
    ``max_gap_ms`` apart.

    A key with many pairs is spread over as many sub-keys as they need: its left
    rows are dealt out, its right rows repeated for each.
    Returns ``key, left_seq, left_ts_ms, right_seq, right_tag, right_ts_ms``."""
    left, right = with_shares(left, right, key, pairs_per_task)
    l = left.select(F.col(key).alias("key"), F.col("seq").alias("left_seq"), F.col(ts).alias("left_ts_ms"),
                    F.pmod(F.xxhash64("seq"), "_shares").alias("_salt"))
    r = right.select(F.col(key).alias("rkey"), F.col("seq").alias("right_seq"), F.col("tag").alias("right_tag"),
                     F.col(ts).alias("right_ts_ms"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_shares") - 1)).alias("_rsalt"))
    cond = (l["key"] == r["rkey"]) & (l["_salt"] == r["_rsalt"])
    if max_gap_ms is not None:
        cond = cond & (F.abs(l["left_ts_ms"] - r["right_ts_ms"]) <= F.lit(max_gap_ms))
    return l.join(r, cond, "inner").select("key", "left_seq", "left_ts_ms", "right_seq", "right_tag", "right_ts_ms")


def last_touch(touches: DataFrame, responses: DataFrame, key: str = "key", ts: str = "ts_ms", order: str = "seq") -> DataFrame:
    """Each response with ``touch_seq`` and ``touch_ts``: the latest touch of its key at
    or before it, the one with the largest ``order`` on ties; null if there is none.

    A running maximum over both sides in time buckets, so a hot key is spread over
    many tasks and no pairs are formed. Null keys match nothing.
    """
    touch = touches.where(F.col(key).isNotNull()).select(
        F.col(key), F.col(ts), F.lit(0).alias("_side"), F.col(order).alias("_order"), F.struct(ts, order).alias("_touch"))
    known = responses.where(F.col(key).isNotNull())
    both = touch.unionByName(known.select("*", F.lit(1).alias("_side"), F.col(order).alias("_order")), allowMissingColumns=True)
    found = running(both, [ts, "_side", "_order"], {"_last": Agg("max", F.col("_touch"))},
                    [floor_bucket(ts, bucket_width(both, ts))], [key]).where("_side = 1")
    credited = found.select(*responses.columns, F.col(f"_last.{order}").alias("touch_seq"), F.col(f"_last.{ts}").alias("touch_ts"))
    return credited.unionByName(responses.where(F.col(key).isNull()), allowMissingColumns=True)
