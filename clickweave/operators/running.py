"""Running aggregates: one output row per input row, in arrival order.

All of them are built on :func:`clickweave.plans.ordered.running`, which cuts
the arrival order into buckets, so neither a global order nor a very active
key is ever processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.plans.ordered import Agg, bucket_width, floor_bucket, running
from clickweave.session import materialize

#: Rows of one key that :func:`last_n_summary` puts in order together.
BLOCK_ROWS = 100_000


def _prepared(df: DataFrame, order: str, width: int | None) -> tuple[DataFrame, int]:
    """The input written once (width statistics and both branches of the
    ordered scan read it, instead of each repeating its deduplication) and the
    bucket width."""
    df = materialize(df, "running-input")
    return df, width if width is not None else bucket_width(df, order)


def running_count(df: DataFrame, keys: Sequence[str], order: str = "seq", name: str = "cnt",
                  width: int | None = None) -> DataFrame:
    """Rows of the same key so far, this one included."""
    df, wd = _prepared(df, order, width)
    return running(df, [order], {name: Agg("count", F.lit(1))}, [floor_bucket(order, wd)], keys)


def running_sum(df: DataFrame, keys: Sequence[str], value: str, name: str, order: str = "seq",
                width: int | None = None) -> DataFrame:
    df, wd = _prepared(df, order, width)
    return running(df, [order], {name: Agg("sum", F.col(value))}, [floor_bucket(order, wd)], keys)


def running_extreme(df: DataFrame, key: str, value: str, carry: str, largest: bool, name: str,
                    order: str = "seq", width: int | None = None) -> DataFrame:
    """Running max (or min) of ``value`` per key, with ``carry`` kept from the
    key's first row: the output can pair values of different rows."""
    df, wd = _prepared(df, order, width)
    aggs = {name: Agg("max" if largest else "min", F.col(value)),
            "_first": Agg("min", F.struct(F.col(order), F.col(carry).alias("v")))}
    out = running(df, [order], aggs, [floor_bucket(order, wd)], [key])
    return out.withColumn(carry, F.col("_first.v")).drop("_first")


def running_extreme_row(df: DataFrame, key: str, value: str, fields: Sequence[str], largest: bool,
                        order: str = "seq", width: int | None = None) -> DataFrame:
    """The whole row with the largest (or smallest) ``value`` so far per key;
    on equal values the earliest row wins. Adds ``best_<order>`` and
    ``best_<field>`` columns."""
    df, wd = _prepared(df, order, width)
    tie = -F.col(order) if largest else F.col(order)
    s = F.struct(F.col(value).alias("v"), tie.alias("t"), F.col(order).alias("o"),
                 *[F.col(f).alias(f"f_{f}") for f in fields])
    out = running(df, [order], {"_best": Agg("max" if largest else "min", s)}, [floor_bucket(order, wd)], [key])
    return out.select("*", F.col("_best.o").alias(f"best_{order}"),
                      *[F.col(f"_best.f_{f}").alias(f"best_{f}") for f in fields]).drop("_best")


def most_active(clicks: DataFrame, user: str = "user", order: str = "seq", width: int | None = None) -> DataFrame:
    """After every click, the user with the most clicks so far and that count.

    The leader changes exactly when a user's running count reaches the largest
    count so far, so the leader is the latest row holding the largest running
    count: a global running maximum of ``(count, seq, user)``.
    """
    clicks, wd = _prepared(clicks, order, width)
    pv = running(clicks, [order], {"_pv": Agg("count", F.lit(1))}, [floor_bucket(order, wd)], [user])
    lead = running(pv, [order], {"_lead": Agg("max", F.struct(F.col("_pv"), F.col(order), F.col(user).alias("u")))},
                   [floor_bucket(order, wd)])
    return lead.select(order, F.col("_lead.u").alias("leader"), F.col("_lead._pv").alias("leader_pv"))


def count_with_total(events: DataFrame, key: str, order: str = "seq", width: int | None = None) -> DataFrame:
    """Per row: the key's rows so far and all rows so far (global, not per task)."""
    events, wd = _prepared(events, order, width)
    per_key = running(events, [order], {"key_count": Agg("count", F.lit(1))}, [floor_bucket(order, wd)], [key])
    return running(per_key, [order], {"total": Agg("count", F.lit(1))}, [floor_bucket(order, wd)])


def last_n_summary(clicks: DataFrame, key: str, n_last: int, every: int, order: str = "seq",
                   value: str = "url", width: int | None = None) -> DataFrame:
    """On every ``every``-th row of a key, summarise its last ``n_last`` rows.

    Each row's rank within its key comes from a bucketed running count. Ranks are cut
    into blocks, and the last ``n_last - 1`` rows of a block also go to the next one. So
    every window lies in one block, a very active key is spread over many tasks, and
    hardly any row is sent twice.
    Returns ``key, end_seq, first_seq, cnt, distinct_values``.
    """
    ranked = running_count(clicks, [key], order, "_r", width)
    size, r = max(BLOCK_ROWS, n_last), F.col("_r")
    own = F.floor((r - 1) / F.lit(size))
    # Equal to ``own`` unless the next block's first windows reach back to this row.
    last = F.floor((r + F.lit(n_last - 2)) / F.lit(size))
    blocks = ranked.select(key, order, value, "_r", own.alias("_own"), F.explode(F.sequence(own, last)).alias("_block"))
    w = Window.partitionBy(key, "_block").orderBy("_r").rowsBetween(1 - n_last, Window.currentRow)
    seen = blocks.select(key, F.col(order).alias("end_seq"), F.min(order).over(w).alias("first_seq"), F.count(F.lit(1)).over(w).alias("cnt"),
                         F.size(F.collect_set(value).over(w)).cast("bigint").alias("distinct_values"), "_r", "_own", "_block")
    return seen.where((F.col("_own") == F.col("_block")) & (r % every == 0)).drop("_r", "_own", "_block")
