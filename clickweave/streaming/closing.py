"""Counts of windows and sessions that outlive a micro-batch.

Spark's state store takes in every window and session, even if the same batch closes it.
Here each batch is counted as an ordinary table, and only what is still open goes on
to the next batch, in a Parquet table per batch id. A replayed batch reads what the batch
before it left, and writes the same results again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.streaming.timers import BatchState

_TOTALS = {"cnt": F.sum, "changed": F.max}


def summed_windows(counts: DataFrame) -> DataFrame:
    """One row per key and window from the counts of several batches."""
    return counts.groupBy(*[c for c in counts.columns if c not in _TOTALS]).agg(*[f(c).alias(c) for c, f in _TOTALS.items()])


def joined_sessions(sessions: DataFrame, user: str = "user") -> DataFrame:
    """Sessions of several batches, those of one user that touch as one. A session ends a gap after its last click."""
    along = Window.partitionBy(user).orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > earlier, F.lit(True)).cast("int")
    return (sessions.withColumn("_begins", begins)
            .withColumn("_nth", F.sum("_begins").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(user, "_nth").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                       *[f(c).alias(c) for c, f in _TOTALS.items()]).drop("_nth"))


def closing_handler(state_root: str, write: Callable[[DataFrame, int], None], count: Callable[[DataFrame], DataFrame],
                    combine: Callable[[DataFrame], DataFrame], reached: str, last_ms: str, behind_ms: int,
                    corrections: bool = False, ts: str = "ts_ms") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands each result of ``count`` to ``write`` once it can't change any more,
    or, with ``corrections``, after every batch that has changed it.

    ``combine`` puts the results of several batches together. For a result, ``reached`` is an event time that
    the stream has come to, and ``last_ms`` the last one that could still add to it. Rows more than ``behind_ms``
    behind what earlier batches have reached are dropped.
    """
    st = BatchState(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = st.prior_max(spark, batch_id)
        new = count(batch if prior is None else batch.where(F.col(ts) >= F.lit(prior - behind_ms)))
        before = st.read(spark, "open", batch_id, new.schema)
        results = combine(new.withColumn("changed", F.lit(True)).unionByName(before.withColumn("changed", F.lit(False)))).persist()
        newest = max((x for x in (prior, results.agg(F.max(F.expr(reached))).first()[0]) if x is not None), default=None)
        closed = F.coalesce(F.expr(last_ms) < F.lit(newest).cast("bigint") - F.lit(behind_ms), F.lit(False))
        write(results.where("changed" if corrections else closed).select(*new.columns), batch_id)
        st.write(results.where(~closed).select(*new.columns), "open", batch_id)
        st.write_max(spark, newest, batch_id)
        results.unpersist()

    return handle
