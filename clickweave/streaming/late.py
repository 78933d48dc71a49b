"""Streaming late-data handling with exact per-row watermarks.

Spark's watermark moves between micro-batches, and Spark drops late rows
without exposing them. Here a first query classifies every micro-batch itself:
each row meets ``(largest earlier event time) - delay - 1``, where "earlier"
spans the largest event time of all previous micro-batches (stored per batch
id, so a replayed batch sees the same value) and the rows before it in the same
micro-batch (found in buckets of arrival order). Counted rows and late rows go to
their own outputs; a second, ordinary streaming aggregation counts the counted
rows in update mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.windows import tumbling_start
from clickweave.plans.ordered import split_overtaken
from clickweave.streaming.sinks import batch_folder, path_exists, write_batch


def _previous_max(spark: SparkSession, state: str, batch_id: int):
    if batch_id == 0:
        return None
    p = batch_folder(state, batch_id - 1)
    if not path_exists(spark, p):
        raise RuntimeError(f"missing classifier state for batch {batch_id - 1} at {p}")
    return spark.read.parquet(p).first()["max_ts"]


def lateness_classifier(state: str, counted_out: str, late_out: str, size_ms: int, delay_ms: int,
                        lateness_ms: int, order: str = "seq", ts: str = "ts_ms") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that splits each micro-batch into rows that
    count (on time or within the allowed lateness) and late rows."""

    def classify(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _previous_max(spark, state, batch_id)
        rows = batch.where(F.col(ts).isNotNull())
        last_chance = tumbling_start(F.col(ts), size_ms) + F.lit(size_ms - 1 + lateness_ms)
        counted, late = split_overtaken(
            rows, [order], {"newest": F.col(ts)},
            lambda newest: F.greatest(newest, F.lit(prior).cast("bigint")) - F.lit(delay_ms + 1), last_chance)
        write_batch(counted, counted_out, batch_id)
        write_batch(late, late_out, batch_id)
        batch_max = rows.agg(F.max(ts)).first()[0]
        newest = max(x for x in (prior, batch_max) if x is not None) if (prior is not None or batch_max is not None) else None
        spark.createDataFrame([(newest,)], "max_ts BIGINT").write.mode("overwrite").parquet(batch_folder(state, batch_id))

    return classify


def corrected_counts(counted: DataFrame, key: str, size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """Counts per (key, window) of the counted rows, for update mode: each
    correction re-emits the window's count. The watermark delay equals the
    disorder plus the lateness, so no counted row is ever dropped, and state
    of windows that can take no more corrections expires."""
    ts = counted.withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark(
        "ts", f"{delay_ms + lateness_ms} milliseconds")
    w = F.window("ts", f"{size_ms} milliseconds")
    c = ts.groupBy(w.alias("window"), key).agg(F.count(F.lit(1)).alias("cnt"))
    return c.select(key, F.unix_millis("window.start").alias("window_start"),
                    F.unix_millis("window.end").alias("window_end"), "cnt")
