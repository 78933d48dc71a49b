"""Watermarks and late data, computed exactly on arrival order.

A row meets the watermark made by the rows that arrived before it:
``(largest earlier event time) - delay - 1``, null for the first row. The
largest earlier event time is an exclusive running maximum over the whole
input, computed in arrival-order buckets (never in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.windows import with_tumbling
from clickweave.plans.ordered import Agg, bucket_width, floor_bucket, running
from clickweave.session import materialize

ON_TIME, CORRECTION, LATE = "on_time", "correction", "late"


def with_watermark_met(rows: DataFrame, delay_ms: int, order: str = "seq", ts: str = "ts_ms",
                       width: int | None = None, then: tuple[str, ...] = ()) -> DataFrame:
    """Add ``watermark``: the watermark each row met on arrival. Arrival order
    is ``order``, with ``then`` breaking its ties."""
    if width is None:
        rows = materialize(rows, "watermark-input")
    wd = width if width is not None else bucket_width(rows, order)
    prior = running(rows, [order, *then], {"_prior": Agg("max", F.col(ts))}, [floor_bucket(order, wd)],
                    exclusive=True)
    return prior.withColumn("watermark", F.col("_prior") - F.lit(delay_ms + 1)).drop("_prior")


def watermark_audit(rows: DataFrame, delay_ms: int, order: str = "seq", ts: str = "ts_ms",
                    width: int | None = None) -> DataFrame:
    """Every row with the watermark it met, whether it was behind it and by how much."""
    w = with_watermark_met(rows.where(F.col(ts).isNotNull()), delay_ms, order, ts, width)
    late = F.col("watermark").isNotNull() & (F.col(ts) <= F.col("watermark"))
    return w.select(order, ts, "watermark", F.coalesce(late, F.lit(False)).alias("is_late"),
                    F.when(late, F.col("watermark") - F.col(ts)).otherwise(F.lit(0)).cast("bigint").alias("late_ms"))


def classify(rows: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, order: str = "seq",
             ts: str = "ts_ms", width: int | None = None, then: tuple[str, ...] = ()) -> DataFrame:
    """Add window bounds, ``watermark`` and ``lateness``: on time while the
    watermark is before the window's last millisecond, a correction within the
    allowed lateness after that, late otherwise.

    The result is written once to the session's checkpoint folder: counts,
    corrections, profiles and side outputs all read it, and the cut keeps each
    of them from repeating the deduplication and the ordered scan."""
    w = with_tumbling(with_watermark_met(rows, delay_ms, order, ts, width, then), ts, size_ms)
    last_ms = F.col("window_end") - F.lit(1)
    wm = F.col("watermark")
    klass = (F.when(wm.isNull() | (wm < last_ms), F.lit(ON_TIME))
             .when(wm < last_ms + F.lit(lateness_ms), F.lit(CORRECTION)).otherwise(F.lit(LATE)))
    return materialize(w.withColumn("lateness", klass), "classified")


def late_rows(classified: DataFrame) -> DataFrame:
    """The side output: rows too late even for the allowed lateness."""
    return classified.where(F.col("lateness") == LATE)


def counts_with_corrections(classified: DataFrame, key: str, order: str = "seq",
                            width: int | None = None, then: tuple[str, ...] = ()) -> DataFrame:
    """One ``on_time`` count per window with on-time rows, then one corrected
    count per allowed-late row in arrival order; late rows are ignored.
    Returns ``key, window_start, window_end, cnt, kind``."""
    g = [key, "window_start", "window_end"]
    on_time = (classified.where(F.col("lateness") == ON_TIME).groupBy(*g)
               .agg(F.count(F.lit(1)).alias("cnt")).withColumn("kind", F.lit(ON_TIME)))
    corr = classified.where(F.col("lateness") == CORRECTION).select(*g, order, *then)
    wd = width if width is not None else bucket_width(corr, order)
    ranked = running(corr, [order, *then], {"_k": Agg("count", F.lit(1))}, [floor_bucket(order, wd)], g)
    base = on_time.select(*g, F.col("cnt").alias("_base"))
    corrected = (ranked.join(base, on=g, how="left")
                 .select(*g, (F.coalesce("_base", F.lit(0)) + F.col("_k")).alias("cnt"),
                         F.lit(CORRECTION).alias("kind")))
    return on_time.unionByName(corrected)


def lateness_profile(classified: DataFrame) -> DataFrame:
    """Per window: rows on time, as corrections, and too late."""
    k = F.col("lateness")
    return classified.groupBy("window_start", "window_end").agg(
        F.count(F.when(k == ON_TIME, 1)).alias("on_time"),
        F.count(F.when(k == CORRECTION, 1)).alias("corrections"),
        F.count(F.when(k == LATE, 1)).alias("late"))
