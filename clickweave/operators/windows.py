"""Event-time windows over epoch-millisecond columns.

Windows are half-open ``[start, start + size)``, aligned to the epoch, and a
window without rows gives no row. Counting is a plain ``groupBy`` with partial
aggregation; exact unique counts are two chained aggregations, so no task ever
holds a window's whole set of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.plans.ordered import Agg, floor_bucket, running

#: Windows that are put in order together.
_SWEPT_WINDOWS = 10_000


def tumbling_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def with_tumbling(df: DataFrame, ts_col: str, size_ms: int) -> DataFrame:
    start = tumbling_start(F.col(ts_col), size_ms)
    return df.withColumn("window_start", start).withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def with_sliding(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, window) for every window of ``size_ms`` starting at a
    multiple of ``slide_ms`` that holds the row."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per_row = size_ms // slide_ms
    last = F.col(ts_col) - F.pmod(F.col(ts_col), F.lit(slide_ms))
    starts = F.transform(F.sequence(F.lit(0), F.lit(per_row - 1)), lambda k: last - k * F.lit(slide_ms))
    return (df.withColumn("window_start", F.explode(starts))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def windowed_counts(df: DataFrame, ts_col: str, key: str | None, size_ms: int,
                    slide_ms: int | None = None) -> DataFrame:
    """Rows per (key, window): ``key, window_start, window_end, cnt``.

    Sliding windows are sums of panes as long as the slide: rows are counted per
    pane first, so only these few counts are spread over overlapping windows.
    """
    keys = [key] if key else []
    if not slide_ms or slide_ms == size_ms:
        return (with_tumbling(df, ts_col, size_ms).groupBy(*keys, "window_start", "window_end")
                .agg(F.count(F.lit(1)).alias("cnt")))
    pane = tumbling_start(F.col(ts_col), slide_ms).alias("_pane")
    panes = df.groupBy(*keys, pane).agg(F.count(F.lit(1)).alias("_n"))
    return (with_sliding(panes, "_pane", size_ms, slide_ms).groupBy(*keys, "window_start", "window_end")
            .agg(F.sum("_n").alias("cnt")))


def windowed_pv_uv(df: DataFrame, ts_col: str, user: str, size_ms: int,
                   slide_ms: int | None = None) -> DataFrame:
    """Views, exact unique users and views per user per window.

    First count per (window, user), then sum and count those rows per window:
    exact, and every stage aggregates partially before its shuffle.

    Sliding windows start from panes as long as the slide. A user's pane counts as a
    visitor only in windows that the user's pane before doesn't reach, so no user is
    spread over overlapping windows: that is left to one small row per pane and first
    such window.
    """
    if slide_ms and slide_ms != size_ms:
        panes = df.groupBy(user, tumbling_start(F.col(ts_col), slide_ms).alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
        before = F.lag("_pane").over(Window.partitionBy(user).orderBy("_pane"))
        fresh = F.greatest(before + F.lit(slide_ms), F.col("_pane") - F.lit(size_ms - slide_ms))
        arrivals = (panes.select("_pane", "_n", fresh.alias("_fresh")).groupBy("_pane", "_fresh")
                    .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_users")))
        return (with_sliding(arrivals, "_pane", size_ms, slide_ms).groupBy("window_start", "window_end")
                .agg(F.sum("_n").alias("pv"), F.sum(F.when(F.col("window_start") >= F.col("_fresh"), F.col("_users"))).alias("uv"))
                .withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv")))
    per_user = windowed_counts(df, ts_col, user, size_ms, slide_ms)
    return (per_user.groupBy("window_start", "window_end")
            .agg(F.sum("cnt").alias("pv"), F.count(F.lit(1)).alias("uv"))
            .withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv")))


def windowed_approx_uv(df: DataFrame, ts_col: str, user: str, size_ms: int, rsd: float = 0.01) -> DataFrame:
    """Exact views and a HyperLogLog++ estimate of unique users per tumbling
    window; the sketch keeps memory per window fixed however many users."""
    w = with_tumbling(df, ts_col, size_ms)
    return w.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("pv"), F.approx_count_distinct(user, rsd).alias("uv_estimate"))


def sessions(df: DataFrame, key: str, ts_col: str, gap_ms: int, width: int,
             extra: dict[str, Column | Agg] | None = None, tasks: int | None = None) -> DataFrame:
    """Activity sessions per key: maximal runs in ``ts_col`` order where each
    row is at most ``gap_ms`` after the one before.

    Returns ``key, session_start, session_end (last + gap), cnt`` plus the
    ``extra`` aggregates. Rows are cut into time buckets of ``width`` per key,
    sessions are found inside each bucket, and sessions that cross bucket
    borders are stitched through a small per-bucket summary, so a very active
    key never lands in one task. Rows with a null key or time are ignored.

    If all of ``extra`` are :class:`Agg`, which can be put together from parts, each
    bucket's sessions are summed up first, and only these few rows are joined and stitched.
    ``tasks`` deals the rows to that many tasks instead of the session's number, so that
    what one task holds doesn't grow with the input.
    """
    extra = extra or {}
    in_parts = all(isinstance(c, Agg) for c in extra.values())
    base = df.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull()).withColumn(
        "_sb", floor_bucket(ts_col, width))
    base = base.repartition(tasks, key, "_sb") if tasks else base
    w = Window.partitionBy(key, "_sb").orderBy(ts_col)
    starts = (F.lag(ts_col).over(w).isNull()
              | (F.col(ts_col) - F.lag(ts_col).over(w) > F.lit(gap_ms))).cast("int")
    x = base.withColumn("_st", starts).withColumn(
        "_ls", F.sum("_st").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    if in_parts:
        parts = x.groupBy(key, "_sb", "_ls").agg(F.min(ts_col).alias("_from"), F.max(ts_col).alias("_to"), F.count(F.lit(1)).alias("_rows"),
                                                 *[a.local().alias(n) for n, a in extra.items()])
        more = [a.total(F.col(n)).alias(n) for n, a in extra.items()]
    else:
        parts = x.withColumns({"_from": F.col(ts_col), "_to": F.col(ts_col), "_rows": F.lit(1)})
        more = [c.alias(n) for n, c in extra.items()]

    summary = parts.groupBy(key, "_sb").agg(F.min("_from").alias("_lo"), F.max("_to").alias("_hi"), F.max("_ls").alias("_n"))
    wk = Window.partitionBy(key).orderBy("_sb")
    cont = F.coalesce(F.col("_lo") - F.lag("_hi").over(wk) <= F.lit(gap_ms), F.lit(False))
    summary = summary.withColumn("_cont", cont)
    own_last = F.struct(F.col("_sb").alias("b"), F.col("_n").alias("s"))
    anchor = F.when(~(F.col("_cont") & (F.col("_n") == 1)), own_last)
    chain = F.last(anchor, ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    first_id = F.when(F.col("_cont"), chain).otherwise(F.struct(F.col("_sb").alias("b"), F.lit(1).cast("bigint").alias("s")))
    ids = summary.select(key, "_sb", first_id.alias("_first"))

    rows = parts.join(ids, on=[key, "_sb"], how="left")
    gid = F.when(F.col("_ls") == 1, F.col("_first")).otherwise(
        F.struct(F.col("_sb").alias("b"), F.col("_ls").alias("s")))
    aggs = [F.min("_from").alias("session_start"), (F.max("_to") + F.lit(gap_ms)).alias("session_end"), F.sum("_rows").alias("cnt"), *more]
    rows = rows.withColumn("_gid", gid)
    rows = rows.repartition(tasks, key, "_gid") if tasks and in_parts else rows
    return rows.groupBy(key, "_gid").agg(*aggs).drop("_gid")


def open_per_window(visits: DataFrame, size_ms: int, start: str = "session_start", end: str = "session_end") -> DataFrame:
    """How many ``visits`` are open in each tumbling window: ``window_start, window_end, started``,
    ``visits`` open at any time in it, and ``peak``, the most that are open at once.

    A visit is open from ``start`` until just before ``end``. Starts and ends are added up per
    millisecond, then swept inside each window; windows in which nothing starts or ends
    repeat what the last one left open. No task holds more than a window's milliseconds.
    """
    change = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("more"), F.lit(1).alias("begun")),
                     F.struct(F.col(end).alias("at"), F.lit(-1).alias("more"), F.lit(0).alias("begun")))
    moments = with_tumbling(visits.select(F.inline(change)).groupBy("at").agg(F.sum("more").alias("more"), F.sum("begun").alias("begun")),
                            "at", size_ms)
    so_far = F.sum("more").over(Window.partitionBy("window_start").orderBy("at"))
    at_once = F.col("at") == F.col("window_start")
    # What is open when the window begins counts unless it changes at that very moment.
    swept = (moments.withColumn("level", so_far).groupBy("window_start")
             .agg(F.sum("more").alias("net"), F.sum("begun").alias("started"),
                  F.greatest(F.max("level"), F.when(~F.bool_or(at_once), 0)).alias("top"),
                  F.coalesce(F.sum(F.when(at_once, F.col("begun") - F.col("more"))), F.lit(0)).alias("gone")))
    along = running(swept, ["window_start"], {"open": Agg("sum", F.col("net")), "before": Agg("max", F.col("window_start"))},
                    [floor_bucket("window_start", size_ms * _SWEPT_WINDOWS)], exclusive=True)
    carried = F.coalesce("open", F.lit(0).cast("bigint"))
    first = F.when(carried > 0, F.col("before") + size_ms).otherwise(F.col("window_start"))
    own = F.col("at") == F.col("window_start")
    return (along.withColumn("at", F.explode(F.sequence(first, "window_start", F.lit(size_ms).cast("bigint"))))
            .select(F.col("at").alias("window_start"), (F.col("at") + F.lit(size_ms)).alias("window_end"),
                    F.when(own, F.col("started")).otherwise(0).alias("started"),
                    F.when(own, carried - F.col("gone") + F.col("started")).otherwise(carried).alias("visits"),
                    F.when(own, carried + F.col("top")).otherwise(carried).alias("peak"))
            .where("visits > 0"))
