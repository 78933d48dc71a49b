"""Ready-made streaming jobs: each takes a stream, an output folder and a checkpoint.

They return the running query. ``run`` goes to :func:`clickweave.streaming.sinks.start`:
``trigger_seconds=60`` to keep running, ``available_now=True`` to take what is there
and stop. A job started again with the same folders goes on where it stopped.
Click streams have ``seq``, ``user``, ``url``, ``ts_ms`` and ``ingest_time``.

Windows, sessions, bounded joins and abandoned carts let go of what is over 30 minutes old.
Spark drops late rows by micro-batch and without a trace. To treat every row alike and keep
those left out, run :func:`split_old` on the stream and the job on :func:`counted_rows`.
These hold no copies any more: with ``copies=False`` the job keeps no state to find some.
Spark's watermark begins in 1970, so these jobs don't count rows with an earlier time or with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from clickweave.operators.joins import join_two_streams, split_sides
from clickweave.plans.ordered import Agg
from clickweave.streaming import closing, late, merged, operators, patterns, timers
from clickweave.streaming.running import running_handler
from clickweave.streaming.sinks import folder_writer, start


#: Clicks further behind the newest don't count in windows and sessions.
MAX_BEHIND_MS = 1_800_000


def _with(clicks: DataFrame, *columns: str) -> DataFrame:
    for c in columns:
        clicks = clicks.where(F.col(c).isNotNull())
    return clicks


def split_old(rows: DataFrame, out: str, checkpoint: str, ts: str = "ts_ms", max_behind: int = 1_800_000, **run) -> StreamingQuery:
    """Rows at most ``max_behind`` behind the largest ``ts`` of all rows before them in ``<out>/counted``,
    older ones in ``<out>/late``; ``ts`` and ``max_behind`` are in one unit. Copies of a ``seq`` count once."""
    # A row is a window of its own that closes ``max_behind`` after it.
    split = late.lateness_classifier(f"{out}/state", f"{out}/counted", f"{out}/late", 1, 0, max_behind, ts=ts)
    return start(_with(rows, ts), checkpoint, foreach_batch=timers.each_once(out, split), **run)


def counted_rows(spark: SparkSession, split: str, schema: StructType) -> DataFrame:
    """The stream of rows that :func:`split_old` has counted; ``schema`` is that of its input."""
    stored = StructType([*schema, StructField("batch_id", IntegerType())])
    return spark.readStream.schema(stored).parquet(f"{split}/counted").drop("batch_id")


def _closed_windows(checkpoint: str, write, size_ms: int, slide_ms: int | None = None):
    return closing.closing_handler(
        f"{checkpoint}-open", write, lambda rows: operators.window_counts(rows, "url", size_ms, slide_ms), closing.summed_windows,
        reached="window_start", last_ms="window_end - 1", behind_ms=MAX_BEHIND_MS)


def word_counts(lines: DataFrame, out: str, checkpoint: str, **run) -> StreamingQuery:
    """The running count of every word, written whenever it changes."""
    return start(operators.word_counts(lines), checkpoint, mode="update", foreach_batch=folder_writer(out), **run)


def url_counts(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, copies: bool = True, **run) -> StreamingQuery:
    """Clicks per URL and tumbling window, once the window has closed."""
    rows = operators.distinct_clicks(_with(clicks, "url", "ts_ms"), copies=copies)
    return start(rows, checkpoint, foreach_batch=_closed_windows(checkpoint, folder_writer(out), size_ms), **run)


def top_urls(clicks: DataFrame, out: str, checkpoint: str, n: int = 2, size_ms: int = 10_000, slide_ms: int = 5_000,
             copies: bool = True, **run) -> StreamingQuery:
    """The ``n`` most visited URLs of each sliding window, once it has closed."""
    rows = operators.distinct_clicks(_with(clicks, "url", "ts_ms"), copies=copies)
    return start(rows, checkpoint, foreach_batch=_closed_windows(checkpoint, operators.top_n_writer(out, "url", n), size_ms, slide_ms), **run)


def visitors(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, slide_ms: int = 2_000, copies: bool = True, **run) -> StreamingQuery:
    """Views, exact unique visitors and views per visitor of each sliding window."""
    rows = operators.distinct_clicks(_with(clicks, "user", "ts_ms"), copies=copies)
    return start(operators.pv_uv(rows, "user", size_ms, slide_ms), checkpoint, path=out, **run)


def sessions(clicks: DataFrame, out: str, checkpoint: str, gap_ms: int = 2_000, copies: bool = True, **run) -> StreamingQuery:
    """Clicks per user session, once it can't grow any more."""
    rows = operators.distinct_clicks(_with(clicks, "user", "ts_ms"), copies=copies)
    handler = closing.closing_handler(
        f"{checkpoint}-open", folder_writer(out), lambda clicks: operators.session_counts(clicks, "user", gap_ms), closing.joined_sessions,
        reached=f"session_end - {gap_ms}", last_ms="session_end", behind_ms=MAX_BEHIND_MS)
    return start(rows, checkpoint, foreach_batch=handler, **run)


def joined_tags(tags: DataFrame, out: str, checkpoint: str, bound_ms: int = 60_000, copies: bool = True, **run) -> StreamingQuery:
    """Pairs of left and right tags of one key, at most ``bound_ms`` apart."""
    left, right = split_sides(operators.distinct_clicks(tags, copies=copies))
    return start(operators.bounded_join(left, right, bound_ms), checkpoint, path=out, **run)


def late_tag_pairs(spark: SparkSession, split: str, bound_ms: int = 60_000) -> DataFrame:
    """The pairs that :func:`joined_tags` misses, since one of the two tags or both came too late
    for it: late tags of :func:`split_old` joined with all that it has stored. Run it now and then."""
    old_left, old_right = split_sides(spark.read.parquet(f"{split}/late"))
    left, right = split_sides(spark.read.parquet(f"{split}/counted"))
    every_right = right.unionByName(old_right, allowMissingColumns=True)
    return (join_two_streams(old_left, every_right, max_gap_ms=bound_ms)
            .unionByName(join_two_streams(left, old_right, max_gap_ms=bound_ms)))


def pattern_matches(behaviors: DataFrame, rules: DataFrame, out: str, checkpoint: str, **run) -> StreamingQuery:
    """Users whose consecutive behaviours equal a published pattern, in ``<out>/matches``."""
    handler = patterns.pattern_handler(f"{out}/state", patterns.any_rule(rules), f"{out}/matches")
    return start(behaviors, checkpoint, foreach_batch=handler, **run)


def abandoned_carts(behaviors: DataFrame, out: str, checkpoint: str, within_ms: int = 600_000, copies: bool = True, **run) -> StreamingQuery:
    """Products put into a cart that their user doesn't buy within ``within_ms``, each reported once."""
    rows = behaviors.withWatermark("ts", operators.DEFAULT_DELAY)
    rows = rows.dropDuplicates(["seq", "ts"]) if copies else rows
    left = operators.unanswered(rows.where("behavior = 'cart'").select("seq", "user_id", "product", "ts"),
                                rows.where("behavior = 'buy'"), ["user_id", "product"], within_ms)
    return start(left, checkpoint, path=out, **run)


def split_late(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, delay_ms: int = 2_000,
               lateness_ms: int = 60_000, **run) -> StreamingQuery:
    """Clicks that still count in their window in ``<out>/counted``, others in ``<out>/late``."""
    split = late.lateness_classifier(f"{out}/state", f"{out}/counted", f"{out}/late", size_ms, delay_ms, lateness_ms)
    return start(_with(clicks, "url", "ts_ms"), checkpoint, foreach_batch=timers.each_once(out, split), **run)


def corrected_url_counts(spark: SparkSession, split: str, out: str, checkpoint: str, size_ms: int = 10_000,
                         delay_ms: int = 2_000, lateness_ms: int = 60_000, **run) -> StreamingQuery:
    """Clicks per URL and window from the output of :func:`split_late`, written again for each correction."""
    schema = "seq BIGINT, user STRING, url STRING, ts_ms BIGINT, ingest_time TIMESTAMP, batch_id INT"
    counted = spark.readStream.schema(schema).parquet(f"{split}/counted")
    handler = closing.closing_handler(
        f"{checkpoint}-open", folder_writer(out), lambda rows: late.corrected_counts(rows, "url", size_ms, delay_ms, lateness_ms),
        closing.summed_windows, reached="window_start", last_ms="window_end - 1", behind_ms=size_ms + delay_ms + lateness_ms, corrections=True)
    return start(counted, checkpoint, foreach_batch=handler, **run)


def event_timers(clicks: DataFrame, out: str, checkpoint: str, delay_ms: int = 10_000, **run) -> StreamingQuery:
    """Arrivals, and timers once event time has passed ``delay_ms`` after a click, in ``<out>/reports``."""
    rows = _with(clicks, "user", "ts_ms").select("seq", "user", "ts_ms")
    return _report(rows, out, checkpoint, timers.event_time_timer_handler(f"{out}/state", f"{out}/reports", delay_ms), run)


def closed_windows(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, delay_ms: int = 5_000, **run) -> StreamingQuery:
    """Clicks per user and window with the watermark that closed it, in ``<out>/reports``."""
    rows = _with(clicks, "user", "ts_ms").select("seq", "user", "ts_ms")
    return _report(rows, out, checkpoint, timers.window_close_handler(f"{out}/state", f"{out}/reports", size_ms, delay_ms), run)


def periodic_views(clicks: DataFrame, out: str, checkpoint: str, period_ms: int = 10_000, max_behind_ms: int = 3_600_000,
                   **run) -> StreamingQuery:
    """Each user's clicks so far at every period of event time, in ``<out>/reports``."""
    rows = _with(clicks, "user", "ts_ms").select("seq", "user", "ts_ms")
    return _report(rows, out, checkpoint,
                   timers.periodic_count_handler(f"{out}/state", f"{out}/reports", period_ms, max_behind_ms), run)


def early_counts(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, step_ms: int = 1_000, **run) -> StreamingQuery:
    """Clicks per URL and open window at every ``step_ms`` of event time and at its end, in ``<out>/reports``."""
    rows = _with(clicks, "url", "ts_ms").select("seq", "url", "ts_ms")
    return _report(rows, out, checkpoint, timers.early_firing_handler(f"{out}/state", f"{out}/reports", size_ms, step_ms), run)


def leader_board(clicks: DataFrame, out: str, checkpoint: str, **run) -> StreamingQuery:
    """After every click, the user with the most clicks so far (``lead``), in ``<out>/reports``.

    Whoever reaches the largest count last leads, so the leader is the greatest of
    (count, ``seq``) over all clicks. Each batch starts from the stored counts and leader."""
    lead = F.struct("views", "seq", "user")
    aggs = {"views": (Agg("count", F.lit(1)), ["user"]), "lead": (Agg("max", lead), [])}
    rows = _with(clicks, "user").select("seq", "user")
    return _report(rows, out, checkpoint, running_handler(f"{out}/state", f"{out}/reports", aggs), run)


def merged_url_counts(clicks: DataFrame, records: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000,
                      log_delay_ms: int = 2_000, feed_delay_ms: int = 5_000, **run) -> StreamingQuery:
    """Clicks per URL and window of the log and the topic together, once both have passed it, in ``<out>/reports``."""
    handler = merged.merged_window_handler(f"{out}/state", f"{out}/reports", size_ms, log_delay_ms, feed_delay_ms)
    return start(merged.merged_clicks(clicks, records), checkpoint, foreach_batch=handler, **run)


def tag_history(tags: DataFrame, out: str, checkpoint: str, **run) -> StreamingQuery:
    """Every pair of left and right tags of one key, however far apart."""
    return start(operators.history_join(tags.where("side = 'L'"), tags.where("side = 'R'")), checkpoint, path=out, **run)


def _report(clicks: DataFrame, out: str, checkpoint: str, handler, run: dict) -> StreamingQuery:
    """``clicks`` should hold only the columns that ``handler`` needs: each batch is shuffled and kept."""
    return start(clicks, checkpoint, foreach_batch=timers.each_once(out, handler), **run)
