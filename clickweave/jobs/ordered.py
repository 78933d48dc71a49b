"""Jobs that depend on arrival order: running aggregates, watermarks,
late data and timers over the click log, behaviours and person records.

Arrival order is the ``seq`` column. None of these jobs sorts all rows in one
task: they use the bucketed plans of :mod:`clickweave.plans.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import lateness, running, timers
from clickweave.sources.tables import behaviors, clicks, read_table

TEN_SECONDS = 10_000
ONE_SECOND = 1_000
ONE_MINUTE = 60_000
ONE_HOUR = 3_600_000
# Bounded disorder allowed by the lateness and window-close jobs.
TWO_SECONDS = 2_000
FIVE_SECONDS = 5_000



def running_user_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with its user's clicks so far."""
    r = running.running_count(clicks(spark, folder, "user", columns=("seq", "user")), ["user"], name="pv")
    return r.select("seq", "user", "pv")


def most_active_user(spark: SparkSession, folder: str) -> DataFrame:
    """After every click, the user with most clicks so far (latest to reach it on ties)."""
    return running.most_active(clicks(spark, folder, "user", columns=("seq", "user")))


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with its user's latest event time so far and the url of the user's first click."""
    rows = clicks(spark, folder, "user", "ts_ms")
    r = running.running_extreme(rows, "user", "ts_ms", "url", True, "max_ts_ms")
    return r.select("seq", "user", "url", "max_ts_ms")


def running_min(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with its user's earliest event time so far and the url of the user's first click."""
    rows = clicks(spark, folder, "user", "ts_ms")
    r = running.running_extreme(rows, "user", "ts_ms", "url", False, "min_ts_ms")
    return r.select("seq", "user", "url", "min_ts_ms")


def _persons(spark: SparkSession, folder: str) -> DataFrame:
    p = read_table(spark, folder, "person_feed")
    return p.where(F.col("gender").isNotNull() & F.col("age").isNotNull()).select("seq", "gender", "name", "age")


def running_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """After every person record, the youngest person so far of that gender."""
    r = running.running_extreme_row(_persons(spark, folder), "gender", "age", ["name", "age"], largest=False)
    return r.select("seq", "gender", F.col("best_seq").alias("min_seq"), F.col("best_name").alias("name"),
                    F.col("best_age").alias("age"))


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """After every person record, the oldest person so far of that gender."""
    r = running.running_extreme_row(_persons(spark, folder), "gender", "age", ["name", "age"], largest=True)
    return r.select("seq", "gender", F.col("best_seq").alias("max_seq"), F.col("best_name").alias("name"),
                    F.col("best_age").alias("age"))


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase row with its user's running quantity."""
    b = behaviors(spark, folder, "qty").where(F.col("qty").isNotNull())
    r = running.running_sum(b, ["user_id"], "qty", "qty_sum")
    return r.select("seq", "user_id", F.col("qty_sum").cast("bigint").alias("qty_sum"))


def behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each behaviour event with how often its user has shown that behaviour so far."""
    b = behaviors(spark, folder, "behavior").where(F.col("behavior").isNotNull())
    r = running.running_count(b, ["user_id", "behavior"])
    return r.select("seq", "user_id", "behavior", "cnt")


def _buys(spark: SparkSession, folder: str) -> DataFrame:
    return behaviors(spark, folder, "behavior").where(F.col("behavior") == "buy").select("seq", "user_id")


def buy_count_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each buy with the running number of buys over all users."""
    return running.running_count(_buys(spark, folder), [], name="total").select("seq", "total")


def buy_count_user_and_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each buy with its user's buys so far and all users' buys so far."""
    r = running.count_with_total(_buys(spark, folder), "user_id")
    return r.select("seq", "user_id", F.col("key_count").alias("user_buys"), "total")


def sliding_count_window(spark: SparkSession, folder: str) -> DataFrame:
    """On every second click of a user, a summary of that user's last ten clicks."""
    rows = clicks(spark, folder, "user", columns=("seq", "user", "url"))
    r = running.last_n_summary(rows, "user", 10, 2)
    return r.select("user", "end_seq", "first_seq", "cnt", F.col("distinct_values").alias("distinct_urls"))


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the watermark (2 s disorder) it met and how late it was."""
    return lateness.watermark_audit(clicks(spark, folder, "ts_ms", columns=("seq", "ts_ms")), TWO_SECONDS)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    rows = clicks(spark, folder, "url", "ts_ms")
    return lateness.classify(rows, TEN_SECONDS, TWO_SECONDS, ONE_MINUTE)


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks too late even for one minute of allowed lateness on 10 s URL windows."""
    return lateness.late_rows(_classified(spark, folder)).select("seq", "user", "url", "ts_ms", "watermark")


def late_url_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-URL 10 s counts emitted on time and again for each allowed-late click."""
    return lateness.counts_with_corrections(_classified(spark, folder), "url").select(
        "url", "window_start", "window_end", "cnt", "kind")


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10 s window: clicks on time, as corrections and too late."""
    return lateness.lateness_profile(_classified(spark, folder))


def window_close_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user window (5 s disorder) with the watermark that closed it."""
    return timers.window_close_report(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), TEN_SECONDS, FIVE_SECONDS)


def early_firing_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each URL window at every second of the window and at its end."""
    return timers.early_firing_counts(clicks(spark, folder, "url", "ts_ms", columns=("seq", "url", "ts_ms")), TEN_SECONDS, ONE_SECOND)


def timer_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-URL 10 s counts emitted when the watermark reaches the window's last millisecond."""
    return timers.timer_window_counts(clicks(spark, folder, "url", "ts_ms", columns=("seq", "url", "ts_ms")), TEN_SECONDS)


def event_time_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival records and the timers set 10 s of event time after each click."""
    return timers.event_time_timers(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), TEN_SECONDS)


def processing_time_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival records and the wall-clock timers set 10 s after each arrival."""
    return timers.processing_time_timers(clicks(spark, folder, "user", columns=("seq", "user", "ingest_time")), 10)


def periodic_user_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's cumulative clicks every 10 s of event time from the first click."""
    return timers.periodic_counts(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), TEN_SECONDS, ONE_HOUR)
