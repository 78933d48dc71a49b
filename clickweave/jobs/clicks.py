"""Jobs over the click log: projections, routing, windows and rankings.

Every job reads ``click_log`` once per distinct ``seq`` (redelivered copies
count once). Users and URLs are compared exactly as stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.render import url_view_count_line
from clickweave.operators import ranking, transforms, windows
from clickweave.plans.ordered import Agg, bucket_width, floor_bucket, running
from clickweave.sources.tables import CLICK, clicks, read_table

# The crawler account and the empty-string user: the two users singled out by
# the routing, filtering and fan-out jobs.
USER_A = "svc-prefetch"
USER_B = ""

TEN_SECONDS = 10_000
FIVE_SECONDS = 5_000
TWO_SECONDS = 2_000
THIRTY_SECONDS = 30_000

#: Clicks that one task should put in order at most; more tasks are used for a larger log.
ROWS_PER_TASK = 500_000


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each click reduced to user, url and a constant one, for later counting."""
    return transforms.project_fields(clicks(spark, folder))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """The crawler account's clicks, compared exactly (the filter reaches the Parquet reader)."""
    kept = transforms.filter_equals(read_table(spark, folder, "click_log"), "user", USER_A)
    return kept.select("seq", "user", "url", "ts_ms").distinct()


def explode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Three text rows per click: its user, url and event time in ms."""
    return transforms.explode_fields(clicks(spark, folder))


def explode_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """The url for each crawler click, all three fields for each empty-string user's click, nothing otherwise."""
    return transforms.explode_conditional(clicks(spark, folder), USER_A, USER_B)


def multi_emit(spark: SparkSession, folder: str) -> DataFrame:
    """Extra lines for the crawler and the empty-string user, then every click's Event line."""
    return transforms.multi_emit(clicks(spark, folder), USER_A, USER_B)


def route_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The route of every click in one pass: a (crawler), b (empty-string user) or main."""
    return transforms.route(clicks(spark, folder), USER_A, USER_B).select("seq", "route")


def split_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks in the outputs of three independent filters: crawler, empty-string user, neither."""
    return transforms.split_labels(clicks(spark, folder), USER_A, USER_B)


def repartition_random(spark: SparkSession, folder: str, writers: int | None = None) -> DataFrame:
    """All click rows, copies included, spread evenly over ``writers`` partitions, or one per million rows."""
    raw = read_table(spark, folder, "click_log").select("seq", "user", "url", "ts_ms", "ingest_time")
    return transforms.repartition_evenly(raw, writers)


def url_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The non-empty path segments of every click's URL with their positions."""
    return transforms.url_segments(clicks(spark, folder, columns=("seq", "url")))


def url_length(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every click's URL in code points."""
    return transforms.url_length(clicks(spark, folder, columns=("seq", "url")))


def describe_click(spark: SparkSession, folder: str) -> DataFrame:
    """Every click as a one-line sentence naming user, event time and URL."""
    return transforms.describe_click(clicks(spark, folder))


def url_segment_count(spark: SparkSession, folder: str) -> DataFrame:
    """How often each URL path segment occurs, and in how many clicks."""
    return transforms.url_segment_count(clicks(spark, folder, columns=("seq", "url")))


def click_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every click as an Event text line with the UTC hour folder it is exported to."""
    return transforms.render_clicks(clicks(spark, folder, columns=(*CLICK, "ingest_time")))


def tumbling_url_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per URL per 10 s tumbling window."""
    c = windows.windowed_counts(clicks(spark, folder, "url", "ts_ms", columns=("seq", "url", "ts_ms")), "ts_ms", "url", TEN_SECONDS)
    return c.select("url", "window_start", "window_end", "cnt")


def tumbling_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user per 10 s tumbling window."""
    c = windows.windowed_counts(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), "ts_ms", "user", TEN_SECONDS)
    return c.select("user", "window_start", "window_end", "cnt")


def tumbling_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per 10 s tumbling window."""
    s = windows.windowed_pv_uv(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), "ts_ms", "user", TEN_SECONDS)
    return s.select("window_start", "window_end", "uv")


def approx_window_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and a HyperLogLog estimate of distinct users per 10 s window."""
    s = windows.windowed_approx_uv(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), "ts_ms", "user", TEN_SECONDS)
    return s.select("window_start", "window_end", "pv", "uv_estimate")


def sliding_url_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per URL in 10 s windows starting every 5 s."""
    c = windows.windowed_counts(clicks(spark, folder, "url", "ts_ms", columns=("seq", "url", "ts_ms")), "ts_ms", "url", TEN_SECONDS, FIVE_SECONDS)
    return c.select("url", "window_start", "window_end", "cnt")


def sliding_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Views, exact unique visitors and views per visitor in 10 s windows every 2 s."""
    s = windows.windowed_pv_uv(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), "ts_ms", "user", TEN_SECONDS, TWO_SECONDS)
    return s.select("window_start", "window_end", "pv", "uv", "pv_per_uv")


def render_url_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-URL 10 s counts rendered as UrlViewCount export lines."""
    c = windows.windowed_counts(clicks(spark, folder, "url", "ts_ms", columns=("seq", "url", "ts_ms")), "ts_ms", "url", TEN_SECONDS)
    line = url_view_count_line(F.col("url"), F.col("cnt"), F.col("window_start"), F.col("window_end"))
    return c.select("url", "window_start", "window_end", "cnt", line.alias("line"))


def top_urls_per_window(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` most visited URLs of every 10 s window sliding by 5 s."""
    c = windows.windowed_counts(clicks(spark, folder, "url", "ts_ms", columns=("seq", "url", "ts_ms")), "ts_ms", "url", TEN_SECONDS, FIVE_SECONDS)
    top = ranking.top_by_count(c, ["window_start", "window_end"], "url", n)
    return top.select("window_start", "window_end", "rank", "url", "cnt")


def top_urls_report(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """One report per sliding window listing its two most visited URLs."""
    c = windows.windowed_counts(clicks(spark, folder, "url", "ts_ms", columns=("seq", "url", "ts_ms")), "ts_ms", "url", TEN_SECONDS, FIVE_SECONDS)
    top = ranking.top_by_count(c, ["window_start", "window_end"], "url", n)
    return ranking.ranking_report(top, ["window_start", "window_end"], "url")


def top_users_per_window(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The two most active users of every 10 s tumbling window."""
    c = windows.windowed_counts(clicks(spark, folder, "user", "ts_ms", columns=("seq", "user", "ts_ms")), "ts_ms", "user", TEN_SECONDS)
    top = ranking.top_by_count(c, ["window_start", "window_end"], "user", n)
    return top.select("window_start", "window_end", "rank", "user", "cnt")


def _sessions(spark: SparkSession, folder: str, gap_ms: int = TWO_SECONDS, extra: dict[str, Column | Agg] | None = None,
              non_null: tuple[str, ...] = ()) -> DataFrame:
    rows = clicks(spark, folder, "user", "ts_ms", *non_null, columns=CLICK if extra else ("seq", "user", "ts_ms"))
    log = read_table(spark, folder, "click_log")
    tasks = math.ceil(log.count() / ROWS_PER_TASK)
    more = tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
    return windows.sessions(rows, "user", "ts_ms", gap_ms, bucket_width(log, "ts_ms"), extra, more)


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user session, a session ending after 2 s without a click."""
    return _sessions(spark, folder).select("user", "session_start", "session_end", "cnt")


def session_url_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user session: span, clicks, distinct URLs and duration."""
    s = _sessions(spark, folder, TWO_SECONDS, {"distinct_urls": F.count_distinct("url")})
    return s.select("user", "session_start", "session_end", F.col("cnt").alias("clicks"), "distinct_urls",
                    (F.col("session_end") - F.lit(TWO_SECONDS) - F.col("session_start")).alias("duration_ms"))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Navigation paths: how often users go from one URL straight to the next.

    Each click is paired with the same user's click just before it in arrival
    order (found in arrival buckets, so a very active user is spread over many
    tasks); pairs where both URLs are known are counted per (from, to), with
    the number of distinct users taking that step.
    """
    from clickweave.operators.patterns import with_previous
    rows = clicks(spark, folder, "user", columns=("seq", "user", "url"))
    prev = with_previous(rows, user="user", action="url")
    steps = prev.where(F.col("prev_seq").isNotNull() & F.col("prev_action").isNotNull() & F.col("url").isNotNull())
    return steps.groupBy(F.col("prev_action").alias("from_url"), F.col("url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user").alias("users"))


def entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the visits that begin there, end there, or are that one click; 30 s without a click end a visit."""
    click = F.struct("ts_ms", "seq", "url")
    visits = _sessions(spark, folder, THIRTY_SECONDS, {"first": Agg("min", click), "last": Agg("max", click)}, ("url",))
    one = F.col("cnt") == 1
    ends = F.array(F.struct(F.col("first.url").alias("url"), F.lit(1).alias("begins"), one.cast("int").alias("alone")),
                   F.struct(F.col("last.url").alias("url"), F.lit(0).alias("begins"), F.lit(0).alias("alone")))
    return (visits.select(F.inline(ends)).groupBy("url")
            .agg(F.sum("begins").alias("entries"), F.sum(1 - F.col("begins")).alias("exits"), F.sum("alone").alias("bounces")))


def concurrent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits open in each 10 s window, and the most at one time; 30 s without a click end a visit."""
    return windows.open_per_window(_sessions(spark, folder, THIRTY_SECONDS), TEN_SECONDS)


SEARCH, ITEM = "./search?q=", "./item?"


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per search term, its searches and how many led to an item page within 30 s, before the next search.

    An item page answers the search that is the last search or item page before it, found in
    buckets of event time, so a very active user is spread over many tasks.
    """
    url = F.col("url")
    steps = (clicks(spark, folder, "user", "url", "ts_ms").where(url.startswith(SEARCH) | url.startswith(ITEM))
             .select("seq", "user", "ts_ms", F.when(url.startswith(SEARCH), F.substring(url, len(SEARCH) + 1, 1 << 30)).alias("term")))
    width = bucket_width(read_table(spark, folder, "click_log"), "ts_ms")
    along = running(steps, ["ts_ms", "seq"], {"before": Agg("max", F.struct("ts_ms", "seq", "term"))},
                    [floor_bucket("ts_ms", width)], ["user"], exclusive=True)
    answers = F.col("term").isNull() & (F.col("ts_ms") - F.col("before.ts_ms") <= THIRTY_SECONDS)
    per_user = (along.select("user", F.coalesce("term", F.when(answers, F.col("before.term"))).alias("term"),
                             F.col("term").isNotNull().cast("int").alias("search"))
                .where("term IS NOT NULL").groupBy("term", "user")
                .agg(F.sum("search").alias("searches"), F.sum(1 - F.col("search")).alias("answered")))
    return (per_user.groupBy("term").agg(F.sum("searches").alias("searches"), F.count_if(F.col("searches") > 0).alias("searchers"),
                                         F.sum("answered").alias("answered"))
            .withColumn("answered_share", F.col("answered").cast("double") / F.col("searches")))
