"""Jobs over the message-topic records of the click feed and the page-view table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import lateness
from clickweave.plans.ordered import Agg, bucket_width, floor_bucket, running
from clickweave.sinks import jdbc
from clickweave.sources import feed
from clickweave.sources.tables import CLICK, clicks, feed_records, read_table

# Bounded disorder of the two merged click streams.
LOG_DELAY_MS = 2_000
FEED_DELAY_MS = 5_000


def kafka_click_read(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's records, one per (partition, offset), key and value as text."""
    return feed.decode_records(feed_records(spark, folder))


def parse_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record with whether its line parses, and the parsed click if it does."""
    p = feed.parse_records(feed_records(spark, folder))
    return p.select("partition", "offset", "ok", "user", "url", "ts_ms")


def click_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects output of the parser: records with their raw value bytes."""
    return feed.rejects(feed_records(spark, folder))


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Logged clicks and parsed topic clicks as one stream, every click kept."""
    log = clicks(spark, folder).select(F.lit("log").alias("source"), "user", "url", "ts_ms")
    fd = feed.parsed_clicks(feed_records(spark, folder)).select(
        F.lit("feed").alias("source"), "user", "url", "ts_ms")
    return log.unionByName(fd)


def union_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Every click of the merged stream, in arrival order, with the watermark of
    each input (2 s and 5 s of disorder) and the combined watermark it met: the
    smaller of the two, undefined until both inputs have delivered a click."""
    log = clicks(spark, folder, columns=(*CLICK, "ingest_time")).select(F.lit("log").alias("source"), F.col("seq"),
                                       F.lit(None).cast("int").alias("partition"),
                                       F.lit(None).cast("bigint").alias("offset"), "user", "url", "ts_ms",
                                       F.col("ingest_time").alias("arrival"))
    fd = feed.parsed_clicks(feed_records(spark, folder)).select(F.lit("feed").alias("source"), F.lit(None).cast("bigint").alias("seq"),
                                            "partition", "offset", "user", "url", "ts_ms",
                                            F.col("timestamp").alias("arrival"))
    merged = log.unionByName(fd).withColumn("_t", F.unix_micros("arrival"))
    width = bucket_width(merged, "_t")
    order = ["_t", "source", "seq", "partition", "offset"]
    aggs = {"_log": Agg("max", F.when(F.col("source") == "log", F.col("ts_ms"))),
            "_feed": Agg("max", F.when(F.col("source") == "feed", F.col("ts_ms")))}
    r = running(merged, order, aggs, [floor_bucket("_t", width)], exclusive=True)
    log_wm = F.col("_log") - F.lit(LOG_DELAY_MS + 1)
    feed_wm = F.col("_feed") - F.lit(FEED_DELAY_MS + 1)
    both = F.when(log_wm.isNotNull() & feed_wm.isNotNull(), F.least(log_wm, feed_wm))
    return r.select("source", "seq", "partition", "offset", "user", "url", "ts_ms", "arrival",
                    log_wm.alias("log_watermark"), feed_wm.alias("feed_watermark"), both.alias("watermark"))


def feed_line_counts(decoded: DataFrame) -> DataFrame:
    """Records per user key: the text before the first comma, untrimmed."""
    keyed = decoded.where(F.col("value").isNotNull()).select(F.substring_index("value", ",", 1).alias("user"))
    return keyed.groupBy("user").agg(F.count(F.lit(1)).alias("pv"))


def upsert_table(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """The table after an upsert: each counted key takes its new count, other
    stored rows keep theirs. Applying the same counts again changes nothing."""
    s, c = stored.select("user", F.col("pv").alias("_old")), counts.select("user", F.col("pv").alias("_new"))
    return s.join(c, "user", "full").select("user", F.coalesce("_new", "_old").cast("bigint").alias("pv"))


def user_pv_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The page-view table after upserting each user key's count of topic records."""
    counts = feed_line_counts(feed.decode_records(feed_records(spark, folder)))
    return upsert_table(read_table(spark, folder, "pv_table"), counts)


def click_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the CLICKS table gains: every click that fits its columns."""
    ok, _ = jdbc.split_insertable(clicks(spark, folder))
    return jdbc.clicks_rows(ok)


def append_clicks(spark: SparkSession, folder: str, url: str, run_id: int, props: dict | None = None,
                  table: str = "CLICKS", dialect: str = "standard") -> DataFrame:
    """Insert the fitting clicks into ``table`` over JDBC; returns the rejects. A run
    repeated with its ``run_id`` inserts nothing again."""
    ok, bad = jdbc.split_insertable(clicks(spark, folder))
    jdbc.insert_clicks(ok, url, table, run_id, props, dialect)
    return bad


def _feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed topic clicks in arrival order (broker time, then partition and
    offset), classified with 2 s of disorder and one minute of lateness on
    per-URL 10 s windows."""
    rows = feed.parsed_clicks(feed_records(spark, folder)).where(F.col("url").isNotNull()).withColumn(
        "arrival_us", F.unix_micros("timestamp"))
    return lateness.classify(rows, 10_000, LOG_DELAY_MS, 60_000, order="arrival_us", then=("partition", "offset"))


def kafka_late_url_count(spark: SparkSession, folder: str) -> DataFrame:
    """Topic clicks counted per URL and 10 s window, on time and then once per
    allowed-late record; rejects are in :func:`click_rejects`, records too late
    in :func:`kafka_late_records`."""
    return lateness.counts_with_corrections(_feed_lateness(spark, folder), "url", order="arrival_us",
                                            then=("partition", "offset")).select(
        "url", "window_start", "window_end", "cnt", "kind")


def kafka_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic clicks too late even for one minute of allowed lateness (side output)."""
    return lateness.late_rows(_feed_lateness(spark, folder)).select(
        "partition", "offset", "user", "url", "ts_ms", "watermark")


def topic_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, redeliveries, missing offsets, empty values and unparseable lines."""
    rows = feed.parse_records(read_table(spark, folder, "feed_records").select("partition", "offset", "value"))
    records = rows.groupBy("partition", "offset").agg(
        F.count("*").alias("copies"), F.bool_or(F.col("value").isNull()).alias("is_null"),
        F.bool_or(F.col("value").isNotNull() & ~F.col("ok")).alias("is_reject"))
    span = F.max("offset") - F.min("offset") + 1
    return records.groupBy("partition").agg(
        F.count("*").alias("records"), (F.sum("copies") - F.count("*")).alias("redelivered"),
        (span - F.count("*")).alias("missing_offsets"), F.count_if("is_null").alias("null_values"),
        F.count_if("is_reject").alias("rejects"))
