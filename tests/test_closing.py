"""Windows and sessions that outlive a micro-batch, without Spark's state store."""

from pyspark.sql import functions as F

from clickweave.streaming import jobs, sinks

CLICKS = "seq BIGINT, user STRING, url STRING, ts_ms BIGINT"
START = 1_800_000_000_000
#: Made-up clicks in two parts, and one a day later that closes everything.
PARTS = [[(0, "u", "/a", 0), (1, "u", "/a", 1_500), (2, "v", "/b", 9_000)],
         [(3, "u", "/a", 3_000), (4, "u", "/b", 12_000)],
         [(9, "end", "end", 86_400_000)]]


def run_in_parts(spark, folder, start):
    """A restart for each part; no part may leave rows in the state store."""
    for i, rows in enumerate(PARTS):
        clicks = spark.createDataFrame(rows, CLICKS).withColumn("ts_ms", F.col("ts_ms") + F.lit(START))
        clicks.coalesce(1).write.parquet(f"{folder}/counted/part={i}")
        query = start(spark.readStream.schema(CLICKS).parquet(f"{folder}/counted"))
        sinks.run_until_done(query)
        assert not any(p["stateOperators"] for p in query.recentProgress)


def results(spark, folder, start, *columns):
    rows = spark.read.parquet(folder).where(f"{start} < {START} + 80000000")
    return sorted(map(tuple, rows.withColumn(start, F.col(start) - F.lit(START)).select(*columns).collect()))


def test_sessions_go_on_in_the_next_batch(spark, tmp_path):
    run_in_parts(spark, tmp_path, lambda clicks: jobs.sessions(clicks, f"{tmp_path}/out", f"{tmp_path}/ck", copies=False, available_now=True))
    assert results(spark, f"{tmp_path}/out", "session_start", "user", "session_start", "cnt") == [("u", 0, 3), ("u", 12_000, 1), ("v", 9_000, 1)]


def test_windows_are_ranked_once_over_all_batches(spark, tmp_path):
    run_in_parts(spark, tmp_path, lambda clicks: jobs.top_urls(clicks, f"{tmp_path}/out", f"{tmp_path}/ck", n=1, copies=False, available_now=True))
    assert results(spark, f"{tmp_path}/out", "window_start", "window_start", "url", "cnt") == [
        (-5_000, "/a", 3), (0, "/a", 3), (5_000, "/b", 2), (10_000, "/b", 1)]


def test_each_correction_is_written_again(spark, tmp_path):
    run_in_parts(spark, tmp_path, lambda _: jobs.corrected_url_counts(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True))
    assert results(spark, f"{tmp_path}/out", "window_start", "batch_id", "url", "window_start", "cnt") == [
        (0, "/a", 0, 2), (0, "/b", 0, 1), (1, "/a", 0, 3), (1, "/b", 10_000, 1)]
