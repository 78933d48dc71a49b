"""Jobs without SQL, checked against brute-force Python or their laws."""

import collections
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from clickweave.jobs import clicks as click_jobs
from clickweave.jobs import feed as feed_jobs
from clickweave.jobs import ordered as ordered_jobs
from clickweave.sources.tables import table_path

SIGNED = re.compile(r"[+-]?[0-9]+")


def _ctrim(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def _records(folder):
    rows = duckdb.sql(f"SELECT DISTINCT ON (topic, partition, \"offset\") partition, \"offset\", key, value "
                      f"FROM '{table_path(folder, 'feed_records')}'").fetchall()
    return [(p, o, None if k is None else bytes(k).decode("utf-8", "replace"),
             None if v is None else bytes(v).decode("utf-8", "replace")) for p, o, k, v in rows]


def _parse(value):
    if value is None:
        return (False, None, None, None)
    parts = value.split(",")
    if len(parts) < 3:
        return (False, None, None, None)
    third = _ctrim(parts[2])
    if not SIGNED.fullmatch(third) or not -(2 ** 63) <= int(third) < 2 ** 63:
        return (False, None, None, None)
    return (True, _ctrim(parts[0]), _ctrim(parts[1]), int(third))


def test_decode_matches_python(spark, sf001):
    expected = {(p, o): (k, v) for p, o, k, v in _records(sf001)}
    got = {(r.partition, r.offset): (r.key, r.value) for r in feed_jobs.kafka_click_read(spark, sf001).collect()}
    assert got == expected


def test_parse_matches_python(spark, sf001):
    expected = {(p, o): _parse(v) for p, o, _, v in _records(sf001)}
    got = {(r.partition, r.offset): (r.ok, r.user, r.url, r.ts_ms)
           for r in feed_jobs.parse_click_lines(spark, sf001).collect()}
    assert got == expected
    assert any(not v[0] for v in got.values()) and any(v[0] for v in got.values())


def test_union_streams_counts(spark, sf001):
    u = feed_jobs.union_streams(spark, sf001)
    n_log = duckdb.sql(f"SELECT count(DISTINCT seq) FROM '{table_path(sf001, 'click_log')}'").fetchall()[0][0]
    n_feed = sum(1 for p, o, _, v in _records(sf001) if _parse(v)[0])
    got = dict(rows for rows in u.groupBy("source").count().collect())
    assert got == {"log": n_log, "feed": n_feed}


def test_union_watermark_follows_both_inputs(spark, sf0001):
    merged = feed_jobs.union_watermark(spark, sf0001).collect()
    newest = {"log": None, "feed": None}
    for r in sorted(merged, key=lambda r: (r.arrival, r.source, r.seq or 0, r.partition or 0, r.offset or 0)):
        met = [None if t is None else t - delay - 1 for t, delay in ((newest["log"], 2000), (newest["feed"], 5000))]
        assert [r.log_watermark, r.feed_watermark] == met
        assert r.watermark == (None if None in met else min(met))
        if r.ts_ms is not None:
            newest[r.source] = max(r.ts_ms, newest[r.source] or 0)
    assert None not in newest.values()


def test_approx_uv_within_five_percent(spark, sf001):
    approx = {r.window_start: (r.pv, r.uv_estimate) for r in click_jobs.approx_window_uv(spark, sf001).collect()}
    exact = {r.window_start: r.uv for r in click_jobs.tumbling_uv(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, u in exact.items():
        assert abs(approx[k][1] - u) <= -(-5 * u // 100), (k, approx[k], u)


def test_repartition_keeps_the_multiset(spark, sf001):
    raw = spark.read.parquet(table_path(sf001, "click_log"))
    out = click_jobs.repartition_random(spark, sf001, writers=5)
    assert out.rdd.getNumPartitions() == 5
    assert out.exceptAll(raw.select(*out.columns)).count() == 0 and raw.select(*out.columns).exceptAll(out).count() == 0


def test_routes_and_splits_partition_the_clicks(spark, sf001):
    routes = click_jobs.route_side_outputs(spark, sf001)
    n = routes.count()
    assert routes.select("seq").distinct().count() == n
    split = click_jobs.split_by_filter(spark, sf001)
    nulls = click_jobs.project_fields(spark, sf001).where(F.col("user").isNull()).count()
    assert split.count() == n - nulls


def test_lateness_classes_add_up(spark, sf001):
    prof = ordered_jobs.lateness_profile(spark, sf001).agg(
        F.sum("on_time"), F.sum("corrections"), F.sum("late")).first()
    n = ordered_jobs.watermark_audit(spark, sf001).count()
    assert sum(prof) > 0 and sum(prof) <= n
    assert prof[2] == ordered_jobs.late_side_output(spark, sf001).count()


def test_render_lines(spark):
    from clickweave.functions.render import event_line, readable_millis
    df = spark.createDataFrame([(0,), (5000,), (5250,), (5125,), (None,)], "ms BIGINT")
    got = [r[0] for r in df.select(readable_millis(F.col("ms"))).collect()]
    assert got == ["1970-01-01 00:00:00.0", "1970-01-01 00:00:05.0", "1970-01-01 00:00:05.25",
                   "1970-01-01 00:00:05.125", None]
    line = spark.range(1).select(event_line(F.lit("Mary"), F.lit(None).cast("string"), F.lit(1000).cast("bigint"))).first()[0]
    assert line == "Event{user='Mary', url='null', timestamp=1970-01-01 00:00:01.0}"
