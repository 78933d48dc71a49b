"""Streaming operators against their batch forms, across micro-batches and a restart."""

import tempfile
import time

from pyspark.sql import functions as F

from clickweave.operators import words
from clickweave.streaming import late, sinks

CLICKS = "seq BIGINT, user STRING, url STRING, ts_ms BIGINT"


def _write_chunks(spark, folder, chunks, schema, fmt="parquet"):
    for i, rows in enumerate(chunks):
        df = spark.createDataFrame(rows, schema).coalesce(1)
        df.write.format(fmt).save(f"{folder}/chunk={i:03d}")
        time.sleep(0.2)


def test_lateness_classifier_is_exact_per_row(spark):
    base = tempfile.mkdtemp(prefix="late-")
    state, counted, late_rows = f"{base}/state", f"{base}/counted", f"{base}/late"
    data = [(i, "u", "./a", t) for i, t in enumerate([1000, 11999, 9999, 12000, 2000, 71999, 3000, 72000, 4000])]
    handler = late.lateness_classifier(state, counted, late_rows, 10_000, 2_000, 60_000)
    # The same rows in two micro-batches, cut where the per-row and per-batch rules differ most.
    handler(spark.createDataFrame(data[:3], CLICKS), 0)
    handler(spark.createDataFrame(data[3:], CLICKS), 1)
    handler(spark.createDataFrame(data[3:], CLICKS), 1)
    assert sorted(r.seq for r in spark.read.parquet(late_rows).collect()) == [8]
    assert spark.read.parquet(counted).count() == 8


def test_buy_counts_continue_after_restart(spark, sf0001):
    from clickweave.jobs import ordered
    from clickweave.sources.tables import read_table
    from clickweave.streaming.running import running_count_handler

    base = tempfile.mkdtemp(prefix="buys-")
    src, out, state, ck = f"{base}/src", f"{base}/out", f"{base}/state", f"{base}/ck"
    buys = read_table(spark, sf0001, "behaviors").where("behavior = 'buy'").select("seq", "user_id", "ts")
    cut = buys.approxQuantile("seq", [0.3, 0.7], 0.0)
    parts = [buys.where(f"seq < {cut[0]}"), buys.where(f"seq >= {cut[0]} AND seq < {cut[1]}"),
             buys.where(f"seq >= {cut[1]}")]

    def run():
        stream = spark.readStream.schema(buys.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        rows = stream.withWatermark("ts", "30 minutes").dropDuplicates(["seq", "ts"]).select("seq", "user_id")
        handler = running_count_handler(state, out, {"user_buys": ["user_id"], "total": []})
        sinks.run_until_done(sinks.start(rows, ck, foreach_batch=handler, available_now=True))

    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{src}/part={i}")
        time.sleep(0.2)
        run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "user_id", "user_buys", "total").collect())
    expected = sorted(tuple(r) for r in ordered.buy_count_user_and_total(spark, sf0001).collect())
    assert got == expected


def test_running_extremes_continue_after_restart(spark, sf0001):
    from clickweave.jobs import ordered
    from clickweave.plans.ordered import Agg
    from clickweave.sources.tables import read_table
    from clickweave.streaming.running import running_handler

    base = tempfile.mkdtemp(prefix="persons-")
    src, out, state, ck = f"{base}/src", f"{base}/out", f"{base}/state", f"{base}/ck"
    persons = read_table(spark, sf0001, "person_feed").where("gender IS NOT NULL AND age IS NOT NULL")
    cut = persons.approxQuantile("seq", [0.5], 0.0)[0]
    best = F.struct(F.col("age").alias("v"), F.col("seq").alias("t"), F.col("seq").alias("o"), F.col("name").alias("n"))
    aggs = {"youngest": (Agg("min", best), ["gender"]), "oldest_age": (Agg("max", F.col("age")), [])}
    for i, part in enumerate([persons.where(f"seq < {cut}"), persons.where(f"seq >= {cut}")]):
        part.coalesce(1).write.parquet(f"{src}/part={i}")
        stream = spark.readStream.schema(persons.schema).parquet(f"{src}/*")
        handler = running_handler(state, out, aggs)
        sinks.run_until_done(sinks.start(stream, ck, foreach_batch=handler, available_now=True))
    got = {r.seq: (r.youngest.o, r.youngest.n, r.oldest_age) for r in spark.read.parquet(out).collect()}
    batch = {r.seq: (r.min_seq, r.name) for r in ordered.running_min_by(spark, sf0001).collect()}
    assert {k: v[:2] for k, v in got.items()} == batch
    ages = sorted((r.seq, r.age) for r in persons.collect())
    oldest, run = {}, None
    for seq, age in ages:
        run = age if run is None else max(run, age)
        oldest[seq] = run
    assert {k: v[2] for k, v in got.items()} == oldest


def test_latest_rule_stream_equals_batch(spark, sf0001):
    from clickweave.jobs import patterns as pattern_jobs
    from clickweave.sources.tables import read_table, table_path
    from clickweave.streaming import patterns

    base = tempfile.mkdtemp(prefix="rules-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    b = read_table(spark, sf0001, "behaviors")
    cut = b.approxQuantile("seq", [0.5], 0.01)[0]
    for part in (b.where(f"seq < {cut}"), b.where(f"seq >= {cut} - 50")):  # the second repeats the end of the first
        part.write.mode("append").parquet(src)
        stream = spark.readStream.schema(b.schema).parquet(src)
        handler = patterns.pattern_handler(f"{base}/state", patterns.latest_rule(table_path(sf0001, "behavior_rules")), out)
        sinks.run_until_done(sinks.start(stream, ck, foreach_batch=handler, available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect())
    expected = sorted(tuple(r) for r in pattern_jobs.pattern_match_latest_rule(spark, sf0001).collect())
    assert got == expected


def test_last_ten_summary_spans_micro_batches_and_restarts(spark, sf0001):
    from clickweave.jobs import ordered
    from clickweave.sources.tables import read_table
    from clickweave.streaming.running import last_n_handler

    base = tempfile.mkdtemp(prefix="last-n-")
    src, out, state, ck = f"{base}/src", f"{base}/out", f"{base}/state", f"{base}/ck"
    log = read_table(spark, sf0001, "click_log").select("seq", "user", "url", "ts_ms")
    cuts = log.approxQuantile("seq", [0.2, 0.5, 0.8], 0.0)
    edges = [None, *cuts, None]
    for i in range(len(edges) - 1):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("seq") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") < edges[i + 1])
        part.coalesce(1).write.parquet(f"{src}/part={i}")
        time.sleep(0.2)
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        rows = stream.dropDuplicates(["seq"])
        sinks.run_until_done(sinks.start(rows, ck, foreach_batch=last_n_handler(state, out, 10, 2),
                                         available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "user", "end_seq", "first_seq", "cnt", "distinct_values").collect())
    expected = sorted(tuple(r) for r in ordered.sliding_count_window(spark, sf0001).collect())
    assert got == expected


RECORDS = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"


def test_ingest_lands_a_lagging_partition_once(spark):
    """Made-up records: partition 1 runs half an hour behind partition 0, and some are delivered twice."""
    from datetime import datetime, timedelta

    from clickweave.streaming import ingest

    def record(partition, offset, minutes, value=b"u,./a,1"):
        return ("t", partition, offset, datetime(2026, 1, 1, 12) + timedelta(minutes=minutes), None, value)

    base = tempfile.mkdtemp(prefix="ingest-")
    batches = [[record(0, 0, 0), record(0, 1, 30), record(0, 1, 30)],
               [record(1, 0, -1), record(1, 1, 0, b"broken"), record(0, 1, 30), record(0, 2, 31, None)],
               [record(1, 2, 1), record(1, 0, -1)]]
    for batch in batches:  # each start is a restart from the checkpoint
        spark.createDataFrame(batch, RECORDS).write.mode("append").parquet(f"{base}/topic")
        stream = spark.readStream.schema(RECORDS).parquet(f"{base}/topic")
        sinks.run_until_done(ingest.ingest_clicks(stream, f"{base}/out", f"{base}/ck", available_now=True))
    landed = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{base}/out/clicks").collect())
    assert landed == [(0, 0), (0, 1), (1, 0), (1, 2)]
    refused = sorted((r.partition, r.offset, r.value and bytes(r.value)) for r in spark.read.parquet(f"{base}/out/quarantine").collect())
    assert refused == [(0, 2, None), (1, 1, b"broken")]


def test_lost_state_is_an_error_and_old_state_goes(spark):
    import os

    import pytest

    from clickweave.streaming.timers import BatchState

    base = tempfile.mkdtemp(prefix="state-")
    state = BatchState(base)
    for batch_id in range(4):
        state.write(spark.range(batch_id), "rows", batch_id)
    assert sorted(f for f in os.listdir(f"{base}/rows") if "=" in f) == ["batch_id=2", "batch_id=3"]
    assert state.read(spark, "rows", 4, "id BIGINT").count() == 3
    with pytest.raises(RuntimeError):
        state.read(spark, "rows", 9, "id BIGINT")


def test_state_is_stored_by_its_changes(spark, monkeypatch):
    import os

    from pyspark.sql.types import StructType

    from clickweave.streaming import timers

    monkeypatch.setattr(timers, "SNAPSHOT_EVERY", 3)
    base, schema = tempfile.mkdtemp(prefix="changes-"), StructType.fromDDL("k BIGINT, v BIGINT")
    expected = {}
    for batch_id in range(8):
        changed = {k: batch_id for k in ([*range(100)] if batch_id == 0 else [batch_id, 100 + batch_id])}
        for _ in range(2):  # every batch is replayed once, by a new process
            state = timers.BatchState(base) if batch_id == 4 else (state if batch_id else timers.BatchState(base))
            before = state.latest(spark, "s", batch_id, schema, ["k"])
            assert {r.k: r.v for r in before.collect()} == expected
            state.change(spark.createDataFrame(list(changed.items()), schema), before, "s", batch_id, ["k"])
        expected |= changed
        written = spark.read.parquet(f"{base}/s/batch_id={batch_id}").count()
        assert written == (len(expected) if batch_id % 3 == 0 else 2)
    assert "batch_id=7" in os.listdir(f"{base}/s") and "batch_id=4" not in os.listdir(f"{base}/s")
