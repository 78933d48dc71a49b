"""Outputs read back after writing."""

import os
import tempfile


from clickweave.jobs import clicks as click_jobs
from clickweave.jobs import feed as feed_jobs
from clickweave.jobs import text as text_jobs
from clickweave.operators import transforms
from clickweave.sinks import files, jdbc


def test_word_count_file_round_trip_replaces_output(spark):
    base = tempfile.mkdtemp(prefix="wcfile-")
    src, out = f"{base}/in", f"{base}/out"
    spark.createDataFrame([("this is a file",), ("a  file ",)], "value STRING").coalesce(1).write.text(src)
    os.makedirs(out)
    with open(f"{out}/stale.txt", "w") as fh:
        fh.write("(old,1)\n")
    text_jobs.write_word_count(spark, src, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["(,1)", "(a,2)", "(file,2)", "(is,1)", "(this,1)"]


def test_click_export_appends_per_hour_folder(spark, sf0001):
    out = tempfile.mkdtemp(prefix="export-")
    rendered = click_jobs.click_file_export(spark, sf0001)
    files.append_bucketed_text(rendered, out)
    files.append_bucketed_text(rendered.limit(0), out)
    back = spark.read.text(out).select("value", "bucket")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rendered.select("line", "bucket").collect()))
    assert all(d.startswith("bucket=") for d in os.listdir(out) if not d.startswith(("_", ".")))


def test_click_export_stream_commits_once_across_restart(spark, sf0001):
    base = tempfile.mkdtemp(prefix="export-stream-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    rendered = click_jobs.click_file_export(spark, sf0001)
    rendered.where("seq % 2 = 0").coalesce(1).write.parquet(f"{src}/a")
    schema = rendered.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{src}/*")
        files.stream_bucketed_text(stream, out, ck, available_now=True, max_records_per_file=500).awaitTermination()

    run()
    rendered.where("seq % 2 = 1").coalesce(1).write.parquet(f"{src}/b")
    run()
    run()
    back = sorted(r.value for r in spark.read.text(out).collect())
    assert back == sorted(r.line for r in rendered.collect())


def test_routes_written_in_one_pass(spark, sf0001):
    out = tempfile.mkdtemp(prefix="routes-")
    routed = transforms.route(click_jobs.project_fields(spark, sf0001), "svc-prefetch", "")
    files.write_routes(routed, out)
    back = spark.read.parquet(out)
    assert back.groupBy("route").count().collect() and back.count() == routed.count()
    present = {f"route={r.route}" for r in routed.select("route").distinct().collect()}
    assert {p for p in os.listdir(out) if p.startswith("route=")} == present


def test_split_outputs_written_separately(spark, sf0001):
    out = tempfile.mkdtemp(prefix="split-")
    parts = transforms.split_by_filter(click_jobs.project_fields(spark, sf0001), "svc-prefetch", "")
    files.write_outputs(parts, out)
    counts = {n: spark.read.parquet(f"{out}/{n}").count() for n in parts}
    labels = {r.output: r["count"] for r in click_jobs.split_by_filter(spark, sf0001).groupBy("output").count().collect()}
    assert {n: c for n, c in counts.items() if c} == labels


def test_rejects_keep_raw_bytes(spark, sf0001):
    rej = feed_jobs.click_rejects(spark, sf0001)
    parsed = feed_jobs.parse_click_lines(spark, sf0001)
    assert rej.count() == parsed.where("NOT ok").count()
    assert dict(rej.dtypes)["value"] == "binary"


def test_jdbc_row_selection(spark):
    # Made-up clicks around the 100-character limit of the CLICKS table.
    df = spark.createDataFrame([(0, "u", "x" * 100, 1), (1, "u", "x" * 101, 2), (2, None, "./a", 3), (3, "é" * 100, "./b", None)],
                               "seq BIGINT, user STRING, url STRING, ts_ms BIGINT")
    ok, bad = jdbc.split_insertable(df)
    assert sorted(r.seq for r in ok.collect()) == [0, 3] and sorted(r.seq for r in bad.collect()) == [1, 2]
    assert jdbc.clicks_rows(ok).columns == ["USER", "URL", "timestamp"]


def test_database_statements():
    """The statements as text; no database runs here."""
    assert jdbc.create_staging("CLICKS", "S", ["USER", "URL"], "standard") == \
        'CREATE TABLE S AS SELECT "USER", "URL" FROM CLICKS WITH NO DATA'
    assert jdbc.create_staging("CLICKS", "S", ["URL"], "mysql", numbered=True) == \
        "CREATE TABLE S AS SELECT `URL`, CAST(0 AS SIGNED) AS `_seq` FROM CLICKS LIMIT 0"
    assert jdbc.insert_once("CLICKS", "S", ["URL"], 7, "mysql") == [
        "INSERT INTO CLICKS (`URL`) SELECT `URL` FROM (SELECT DISTINCT `_seq`, `URL` FROM S) s "
        "WHERE NOT EXISTS (SELECT 1 FROM CLICKS_batches WHERE batch_id = 7)",
        "DELETE FROM CLICKS_batches WHERE batch_id = 7", "INSERT INTO CLICKS_batches (batch_id) VALUES (7)"]
    assert jdbc.merge_counts("pv", "S", "user", "n", "standard") == (
        'MERGE INTO pv t USING (SELECT DISTINCT "user", "n" FROM S) s ON t."user" = s."user" WHEN MATCHED THEN UPDATE SET "n" = s."n" '
        'WHEN NOT MATCHED THEN INSERT ("user", "n") VALUES (s."user", s."n")')


def test_staged_clicks_are_numbered(spark, monkeypatch):
    """What would be sent to a database: equal clicks stay apart, and the run's number goes along."""
    sent, staged = [], []
    monkeypatch.setattr(jdbc, "execute", lambda spark, url, statements, props=None: sent.extend(statements))
    monkeypatch.setattr(jdbc, "append_rows", lambda rows, url, table, props=None: staged.extend(rows.collect()))
    clicks = spark.createDataFrame([(4, "u", "./a", 1), (5, "u", "./a", 1)], "seq BIGINT, user STRING, url STRING, ts_ms BIGINT")
    jdbc.insert_clicks(clicks, "jdbc:none", "CLICKS", 9)
    assert sorted(tuple(r) for r in staged) == [("u", "./a", 1, 4), ("u", "./a", 1, 5)]
    assert len(sent) == 5 and "batch_id = 9" in sent[1] and sent[-1].startswith("DROP TABLE CLICKS_append_")
