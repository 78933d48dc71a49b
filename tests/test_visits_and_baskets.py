"""Visits open at the same time, products bought together and answered searches, on small made-up rows."""

from clickweave.jobs import clicks
from clickweave.operators import baskets, windows


def test_windows_without_a_start_or_end_repeat_what_is_open(spark):
    visits = spark.createDataFrame([(5, 48), (10, 20), (12, 20), (20, 21)], "session_start BIGINT, session_end BIGINT")
    got = sorted(tuple(r) for r in windows.open_per_window(visits, 10).collect())
    # At 20 two visits end as another begins.
    assert got == [(0, 10, 1, 1, 1), (10, 20, 2, 3, 3), (20, 30, 1, 2, 2), (30, 40, 0, 1, 1), (40, 50, 0, 1, 1)]
    assert windows.open_per_window(visits.limit(0), 10).count() == 0


def test_visits_that_end_as_a_window_begins_are_not_in_it(spark):
    visits = spark.createDataFrame([(0, 10), (25, 30)], "session_start BIGINT, session_end BIGINT")
    got = sorted(tuple(r) for r in windows.open_per_window(visits, 10).collect())
    assert got == [(0, 10, 1, 1, 1), (20, 30, 1, 1, 1)]


def test_large_baskets_are_shared_out_without_losing_pairs(spark):
    rows = [(1, p) for p in "abcdef"] + [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, None), (None, "a")]
    bought = spark.createDataFrame(rows, "user_id BIGINT, product STRING")
    got, whole = ({tuple(r) for r in baskets.bought_together(bought, pairs_per_task=n).collect()} for n in (4, 1_000_000))
    assert got == whole and len(got) == 15
    assert ("a", "b", 2, 2, 3, 2 * 3 / 6) in got and ("e", "f", 1, 1, 1, 3.0) in got


def test_an_item_page_answers_only_the_last_search(spark, tmp_path):
    rows = [(0, "u", "./search?q=ink", 0), (1, "u", "./search?q=pen", 10), (2, "u", "./item?id=1", 30_010),
            (3, "u", "./item?id=2", 30_011), (4, "v", "./search?q=pen", 0), (5, "v", "./item?id=1", 30_001),
            (6, "v", "./search?q=", 40_000), (7, "v", "./item?id=1", 40_000), (7, "v", "./item?id=1", 40_000)]
    spark.createDataFrame(rows, "seq BIGINT, user STRING, url STRING, ts_ms BIGINT").write.parquet(f"{tmp_path}/click_log.parquet")
    got = sorted(tuple(r) for r in clicks.search_outcomes(spark, str(tmp_path)).collect())
    assert got == [("", 1, 1, 1, 1.0), ("ink", 1, 1, 0, 0.0), ("pen", 2, 2, 1, 0.5)]


def test_visits_are_dealt_to_more_tasks_as_the_log_grows(spark, tmp_path, monkeypatch):
    rows = [(i, f"u{i % 7}", f"/{i % 3}", i * 997 % 400_000) for i in range(300)]
    spark.createDataFrame(rows, "seq BIGINT, user STRING, url STRING, ts_ms BIGINT").write.parquet(f"{tmp_path}/click_log.parquet")
    whole = sorted(tuple(r) for r in clicks.entry_exit_pages(spark, str(tmp_path)).collect())
    monkeypatch.setattr(clicks, "ROWS_PER_TASK", 10)
    dealt = clicks.entry_exit_pages(spark, str(tmp_path))
    assert "30), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in dealt.collect()) == whole
