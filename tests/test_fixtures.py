"""Small hand-built inputs with known answers.

Bucket widths are forced down to one or two rows so that every carry across
buckets is exercised.
"""

from pyspark.sql import functions as F

from clickweave.functions.text import control_trim
from clickweave.operators import joins, lateness, patterns, ranking, running, transforms, windows, words

CLICK_SCHEMA = "seq BIGINT, user STRING, url STRING, ts_ms BIGINT"
CLICKS = [
    (0, "ines", "./shop", 500), (1, "omar", "./shop", 700), (2, "ines", "./help/a", 650), (3, "ines", "./shop", 4100),
    (4, "omar", "./faq", 3900), (5, "kai", "./shop", 9990), (6, "omar", "./shop", 10_010),
]


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]


def test_word_count(spark):
    lines = spark.createDataFrame([("red fox red hen",), ("hen and fox",)], "value STRING")
    assert rows(words.word_count(lines), "word", "cnt") == [("and", 1), ("fox", 2), ("hen", 2), ("red", 2)]


def test_tokenize_java_split_rules(spark):
    lines = spark.createDataFrame([(1, "a  b "), (2, " a"), (3, ""), (4, "  "), (5, "x\ty　z")],
                                  "line_no BIGINT, value STRING")
    got = rows(words.tokenize(lines, ["line_no"]), "line_no", "pos", "word")
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (2, 1, "a"), (3, 0, ""),
                   (5, 0, "x\ty　z")]


def test_only_spaces_are_cut_from_the_end_of_a_line(spark):
    ends = ["\r", "\u0085", "\u2028", "\n"]
    lines = spark.createDataFrame([(i, f"a  {end}") for i, end in enumerate(ends)], "line_no BIGINT, value STRING")
    got = rows(words.tokenize(lines, ["line_no"]), "line_no", "pos", "word")
    assert got == [(i, pos, w) for i, end in enumerate(ends) for pos, w in enumerate(["a", "", end])]


def test_trimming_stops_at_line_separators(spark):
    df = spark.createDataFrame([(" \t x \u2028",), ("\r\n x\x00 ",), (" \u0085 ",)], "s STRING")
    assert [r[0] for r in df.select(control_trim(F.col("s"))).collect()] == ["x \u2028", "x", "\u0085"]


def test_running_count_and_leader_across_buckets(spark):
    c = spark.createDataFrame(CLICKS, CLICK_SCHEMA)
    pv = rows(running.running_count(c, ["user"], name="pv", width=1), "seq", "pv")
    assert [p for _, p in pv] == [1, 1, 2, 3, 2, 1, 3]
    lead = rows(running.most_active(c.select("seq", "user"), width=2), "seq", "leader", "leader_pv")
    assert lead == [(0, "ines", 1), (1, "omar", 1), (2, "ines", 2), (3, "ines", 3), (4, "ines", 3), (5, "ines", 3), (6, "omar", 3)]


def test_watermark_met_delay_zero(spark):
    c = spark.createDataFrame(CLICKS, CLICK_SCHEMA)
    got = rows(lateness.with_watermark_met(c, 0, width=3), "seq", "watermark")
    assert [w for _, w in got] == [None, 499, 699, 699, 4099, 4099, 9989]


def test_windows(spark):
    c = spark.createDataFrame(CLICKS, CLICK_SCHEMA)
    users = rows(windows.windowed_counts(c, "ts_ms", "user", 10_000), "user", "window_start", "cnt")
    assert users == [("ines", 0, 3), ("kai", 0, 1), ("omar", 0, 2), ("omar", 10_000, 1)]
    pvuv = windows.windowed_pv_uv(c, "ts_ms", "user", 10_000).orderBy("window_start").first()
    assert (pvuv.pv, pvuv.uv, pvuv.pv_per_uv) == (6, 3, 2.0)
    top = ranking.top_by_count(windows.windowed_counts(c, "ts_ms", "url", 10_000), ["window_start"], "url", 2)
    assert rows(top, "window_start", "rank", "url", "cnt") == [
        (0, 1, "./shop", 4), (0, 2, "./faq", 1), (10_000, 1, "./shop", 1)]


def test_clicks_are_counted_before_they_are_spread_over_sliding_windows(spark):
    counts = windows.windowed_counts(spark.createDataFrame(CLICKS, CLICK_SCHEMA), "ts_ms", "url", 10_000, 5_000)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.rindex("Aggregate")  # the plan lists later steps first


def test_sliding_visitors_equal_a_plain_count(spark):
    clicks = [("a", t) for t in (0, 1, 1999, 2000, 9999, 10_000, 31_000)] + [("b", t) for t in (4000, 14_000, 24_001)]
    clicks += [("c", 8000), ("c", 8000), ("", 8001)]
    got = windows.windowed_pv_uv(spark.createDataFrame(clicks, "user string, ts_ms long"), "ts_ms", "user", 10_000, 2_000)
    expected = []
    for start in range(-8000, 32_000, 2000):
        inside = [u for u, t in clicks if start <= t < start + 10_000]
        if inside:
            expected.append((start, start + 10_000, len(inside), len(set(inside)), len(inside) / len(set(inside))))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_sessions_merge_at_exactly_the_gap_and_across_buckets(spark):
    data = [(i, "u", None, t) for i, t in enumerate([0, 2000, 4001, 4001, 9000, 10500, 12000, 14000])]
    data += [(100, "v", None, 5)]
    c = spark.createDataFrame(data, CLICK_SCHEMA)
    for width in (1, 1000, 3000, 100_000):
        got = rows(windows.sessions(c, "user", "ts_ms", 2000, width), "user", "session_start", "session_end", "cnt")
        assert got == [("u", 0, 4000, 2), ("u", 4001, 6001, 2), ("u", 9000, 16000, 4), ("v", 5, 2005, 1)], width


def test_running_extremes(spark):
    p = spark.createDataFrame([(0, "F", "Noor", 41), (1, "F", "Ida", 17), (2, "F", "Eve", 63), (3, "F", "Zoe", 17)],
                              "seq BIGINT, gender STRING, name STRING, age INT")
    got = rows(running.running_extreme_row(p, "gender", "age", ["name"], largest=False, width=1), "seq", "best_name")
    assert [n for _, n in got] == ["Noor", "Ida", "Ida", "Ida"]
    c = spark.createDataFrame([(0, "kai", "./a", 900), (1, "omar", "./b", 2100), (4, "omar", "./c", 1700), (7, "omar", "./d", 5200)],
                              CLICK_SCHEMA)
    mx = rows(running.running_extreme(c, "user", "ts_ms", "url", True, "mx", width=1), "seq", "url", "mx")
    assert mx == [(0, "./a", 900), (1, "./b", 2100), (4, "./b", 2100), (7, "./b", 5200)]


TAG_SCHEMA = "seq BIGINT, key STRING, tag STRING, ts_ms BIGINT"


def test_join_two_streams(spark):
    l = spark.createDataFrame([(0, "p7", "ad", 100), (1, "p9", "ad", 200), (2, "p7", "ad", 300), (3, None, "ad", 1)], TAG_SCHEMA)
    r = spark.createDataFrame([(10, "p7", "view", 250), (11, "p7", "click", 90), (12, "q", "view", 1), (13, None, "x", 1)], TAG_SCHEMA)
    got = rows(joins.join_two_streams(l, r), "left_ts_ms", "right_ts_ms")
    assert got == [(100, 90), (100, 250), (300, 90), (300, 250)]


def test_rules_replace_each_other_within_a_millisecond(spark):
    at = "TIMESTAMP '2026-01-01 10:00:00.0001'"
    ev = spark.sql(f"SELECT id AS seq, 5L AS user_id, if(id % 2 = 0, 'look', 'keep') AS behavior, "
                   f"{at} + make_dt_interval(0, 0, 0, 0.0001 * id) AS ts FROM range(4)")
    rules = spark.sql(f"SELECT * FROM VALUES (1, 'look', 'keep', {at}), (2, 'keep', 'look', {at} + INTERVAL '0.0002' SECOND) "
                      "AS t(rule_id, action1, action2, valid_from)")
    assert rows(patterns.match_any(ev, rules, width=1), "second_seq") == [(1,), (2,), (3,)]
    assert rows(patterns.match_latest_rule(ev, rules, width=1), "second_seq", "rule_id") == [(1, 1), (2, 2)]


def test_lateness_classes_from_fixture(spark):
    data = [(i, "u", "./a", t) for i, t in enumerate([1000, 11999, 9999, 12000, 2000, 71999, 3000, 72000, 4000])]
    c = spark.createDataFrame(data, CLICK_SCHEMA)
    cl = lateness.classify(c, 10_000, 2_000, 60_000, width=2)
    got = rows(cl, "seq", "watermark", "lateness")
    assert [g[2] for g in got] == ["on_time", "on_time", "on_time", "on_time", "correction", "on_time",
                                   "correction", "on_time", "late"]
    assert [g[1] for g in got][:5] == [None, -1001, 9998, 9998, 9999]
    counts = rows(lateness.counts_with_corrections(cl, "url", width=1).where("window_start = 0"), "cnt", "kind")
    assert counts == [(2, "on_time"), (3, "correction"), (4, "correction")]


def test_routing_and_fan_out(spark):
    c = spark.createDataFrame([(0, "ines", "./a", 1), (1, "omar", "./bb", 2), (2, "kai", "./ccc", 3), (3, None, "./n", 4)], CLICK_SCHEMA)
    assert len(transforms.explode_fields(c).collect()) == 12
    cond = rows(transforms.explode_conditional(c, "ines", "omar"), "seq", "pos", "value")
    assert cond == [(0, 0, "./a"), (1, 0, "omar"), (1, 1, "./bb"), (1, 2, "2")]
    assert rows(transforms.url_length(c), "seq", "url_length") == [(0, 3), (1, 4), (2, 5), (3, 3)]
    assert dict(rows(transforms.route(c, "ines", "omar"), "seq", "route")) == {0: "a", 1: "b", 2: "main", 3: "main"}
    seg = spark.createDataFrame([(0, "u", "./shop/7/x", 0)], CLICK_SCHEMA)
    assert [r.segment for r in transforms.url_segments(seg).orderBy("pos").collect()] == [".", "shop", "7", "x"]


def test_sliding_count_window_small(spark):
    c = spark.createDataFrame([(i, "u", f"./{i % 3}", i) for i in range(13)] + [(99, "solo", "./x", 1)], CLICK_SCHEMA)
    got = rows(running.last_n_summary(c, "user", 10, 2, width=2), "end_seq", "first_seq", "cnt", "distinct_values")
    assert got == [(1, 0, 2, 2), (3, 0, 4, 3), (5, 0, 6, 3), (7, 0, 8, 3), (9, 0, 10, 3), (11, 2, 10, 3)]


def test_join_splits_a_hot_key_without_losing_pairs(spark):
    left = [(i, "hot", "impression", i) for i in range(60)] + [(100, "a", "impression", 1), (101, None, "impression", 2)]
    right = [(200 + i, "hot", "view", i) for i in range(40)] + [(300, "a", "click", 5), (301, "b", "click", 6)]
    schema = "seq BIGINT, key STRING, tag STRING, ts_ms BIGINT"
    l, r = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    shares = joins.with_shares(l, r, "key", 300)[0].groupBy("key").agg(F.max("_shares")).collect()
    assert {k: n for k, n in shares} == {"hot": 8, "a": 1, None: 1}
    got = sorted(rows(joins.join_two_streams(l, r, pairs_per_task=300), "left_seq", "right_seq"))
    expected = sorted((a[0], b[0]) for a in left for b in right if a[1] is not None and a[1] == b[1])
    assert got == expected and len(got) == 60 * 40 + 1


def test_word_count_running_by_file_ranges_and_by_global_offsets(spark):
    lines = spark.createDataFrame(
        [("b.txt", 1, "x y x"), ("a.txt", 2, "y  x"), ("a.txt", 1, "x"), ("c.txt", 5, ""), ("b.txt", 3, "x")],
        "file STRING, line_no BIGINT, value STRING")
    expected = [("a.txt", 1, 0, "x", 1), ("a.txt", 2, 0, "y", 1), ("a.txt", 2, 1, "", 1), ("a.txt", 2, 2, "x", 2),
                ("b.txt", 1, 0, "x", 3), ("b.txt", 1, 1, "y", 2), ("b.txt", 1, 2, "x", 4), ("b.txt", 3, 0, "x", 5),
                ("c.txt", 5, 0, "", 2)]
    for max_files in (100, 0):
        got = rows(words.word_count_running(lines, width=1, max_direct_files=max_files),
                   "file", "line_no", "pos", "word", "cnt")
        assert got == expected, max_files
