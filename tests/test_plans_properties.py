"""The bucketed plans equal a plain sequential computation, whatever the
bucket width, key skew or partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickweave.plans.ordered import Agg, asof_next, floor_bucket, running

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-50, 50)),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS, width=st.integers(1, 12), exclusive=st.booleans(), parts=st.integers(1, 5))
def test_running_equals_sequential(spark, rows, width, exclusive, parts):
    data = [(i * 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq BIGINT, k STRING, v BIGINT").repartition(parts)
    aggs = {"n": Agg("count", F.lit(1)), "s": Agg("sum", F.col("v")), "mx": Agg("max", F.col("v")),
            "mn": Agg("min", F.struct(F.col("v"), F.col("seq")))}
    got = {r.seq: (r.n, r.s, r.mx, None if r.mn is None else tuple(r.mn))
           for r in running(df, ["seq"], aggs, [floor_bucket("seq", width)], ["k"], exclusive).collect()}
    seen: dict[str, list] = {}
    for seq, k, v in data:
        before = list(seen.get(k, []))
        frame = before if exclusive else before + [(seq, v)]
        vals = [x for _, x in frame]
        expected = (len(frame), sum(vals) if vals else None, max(vals) if vals else None,
                    min(((x, s) for s, x in frame), default=None))
        assert got[seq] == expected
        seen.setdefault(k, []).append((seq, v))


@SETTINGS
@given(records=st.sets(st.integers(0, 200), min_size=0, max_size=25),
       queries=st.lists(st.integers(-10, 210), min_size=1, max_size=25),
       width=st.integers(1, 50), strict=st.booleans())
def test_asof_next_equals_scan(spark, records, queries, width, strict):
    rec = spark.createDataFrame([(v, v * 10) for v in sorted(records)] or [(None, None)], "v BIGINT, p BIGINT")
    rec = rec.where("v IS NOT NULL")
    qs = spark.createDataFrame(list(enumerate(queries)), "id BIGINT, q BIGINT")
    got = {r.id: r.x_p for r in asof_next(qs, F.col("q"), rec, "v", ["p"], width, strict, prefix="x_").collect()}
    for i, q in enumerate(queries):
        later = [v for v in records if (v > q if strict else v >= q)]
        assert got[i] == (min(later) * 10 if later else None)


def test_rows_are_split_by_the_watermark_before_them_and_few_are_sorted(spark, monkeypatch):
    import random

    from pyspark.sql import functions as F

    from clickweave.plans import ordered

    monkeypatch.setattr(ordered, "FINE_BUCKET_ROWS", 25)
    rng = random.Random(7)
    rows = [(i, i * 10 - rng.choice([0, 0, 5, 30, 120, 400, 9_000])) for i in range(1_000)]  # made up
    df = spark.createDataFrame(rows, "seq BIGINT, ts BIGINT")
    in_time, late = ordered.split_overtaken(df, ["seq"], {"newest": F.col("ts")}, lambda newest: F.greatest(newest, F.lit(-50)) - 1, F.col("ts") + 100)
    expected, newest = {}, -50
    for seq, ts in rows:
        if newest - 1 >= ts + 100:
            expected[seq] = newest - 1
        newest = max(newest, ts)
    assert {r.seq: r.watermark for r in late.collect()} == expected
    assert sorted(r.seq for r in in_time.collect()) == [seq for seq, _ in rows if seq not in expected]


def test_running_counts_start_from_earlier_ones(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "seq BIGINT, k STRING")
    earlier = spark.createDataFrame([("a", 10), ("b", 5), ("z", 7)], "k STRING, n BIGINT")
    got = running(rows, ["seq"], {"n": Agg("count", F.lit(1))}, [floor_bucket("seq", 2)], ["k"], before=earlier)
    assert sorted(map(tuple, got.select("seq", "n").collect())) == [(1, 11), (2, 6), (3, 12), (4, 1)]
