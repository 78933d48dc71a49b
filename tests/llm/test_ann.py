"""Vector search: recall against brute force, exact scores, ties and unusable vectors."""

import os

import numpy as np
from pyspark.sql import functions as F

from clickweave.llm import ann


def brute_force(ids, vectors, query, k):
    scores = vectors @ vectors[np.flatnonzero(ids == query)[0]]
    order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != query]
    return [(int(ids[i]), float(scores[i])) for i in order[:k]]


def test_recall_on_the_sample_table(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    found = {}
    for r in jobs.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {int(i) for i in ids if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        expected = brute_force(ids, vectors, query, 20)
        assert len(near) == 20
        assert all(abs(s - vectors[ids == v][0] @ vectors[ids == query][0]) < 1e-12 for v, s in near)
        hits += len({v for v, _ in near} & {v for v, _ in expected})
    assert hits / (20 * len(found)) >= 0.9


def test_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(1, 8)] + [(0, [2.0, 0.0]), (0, [2.0, 0.0]), (9, None), (10, []), (11, [0.0, 0.0]),
            (12, [float("nan"), 1.0]), (13, [float("inf"), 1.0]), (14, [None, 1.0]), (None, [9.0, 9.0]), (15, [5.0]), (16, [-3.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, vector string, rank int")
    got = ann.nearest(table, F.col("vec_id").isin(0, 3, 9, 15), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (3, 1, 0, 2.0), (3, 2, 1, 1.0), (3, 3, 2, 1.0)]
    assert ann.nearest(table.limit(0), F.lit(True)).count() == 0


def test_a_query_among_copies_still_gets_all_its_neighbours(spark):
    vectors = np.random.default_rng(1).standard_normal((100, 8))
    vectors[:6] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert ann.nearest(table, F.col("vec_id") == 0, k=20).count() == 20
