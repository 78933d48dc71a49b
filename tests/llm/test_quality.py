"""The rule ensemble: rules from trees, scores as expressions, accuracy on held-out documents."""

import os
import zlib

from pyspark.sql import functions as F

from clickweave.llm import quality


def test_rules_are_the_paths_of_the_trees():
    tree = """RandomForestClassificationModel: uid=x, numTrees=1, numClasses=2, numFeatures=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    low, high = ("a", "<=", 0.5), ("a", ">", 0.5)
    assert [set(r.conditions) for r in quality.rules_of(tree, ["a", "b"])] == [
        {low}, {low, ("b", "<=", 2.0)}, {low, ("b", ">", 2.0)}, {high}]


def test_held_out_ids(spark):
    got = spark.range(200).select("id", quality.is_held_out(F.col("id"))).collect()
    assert all(held == (zlib.crc32(str(i).encode()) % 4 == 2) for i, held in got)


def test_held_out_documents_are_scored_right(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = jobs.document_quality(spark, folder).cache()
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = rows.where("held_out").join(labels, "doc_id").select("quality", "predicted", "score").collect()
    good, bad = [r for r in held if r.quality == 1], [r for r in held if r.quality == 0]
    assert sum(r.predicted for r in good) / len(good) > 0.99
    assert sum(1 - r.predicted for r in bad) / len(bad) > 0.95


def test_odd_texts_and_few_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b c", "x"), (3, "word " * 50_000, "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        rows = quality.fit(docs, some).score(docs).collect()
        assert len(rows) == 4 and all(0.9 < r.score <= 1 for r in rows)
    model = quality.RuleModel(0.5, ((quality.Rule(frozenset({("repeated_words", ">", 0.5)})), -5.0),))
    assert {r.doc_id: r.score < 0.5 for r in model.score(docs).collect()} == {1: False, 2: False, None: False, 3: True}
    assert model.score(docs.limit(0)).count() == 0
