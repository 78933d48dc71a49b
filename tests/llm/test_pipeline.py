"""The corpus pipeline: each stage's decisions take effect, and odd rows pass."""

import os

import numpy as np
import tiktoken

import corpus_pipeline
from clickweave.llm import packing
from clickweave.llm.jobs import tokenizer_file

# Made-up documents; the address is no real one.
WORDS = ("the river runs past an old mill where people once brought their grain to be ground into flour and "
         "children played on the warm stones until the evening bell called them home for supper").split()


def text(seed):
    return " ".join(np.random.default_rng(seed).permutation(WORDS * 4).tolist()) + "."


def test_stages_keep_columns_and_handle_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    question = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    rows = [(1, text(1)), (2, text(1)), (2, text(1)), (None, text(1) + " a"), (3, text(3) + " jo@example.com"), (4, text(4) + question),
            (None, text(5)), (None, text(6)), (5, None), (6, ""), (7, text(7)), (7, text(8)), (8, "buy!!! now!!! " * 300)]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), "extra") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string")
    labels = spark.read.parquet(f"{folder}/documents.parquet")
    learned = docs.unionByName(labels, allowMissingColumns=True)
    out = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = learned if name == "quality classifier" else docs
        docs = stage(spark, before, folder)
        assert docs.columns == before.columns
        docs = docs.where("score = 'extra'").cache()
        out[name] = [(r.doc_id, r.text) for r in docs.collect()]
    assert (8, "buy!!! now!!! " * 300) not in out["quality classifier"]
    assert sum(t in (text(1), text(1) + " a") for _, t in out["near-duplicate removal"]) == 1
    assert {t for i, t in out["near-duplicate removal"] if i == 7} == {text(7), text(8)}
    assert 4 not in {i for i, _ in out["benchmark decontamination"]}
    assert {t for i, t in out["personal data"] if i == 3} == {text(3) + " [EMAIL]"}
    assert {text(5), text(6)} <= {t for i, t in out["personal data"] if i is None}


def test_the_whole_pipeline_packs_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    encoding: tiktoken.Encoding = packing.load_tokenizer(tokenizer_file()).fast
    texts = {}
    for r in sorted(rows, key=lambda r: r.start):
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    originals = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert 0.5 * len(originals) < len(texts) < len(originals)
    unchanged = sum(encoding.decode(ids[:-1]) == originals[d] for d, ids in texts.items())
    assert unchanged > 0.5 * len(texts)
