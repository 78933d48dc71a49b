"""Groups of similar shingle sets against comparing every two documents."""

import os
import random
import re
from collections import defaultdict

import numpy as np

from clickweave.llm import jaccard


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    """For each position, its set's size and the first position that links lead to."""
    sets, holders = [plain_set(t) for t in texts], defaultdict(list)
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, tokens in enumerate(sets):
        shared = defaultdict(int)
        for t in tokens:
            for j in holders[t]:
                shared[j] += 1
            holders[t].append(i)
        for j, both in shared.items():
            if 100 * both >= 80 * (len(tokens) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited(rng, words, times):
    copy = list(words)
    for _ in range(times):
        copy[rng.randrange(len(copy))] = f"new{rng.randrange(10 ** 6)}"
    return copy


def made_up_texts():
    rng = random.Random(8)
    notice = [f"notice{i}" for i in range(40)]
    bases = [[f"w{rng.randrange(3000)}" for _ in range(n)] for n in (12, 60, 150, 150, 400)]
    texts = [None, "", " \t\n", "one", "One ", "a b c d", "a  b c D", "a b c d e", "x " * 90, "x " * 95 + "y"]
    for base in bases:
        for _ in range(40):
            texts.append(" ".join(edited(rng, base, rng.randint(0, len(base) // 30))))
    for _ in range(60):
        texts.append(" ".join([f"w{rng.randrange(3000)}" for _ in range(rng.randint(3, 60))] + notice))
    drift = bases[2]
    for _ in range(25):  # neighbours are similar, the ends are not
        drift = edited(rng, drift, 2)
        texts.append(" ".join(drift).upper())
    return texts


def test_groups_equal_comparing_all(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, b"x") for i, t in enumerate(texts)] + [(None, texts[20], 1, b"x"), (20, texts[20], 1, b"x"), (None, "", 1, b"x")],
                                 "doc_id long, text string, n int, digest binary")
    expected = plain_groups(texts)
    assert len({c for _, c in expected}) < len(expected) - 100
    for pairs_per_row in (200, 0.5):  # at once, and in rounds
        monkeypatch.setattr(jaccard, "_PAIRS_PER_ROW", pairs_per_row)
        monkeypatch.setattr(jaccard, "_THINNED_PAIRS_PER_ROW", pairs_per_row)
        got = jaccard.near_copies(docs).collect()
        assert len(got) == len(texts) + 3
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == (
            {(i, *e) for i, e in enumerate(expected)} | {(None, *expected[20]), (None, 0, None)})
    assert jaccard.near_copies(docs.limit(0)).count() == 0


def test_texts_without_similar_ones_are_not_moved(spark):
    rows = spark.range(4000).selectExpr("id", "md5(string(id)) AS text_key")
    for n in (0, 1, 500):
        likely = jaccard._likely_among(rows, rows.where(f"id < {n}").select("text_key"), "text_key")
        ids = {r.id for r in likely.collect()}
        assert ids >= set(range(n)) and len(ids) < n + 400
        assert "SortMergeJoin" not in likely._jdf.queryExecution().executedPlan().toString()


def test_tokens_are_moved_once_to_be_counted_and_ranked(spark, tmp_path):
    spark.createDataFrame([(1, 3, [1, 2, 3]), (2, 3, [2, 3, 4])], "id long, n long, tokens array<long>").write.parquet(f"{tmp_path}/sets")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows shared exchanges before they run
    try:
        found = jaccard._candidates(spark.read.parquet(f"{tmp_path}/sets"), 50)
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
        assert {(r.token, r.id, r.left) for r in found.collect()} == {(2, 1, 2), (2, 2, 2)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_similar_sets_pass_every_filter():
    rng = np.random.default_rng(5)
    for n in (1, 4, 5, 9, 10, 99, 500):
        for _ in range(200):
            one = np.unique(rng.integers(0, 1 << 63, n, np.uint64))
            other = np.unique(np.concatenate([rng.permutation(one)[int(rng.integers(0, n // 4 + 1)):],
                                              rng.integers(0, 1 << 63, int(rng.integers(0, n // 4 + 1)), np.uint64)]))
            both = len(np.intersect1d(one, other))
            assert jaccard.similar(one, other) == (100 * both >= 80 * (len(one) + len(other) - both) and both > 0)


def test_documents_match_comparing_all(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    expected = {(docs[i][0], n, docs[c][0]) for i, (n, c) in enumerate(plain_groups([t for _, t in docs]))}
    assert {tuple(r) for r in jobs.similar_documents(spark, folder).collect()} == expected
