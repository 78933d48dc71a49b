"""SimHash: fingerprints, close pairs and groups against brute force."""

import os
import random
import re

import numpy as np
import xxhash

from clickweave.llm import simhash
from clickweave.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes):
    """The smallest position reachable over pairs two bits apart or less."""
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j in range(i):
                if (a ^ codes[j]).bit_count() <= 2 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_fingerprints_follow_the_definition():
    for text in (None, "", " \t\n", "One", "one TWO", "É é È a b c", "a b c a b c a b c", "x\x0by z\r\nq w e r t y" * 9):
        assert simhash.fingerprint(text or "") == plain_fingerprint(text)


def test_tree_search_finds_every_close_pair():
    rng = np.random.default_rng(3)
    near = rng.integers(0, 1 << 63, 6, np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 9, (6, 400), np.uint64))
    codes = np.unique(np.concatenate([near.ravel() ^ (np.uint64(1) << rng.integers(0, 64, near.size, np.uint64)),
                                      rng.integers(0, 1 << 63, 900, np.uint64)]))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    query, member = simhash.GrayTree(codes).near(0, len(codes), 2)
    bits = np.bitwise_count(codes[:, None] ^ codes)
    assert set(zip(query.tolist(), member.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(np.tril(bits <= 2, -1)))))


def test_groups_equal_brute_force(spark):
    rng = random.Random(11)
    words = ["alpha", "beta", "gamma", "delta", "Éps", "zeta", "eta", "theta"]
    base = [[rng.choice(words) for _ in range(150)] for _ in range(6)]
    texts = [None, "", "one"]
    for _ in range(180):
        copy = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(150)] = rng.choice(words)
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)] + [(None, "one", 1, 2), (5, texts[5], 1, 2)],
                                 "doc_id long, text string, fingerprint int, component int")
    rows = simhash.near_duplicates(docs).collect()
    codes = [plain_fingerprint(t) for t in texts]
    expected = plain_components(codes)
    assert len(rows) == len(texts) + 2
    assert len(set(expected)) < len(expected) / 2
    for r in rows:
        i = 2 if r.doc_id is None else r.doc_id
        assert (r.fingerprint % (1 << 64), r.component_id) == (codes[i], expected[i])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_ranges_of_any_size_give_the_same_groups(spark):
    rng = random.Random(5)
    codes = [0, (1 << 64) - 1]
    for _ in range(400):
        near = rng.choice(codes) if rng.random() < 0.6 else rng.getrandbits(64)
        codes.append(near ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    codes = list(dict.fromkeys(codes))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    expected = plain_components(codes)
    for size in (1, 16, 10_000):
        links = simhash.close_links(rows, range_codes=size).collect()
        assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 2 for r in links)
        label = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
        groups = {}
        for code, own in zip(signed, expected):
            groups.setdefault(label.get(code, code), set()).add(own)
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_every_document_is_labelled(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    label = plain_components([plain_fingerprint(t) for _, t in docs])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert got == {d: (f"{plain_fingerprint(t):016x}", docs[k][0]) for (d, t), k in zip(docs, label)}
