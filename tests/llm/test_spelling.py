"""Spelling variants against comparing every two words."""

import os
import random
import re
import zlib
from collections import Counter

from clickweave.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(count, near):
    """``count`` has each word's occurrences, ``near`` its near words."""
    form = {}
    for word, n in count.items():
        best = min(near[word], key=lambda w: (-count[w], w), default=None)
        form[word] = best if best is not None and count[best] >= 10 * n else None
    rows = []
    for word, n in count.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), count[form[word]] if form[word] else None))
    return sorted(rows)


def found(df):
    return sorted((r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect())


def test_near_strings_equal_comparing_all():
    rng = random.Random(2)
    for size in (1, 2, 3, 4, 5):
        for _ in range(30):
            short = sorted({"".join(rng.choice("abé") for _ in range(size)) for _ in range(12)})
            long = sorted({"".join(rng.choice("abé") for _ in range(size + 1)) for _ in range(rng.randint(0, 20))})
            got = sorted(tuple(sorted(p)) for p in spelling.near_strings(short, long))
            pairs = [(a, b) for i, a in enumerate(short) for b in [*short[i + 1:], *long] if one_edit(a, b)]
            assert got == sorted(tuple(sorted(p)) for p in pairs)


def test_variants_of_odd_texts(spark):
    rng = random.Random(4)
    base = ["abababa", "ababababa", "überfluß", "Running", "mississippi", "naïveté"]
    texts = [None, "", "short words only", "Ünlike ünlikely UNLIKELY"]
    for _ in range(60):
        words = []
        for _ in range(200):
            w = rng.choice(base[:rng.randint(1, 6)])
            if rng.random() < 0.3:
                i = rng.randrange(len(w))
                w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abé") + w[i:], w[:i] + rng.choice("abé") + w[i + 1:]])
            words.append(w)
        texts.append(rng.choice([" ", ", ", "1"]).join(words))
    texts += [texts[-1], "zzzzxxx " * 2 + "zzzzxxy " * 20 + "zzzzxwy " * 200]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    count = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    count = {w: n for w, n in count.items() if n >= 2}
    expected = plain_variants(count, {a: [b for b in count if one_edit(a, b)] for a in count})
    assert found(spelling.variants(docs)) == expected
    assert any(r[2] not in (r[0], r[1]) for r in expected)  # a chain of two forms
    assert found(spelling.variants(docs.limit(0))) == []


def test_documents_match_a_plain_search(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    count = Counter()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            h = zlib.crc32(f"{r.doc_id}:{w}".encode())
            count[w[:h % len(w)] + w[h % len(w) + 1:] if h % 31 == 0 else w] += 1
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    holes = {}
    for w in count:
        for i in range(len(w)):
            holes.setdefault((w[:i], w[i + 1:]), []).append(w)
    near = {w: set() for w in count}
    for w in count:
        for i in range(len(w)):
            near[w].update(x for x in holes[w[:i], w[i + 1:]] if x != w)
            shorter = w[:i] + w[i + 1:]
            if shorter in count:
                near[w].add(shorter)
                near[shorter].add(w)
    assert found(jobs.spelling_variants(spark, folder)) == plain_variants(count, near)
