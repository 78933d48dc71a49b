"""The divergence of sources against a plain count of every term."""

import os
import re
from collections import Counter, defaultdict

from clickweave.llm import source_audit
from clickweave.llm.source_audit import SCALE


def plain_report(docs, min_documents=3, top=200):
    """``docs`` has (lang, source, text) rows."""
    count, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        sources[lang].add(source)
        count[lang, source].update(terms)
        held[lang].update(set(terms))
    rows = []
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        of = {s: [count[lang, s][t] for t in kept] for s in names}
        p = {s: [1 + SCALE * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in of.items()}
        usual = [sum(c) for c in zip(*of.values())]
        usual = [1 + SCALE * (n + 1) // (sum(usual) + len(kept)) for n in usual]
        for s in names:
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o.encode(), o) for o in names if o != s]
            terms = [(-((a - b) ** 2 // b), t.encode(), t) for t, n, a, b in zip(kept, of[s], p[s], usual) if n and a > b]
            rows += [(lang, s, "pair", item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(pairs))]
            rows += [(lang, s, "term", item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(terms)[:top])]
    return sorted(rows)


def report(docs, **how):
    return sorted((r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"])
                  for r in source_audit.divergence(docs, **how).collect())


ODD = [("en", "a", "The cat. THE Cat; the-cat the"), ("en", "a", None), ("en", "b", ""), ("en", "b", "cat cat42dog the ünder"),
       ("en", "c", "the " + "averyverylongwordindeed " * 5 + "sixteenbyteslong seventeenbyteslon eightlet"), (None, None, "the cat"),
       ("en", None, "Averyverylongwordindeed 東京タワー東京タワー eightlet sixteenbyteslong"), ("de", "a", "123 _ 456"), ("de", "b", "😀😀 x"),
       ("en", "a", "the cat eightlet 東京タワー東京タワー averyverylongwordindeed sixteenbyteslong"), ("en", "c", "the cat 東京タワー東京タワー"),
       ("", "z", "the"), ("en", "b", "cat cat42dog the ünder"), ("en", "b", "Ünder under ünder cats ca t")]


def test_odd_rows_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ODD], "lang string, source string, text string, n int, term string")
    assert report(docs) == plain_report(ODD)
    assert report(docs, top=2, min_documents=1) == plain_report(ODD, 1, 2)
    assert report(docs.limit(0)) == []


def test_texts_longer_than_a_slice_are_counted_whole(spark, monkeypatch):
    rows = [("en", s, f"{'alpha beta ' * 40} gamma{s} " * n) for n, s in enumerate("abc", 1)] + ODD
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    expected = {(lang, source, term): (n, held) for lang, source, term, n, held in source_audit.term_counts(docs).collect()}
    assert expected["en", "c", "alpha"] == (120, 1)
    import pyarrow as pa
    batch = pa.record_batch([pa.array([r[2] or "" for r in rows])], ["text"])
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 100)
    import numpy as np
    for text in batch.column(0).to_pylist():
        data = np.frombuffer(text.encode(), np.uint8)
        got = {t: (n, d) for b in source_audit._long_text(data) for _, t, n, d in zip(*[c.to_pylist() for c in b.columns])}
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        assert got == {t: (n, 1) for t, n in Counter(terms).items()}


def test_shares_are_exact_for_large_counts():
    import numpy as np
    counts = np.array([0, 1, 7_000_000_000_000, 8_999_999_999_998], np.int64)
    assert source_audit.shares(counts, 9_000_000_000_001).tolist() == [1 + SCALE * (n + 1) // 9_000_000_000_001 for n in counts.tolist()]


def test_documents_match_a_plain_count(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in jobs.source_divergence(spark, folder).collect()) == plain_report(docs)
