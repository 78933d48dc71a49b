"""Packing: every token once, no gaps, little padding, and the tree against a plain search."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from clickweave.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_first_fit(lengths, capacity):
    free, placed = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [k for k, room in enumerate(free) if room >= lengths[i]]
        if not fits:
            free.append(capacity)
            fits = [len(free) - 1]
        placed[i] = fits[0]
        free[fits[0]] -= lengths[i]
    return placed


def test_the_tree_places_like_a_plain_first_fit():
    rng = random.Random(5)
    for n in (1, 2, 3, 50, 257):
        lengths = [rng.randint(1, 100) for _ in range(n)]
        assert packing.first_fit_decreasing(lengths, 100) == plain_first_fit(lengths, 100)


def check(rows, texts, capacity):
    """Each document's pieces rebuild its tokens; each sequence is gapless and within capacity."""
    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(docs) == set(texts)
    for doc, pieces in docs.items():
        ids = np.frombuffer(b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start)), "<u4").tolist()
        assert ids == [*tok.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return sequences


def test_odd_texts_are_packed_whole(spark):
    texts = {1: None, 2: "", 3: " two  spaces \n\n and <|endoftext|> inside", 4: "wörd 😀 " * 4000, 5: "x" * 20_000, 6: "a",
             None: "no id", 7: "a" + " " * 1_000_000 + "b", 8: "\n" * 1_000_000, 9: " \t\n" * 300 + "<|endoftext|>c"}
    docs = spark.createDataFrame([(k, v, 9) for k, v in texts.items()], "doc_id long, text string, length int")
    check(packing.pack(docs, TOKENIZER, capacity=64, group_tokens=500).collect(), texts, 64)
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_documents_are_packed_with_little_padding(spark):
    from clickweave.llm import jobs
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), TOKENIZER).collect()
    sequences = check(rows, texts, 1024)
    assert sum(r.length for r in rows) / (1024 * len(sequences)) > 0.97
    crc = {(r.doc_id, r.start): r.ids_crc32 for r in jobs.packed_sequences(spark, folder).collect()}
    assert crc == {(r.doc_id, r.start): zlib.crc32(r.ids) for r in rows}
