"""Packing tokenised documents into sequences of a fixed capacity.

Documents are dealt into random groups. In each group, texts become token ids,
long documents are cut at the capacity, and the remaining pieces are placed
longest first, each into the first sequence with room. A tournament tree over
the sequences' free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 1024
#: Token ids of one group: what a task holds at a time, besides one document.
GROUP_TOKENS = 4_000_000
END_OF_DOCUMENT = 0
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


#: White space in a row that makes the fast encoder's pattern give up.
_LONG_GAP = re.compile(r"\s{1000}")


def _byte_of() -> dict[str, int]:
    """The bytes that a vocabulary's characters stand for: visible ones for themselves, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of a byte-level BPE tokenizer, read from its JSON file.

    Most texts go through a second implementation of the same vocabulary, which is five times as
    fast. It fails on very long runs of white space, so texts with those take the file's own library.
    """

    def __init__(self, path: str):
        self.plain = Tokenizer.from_file(path)
        byte_of, special = _byte_of(), {t.content: i for i, t in self.plain.get_added_tokens_decoder().items()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.plain.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        if _LONG_GAP.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


@cache
def load_tokenizer(path: str) -> Encoder:
    return Encoder(path)


class FreeRoom:
    """A tournament tree: each node holds the most free room among its sequences."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first sequence that has it free; returns its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        sequence = node - self.leaves
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return sequence


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """The number of the sequence that each piece goes to; needs ``0 < length <= capacity``."""
    room, placed = FreeRoom(len(lengths), capacity), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        placed[i] = room.place(lengths[i])
    return placed


def _pack_group(docs: list[tuple[int | None, np.ndarray]], first_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    pieces = [(doc, ids, start, min(capacity, len(ids) - start))
              for doc, ids in docs for start in range(0, len(ids), capacity)]
    sequences = first_fit_decreasing([p[3] for p in pieces], capacity)
    filled: dict[int, int] = {}
    rows = []
    for (doc, ids, start, length), sequence in zip(pieces, sequences, strict=True):
        offset = filled.get(sequence, 0)
        filled[sequence] = offset + length
        rows.append((doc, start, length, len(ids), first_id + sequence, offset, ids[start:start + length].tobytes()))
    for i in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                          zip(zip(*rows[i:i + 10_000], strict=True), PIECES, strict=True)], schema=PIECES)


def pack(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, group_tokens: int = GROUP_TOKENS, seed: int = 17) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    A document is its text's token ids, then the end mark 0; a null or empty text
    is the end mark alone. Every id lies in exactly one piece. Returns ``doc_id``,
    ``start`` and ``length`` (in the document), ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence, from 0 without gaps) and ``ids`` (little-endian
    unsigned 32-bit integers). Repeated rows, and rows that share an id or have
    none, are documents of their own; other columns are ignored.

    The order within a task is fixed by a hash, so a task that runs again after a
    lost executor gives the same sequences. ``tokenizer_path`` has to exist on
    every executor.
    """
    dealt = (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text"))
             .repartition("order").sortWithinPartitions("order", "doc_id"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_path)
        next_id, group, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(value.as_py()), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                group.append((doc, ids))
                held += len(ids)
                if held >= group_tokens:
                    yield from _pack_group(group, next_id, capacity)
                    next_id, group, held = next_id + held, [], 0
        if group:
            yield from _pack_group(group, next_id, capacity)

    return dealt.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, "
                                                          "sequence_id long, offset long, ids binary")
