"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints are sorted by Gray rank, which puts similar ones next to each other,
and cut into ranges whose members share their leading bits. A range is indexed as a
tree: a node keeps the bits that all its members share and its parent doesn't. A
search adds up differences on the way down and drops a node, with all its members,
once they exceed the limit. Fingerprints a few bits apart may differ in the leading
bits, so the sort is repeated with other bits turned to the front: of three parts of
a fingerprint, two differing bits leave one untouched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import connected_components
from clickweave.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_FANOUT = 16
#: Fingerprints that a range of the index is meant to hold.
RANGE_CODES = 1024
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_SPACES = {c: " " for c in range(9, 14)}
_CHUNK = 200_000


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit is the majority among its shingles'
    hashes. Words are split at ASCII white space; A-Z count as lower case. A text
    without words has fingerprint 0."""
    words = [w for w in text.translate(_UPPER_TO_LOWER | _SPACES).split(" ") if w]
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, _CHUNK):
        part = words[first:min(n, first + _CHUNK) + words_per_shingle - 1]
        shingles = map(" ".join, zip(*(part[i:] for i in range(min(words_per_shingle, len(words)))), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, doc_id: str, text: str, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(
        run, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """A tree over fingerprints sorted by Gray rank; ``levels[0]`` has the leaves.

    Each level holds, per node, the mask of bits shared by all members but not
    by all of the parent's, and the value of those bits.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        every, some = [codes], [codes]
        while len(every[-1]) > _FANOUT:
            starts = np.arange(0, len(every[-1]), _FANOUT)
            every.append(np.bitwise_and.reduceat(every[-1], starts))
            some.append(np.bitwise_or.reduceat(some[-1], starts))
        shared = [~(a ^ o) for a, o in zip(every, some, strict=True)]
        self.levels = []
        for k, mask in enumerate(shared):
            above = shared[k + 1][np.arange(len(mask)) // _FANOUT] if k + 1 < len(shared) else np.uint64(0)
            self.levels.append((mask & ~above, every[k]))

    def near(self, first: int, last: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) of positions at ``max_bits`` or fewer, for the queries ``first`` to ``last``."""
        top = len(self.levels[-1][0])
        query = np.repeat(np.arange(first, last), top)
        node = np.tile(np.arange(top), last - first)
        bits = np.zeros(len(query), np.uint8)
        for k in range(len(self.levels) - 1, -1, -1):
            mask, value = self.levels[k]
            bits = bits + np.bitwise_count((self.codes[query] ^ value[node]) & mask[node])
            # A pair is found from its larger member alone.
            keep = (bits <= max_bits) & (node * _FANOUT ** k < query)
            query, node, bits = query[keep], node[keep], bits[keep]
            if k:
                query, bits = np.repeat(query, _FANOUT), np.repeat(bits, _FANOUT)
                node = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                inside = node < len(self.levels[k - 1][0])
                query, node, bits = query[inside], node[inside], bits[inside]
        return query, node


def _spanning_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what close pairs connect: fewer than there are ``codes``, which come in Gray order."""
    values, links = codes.tolist(), []
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def link(pairs: Iterable[tuple[int, int]]) -> None:
        for i, j in pairs:
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((values[i], values[j]))

    tree = GrayTree(codes)
    for first in range(0, len(values), 256):
        query, member = tree.near(first, min(len(values), first + 256), max_bits)
        link(zip(query.tolist(), member.tolist(), strict=True))
    return links


def _turned_rank(code: Column, bits: int) -> Column:
    """The Gray rank of a fingerprint whose first ``bits`` bits were moved to its end."""
    rank = F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, 64 - bits)) if bits else code
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each run of rows that share ``turn`` and ``range``; rows come sorted by both."""
    rest = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        *full, rest = np.split(rows, cuts, axis=1)
        yield from (g[2].view(np.uint64) for g in full)
    if rest.size:
        yield rest[2].view(np.uint64)


def close_links(codes: DataFrame, max_bits: int = MAX_BITS, range_codes: int = RANGE_CODES) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``max_bits`` or fewer bits apart.

    ``codes`` has distinct values in ``fingerprint``. A dense range is linked as a
    tree, never pair by pair. Ranges hold about ``range_codes`` fingerprints, until
    the leading bits that close ones must share are used up.
    """
    part = 64 // (max_bits + 1)
    leading = min(part, (codes.count() // range_codes).bit_length())
    ranks = F.array(*[_turned_rank(F.col("fingerprint"), k * part) for k in range(max_bits + 1)])
    dealt = (codes.select("fingerprint", F.posexplode(ranks).alias("turn", "rank"))
             .select(F.col("turn").cast("long").alias("turn"),
                     # In two steps, as a shift by all 64 bits would be none.
                     F.shiftrightunsigned(F.shiftrightunsigned("rank", 1), 63 - leading).alias("range"),
                     "rank", "fingerprint"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if len(group) > 1 and (links := _spanning_links(np.ascontiguousarray(group), max_bits)):
                ends = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return (dealt.repartitionByRange("turn", "range").sortWithinPartitions("turn", "range", "rank")
            .select("turn", "range", "fingerprint").mapInArrow(run, "a long, b long"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    Rows whose fingerprints differ in ``max_bits`` or fewer bits are linked;
    ``component_id`` is the smallest id reachable over links. Null and empty
    texts have fingerprint 0 and are linked like others. ``component_id`` is null
    where no row of the component has an id. Repeated rows stay; other columns
    are ignored.
    """
    rows = materialize(fingerprints(documents, doc_id, text, words_per_shingle), "fingerprints")
    codes = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    linked = connected_components(close_links(codes, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = codes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_code = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(of_code, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates; columns stay.

    Rows are told apart by id and text, so missing and shared ids do no harm, and
    repeated rows are reduced to one before anything moves. Different rows that share
    a key by chance both stay, as a second hash tells them apart.
    """
    keyed = documents.withColumn("_row", F.xxhash64(doc_id, text)).withColumn("_twin", F.hash(doc_id, text))
    kept = near_duplicates(keyed, "_row", text).where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return keyed.dropDuplicates(["_row", "_twin"]).join(kept, "_row", "left_semi").select(*documents.columns)


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
