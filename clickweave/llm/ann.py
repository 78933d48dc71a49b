"""Nearest neighbours by inner product with a forest of hash prefixes.

Every vector gets one long hash string per tree: the sides of random planes it lies
on. A tree is its sorted array of strings. A search descends to the longest prefix
that a query shares with each tree, then shortens the prefix in all trees together
until enough candidates are met, and compares those exactly. Vectors are indexed
in blocks of bounded size, and every query visits every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, HASH_BITS = 32, 32
#: Candidates to meet per block, counted once per tree, as a multiple of the block's vectors.
#: Vectors without any grouping have far neighbours only, and need about this many.
CANDIDATES = 1.0
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 16_384


class PrefixForest:
    """Sorted hash strings of a block of vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 5):
        # With a last component that evens out the lengths, the largest inner
        # product is the smallest angle.
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self._planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, HASH_BITS))
        self._scale = np.sqrt(squares.max())
        codes = self._hash(vectors, np.sqrt(np.maximum(0, squares.max() - squares)))
        self.order = np.argsort(codes, axis=1)
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _hash(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(HASH_BITS, dtype=np.uint64)
        return np.stack([((np.column_stack([vectors, last]) @ p) > 0) @ weights for p in self._planes])

    def _met(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The positions of the vectors between ``first`` and ``last`` of each tree."""
        met = np.zeros(self.codes.shape[1], bool)
        for order, a, b in zip(self.order, first, last, strict=True):
            met[order[a:b]] = True
        return np.flatnonzero(met)

    def candidates(self, queries: np.ndarray, enough: float, least: int) -> list[np.ndarray]:
        """For each query, the positions of vectors that share its prefix in some tree: ``enough``
        counted once per tree, and ``least`` different ones, or all."""
        codes = self._hash(queries, np.zeros(len(queries)))
        first, last = np.zeros(codes.shape, np.int64), np.zeros(codes.shape, np.int64)
        open_ = np.arange(len(queries))
        for free in range(HASH_BITS + 1):  # bits below the shared prefix
            low = codes[:, open_] >> np.uint64(free) << np.uint64(free)
            high = low + np.uint64((1 << free) - 1)
            for t, tree in enumerate(self.codes):
                first[t, open_] = np.searchsorted(tree, low[t], "left")
                last[t, open_] = np.searchsorted(tree, high[t], "right")
            met = (last - first)[:, open_].sum(axis=0)
            more = met < enough
            # Fewer than this can be the same few vectors in every tree.
            for i in np.flatnonzero(~more & (met < least * len(self.codes))):
                more[i] = len(self._met(first[:, open_[i]], last[:, open_[i]])) < least
            open_ = open_[more]
            if not len(open_):
                break
        return [self._met(first[:, q], last[:, q]) for q in range(len(queries))]


def _search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    def matrix(t: pa.Table) -> np.ndarray:
        flat = t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return flat.reshape(t.num_rows, -1)

    out: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
    if rows.num_rows and queries.num_rows:
        vectors, ids, asked = matrix(rows), rows["vec_id"].to_numpy(), matrix(queries)
        forest = PrefixForest(vectors)
        least = k + int(np.unique(ids, return_counts=True)[1].max())  # a query's own id is no candidate
        for first in range(0, len(asked), 1024):
            part = asked[first:first + 1024]
            names = queries["vec_id"].to_numpy()[first:first + 1024]
            for q, name, near in zip(part, names, forest.candidates(part, CANDIDATES * len(vectors), least), strict=True):
                near = near[ids[near] != name]
                rough = vectors[near] @ q
                if len(near) > k:
                    # Equal vectors can differ in the last digit here, so ties are settled below.
                    limit = np.partition(rough, len(near) - k)[len(near) - k]
                    near = near[rough >= limit - 1e-9 * max(1.0, abs(limit))]
                score = (vectors[near] * q).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                for column, values in zip(out, (np.full(len(best), name), ids[near][best], score[best]), strict=True):
                    column.append(values)
    return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), out, strict=True)})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among them. A query's own id is no candidate. Rows without an id take no part,
    nor do vectors that are null, empty, all zero or hold a null or non-finite
    component. Repeated rows count once. Only vectors of one length are compared.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (vectors.where(F.col("vec_id").isNotNull() & e.isNotNull() & finite & F.exists(e, lambda x: x != 0))
              .select(F.col("vec_id").cast("long").alias("vec_id"), e.cast("array<double>").alias("vector"),
                      is_query.alias("asked")).dropDuplicates(["vec_id", "vector"]))
    n, n_asked = usable.agg(F.count("*"), F.count_if("asked")).first()
    blocks, parts = -(-max(1, n) // BLOCK_VECTORS), -(-max(1, n_asked) // BLOCK_QUERIES)

    def dealt(rows: DataFrame, own: str, of: int, every: str, others: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.size("vector").alias("length"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(every))

    key = ["length", "block", "part"]
    found = (dealt(usable, "block", blocks, "part", parts).groupBy(*key)
             .cogroup(dealt(usable.where("asked"), "part", parts, "block", blocks).groupBy(*key))
             .applyInArrow(lambda rows, queries: _search_block(rows, queries, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
