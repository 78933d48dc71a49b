"""Near copies by the Jaccard similarity of their word shingles, filtered by several orders.

If two sets are similar enough, the first few of their tokens under any order of all tokens
must meet. Three orders are used, and only pairs that pass all of them are compared in full:

1. Tokens by rising hash. Documents whose first tokens are hardly met elsewhere are done.
2. Tokens by frequency among the remaining sets, rare ones first. Sets that share one of
   their rarest tokens become candidates; passages that many texts quote bring none together.
3. Tokens by falling hash, checked for each candidate pair before it is compared.

Where many sets share a token, they are first compared with a few of their own. Pairs that
are then known to be connected need no look, so a large group of near copies costs little
more than one comparison for each member.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import connected_components
from clickweave.session import materialize

SHINGLE_WORDS = 5
#: Least similarity, in hundredths.
PERCENT = 80
_CACHED_WORDS = 400_000
#: Pairs that the candidates' join may look at per row. Groups that give more are thinned out first;
#: then few pairs get through the join, and it may look at more.
_PAIRS_PER_ROW = 4
_THINNED_PAIRS_PER_ROW = 200
#: Partners of one set that a task compares it with.
_PARTNERS = 1_000
#: Low bits that the first filter leaves out of a token. Tokens that then look equal only let more sets pass.
_CUT_BITS = 24
#: Bits in one of Spark's bitmaps, and how many there are for each key.
_MAP_BITS = 32_768
_BITS_PER_KEY = 16


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def shingles(text: bytes, hashes: dict[bytes, int], size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words.

    Words are split at ASCII white space, and A to Z count as lower case. A text of fewer
    words is one shingle, and one without words has none. Two different shingles of a text
    share a 64-bit hash about once in 10^19 pairs.
    """
    words = text.lower().split()
    code = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return code
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + code[k:k + n]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ mixed >> np.uint64(29))


def least_overlap(size: int | np.ndarray, percent: int = PERCENT):
    """The tokens that a set of ``size`` shares at least with any set similar to it."""
    return -(-size * percent // 100)


def _extra(size):
    """How many of the first tokens have to be met elsewhere, for a set of ``size``."""
    return size // 10 + 1


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)))


def _shingle_sets(texts: DataFrame, percent: int, size: int, whole: bool) -> DataFrame:
    """The shingle sets of ``text`` (bytes): their size ``n``, ``digest`` and ``tokens``, all or those
    that the first filter needs, shortened. Other columns of ``texts`` stay."""
    keys = [f for f in texts.schema.fields if f.name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), hashes, size) for t in batch.column(len(keys))]
            n = np.array([len(s) for s in sets], np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            if not whole:
                sets = [s[:len(s) - least_overlap(len(s), percent) + _extra(len(s))] >> np.uint64(_CUT_BITS) for s in sets]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], pa.array(n), pa.array(digests, pa.binary()), _lists(sets)],
                                             [*(f.name for f in keys), "n", "digest", "tokens"])

    return texts.select(*[f.name for f in keys], "text").mapInArrow(
        run, "".join(f"{f.name} {f.dataType.simpleString()}, " for f in keys) + "n long, digest binary, tokens array<long>")


def _met_elsewhere(rows: DataFrame) -> DataFrame:
    """For each ``row``, how many of its ``tokens`` another row has too, as partial counts ``n``.

    A task hands on a token that several of its rows share only once, so a token of
    a third of all rows is shuffled as often as there are batches.
    """
    def hand_on(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(batch.column(0).to_numpy(), pa.compute.list_value_length(lists).to_numpy())
            token, first, which, times = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True, return_counts=True)
            known, n = np.unique(row[times[which] > 1], return_counts=True)
            owner = np.where(times > 1, -1, row[first]) if len(row) else row
            # Counts travel under their row's number, which spreads them evenly.
            yield _arrow(("token", "row", "n"), np.concatenate([token, known]), np.concatenate([owner, known]),
                         np.concatenate([np.zeros(len(token), np.int64), n]))

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = int(np.searchsorted(rows[0], rows[0, -1]))  # the last token may go on in the next batch
            yield met(rows[:, :last])
            rest = rows[:, last:]
        yield met(rest)

    def met(rows: np.ndarray) -> pa.RecordBatch:
        counts, (token, row, _) = rows[1:, rows[2] > 0], rows[:, rows[2] == 0]
        same = np.concatenate([[False], token[1:] == token[:-1], [False]])
        found, n = np.unique(row[(same[1:] | same[:-1])[:len(row)] & (row >= 0)], return_counts=True)
        return _arrow(("row", "n"), np.concatenate([counts[0], found]), np.concatenate([counts[1], n]))

    return (rows.mapInArrow(hand_on, "token long, row long, n long").repartition("token").sortWithinPartitions("token")
            .mapInArrow(meet, "row long, n long"))


def _likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is one of ``keys``, and about one in ``_BITS_PER_KEY`` of the others.

    No row is moved: each task gets two bytes for each of the ``keys``.
    """
    bits = max(1, math.ceil(keys.count() * _BITS_PER_KEY / _MAP_BITS)) * _MAP_BITS
    bit = F.pmod(F.xxhash64(key), F.lit(bits))
    maps = (keys.select(bit.alias("bit")).groupBy(F.expr(f"bit div {_MAP_BITS}").alias("_map"))
            .agg(F.bitmap_construct_agg(F.col("bit") % _MAP_BITS).alias("_bits")))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    return (rows.withColumn("_bit", bit).withColumn("_map", F.expr(f"_bit div {_MAP_BITS}")).withColumn("_bit", F.col("_bit") % _MAP_BITS)
            .join(F.broadcast(maps), "_map").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns))


def _arrow(names: Iterable[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(names))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Each set under those of its rarest tokens of which it has to share one with any similar set: ``token``,
    ``id``, ``n``, ``own`` (the part of its tokens that no other set has) and ``left`` (its tokens from this one on)."""
    # Moved once, to be counted and to meet the counts. Counting ids keeps both uses alike, so that Spark shares them.
    tokens = sets.where("id IS NOT NULL").select("id", F.explode("tokens").alias("token")).repartition("token")
    often = tokens.groupBy("token").agg(F.count("id").alias("sets")).where("sets > 1")
    # Tokens of one set alone come first in the order and bring nothing together.
    shared = tokens.join(often, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return (sets.select("id", "n").join(shared, "id").where(first > alone)
            .select("id", "n", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), (first - alone).cast("int"))).alias("at", "s"))
            .select("s.token", "id", "n", (F.col("alone") / F.col("n")).alias("own"), (F.col("n") - F.col("alone") - F.col("at")).alias("left")))


def similar(one: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets are similar: their first tokens by rising and by falling hash have to meet, then all count."""
    if min(len(one), len(other)) * 100 < max(len(one), len(other)) * percent:
        return False
    a, b = (len(s) - least_overlap(len(s), percent) + 1 for s in (one, other))
    for x, y in ((one[:a], other[:b]), (one[-a:], other[-b:])):
        if not np.isin(x, y, assume_unique=True).any():
            return False
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(other) - both)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) that are similar. A set travels once for up to ``_PARTNERS`` of its partners."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / _PARTNERS).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.expr("pmod(xxhash64(b), parts)").alias("part"))
    tokens = sets.select(F.col("id").alias("b"), "tokens")
    whole = dealt.select("a", F.col("a").alias("b"), "part").distinct().join(tokens, "b").select("a", "part", F.lit(0).alias("place"), "b", "tokens")
    rows = whole.unionByName(dealt.join(tokens, "b").select("a", "part", F.lit(1).alias("place"), "b", "tokens"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.int64)
        for batch in batches:
            a, b, place = (batch.column(i).to_numpy() for i in (0, 3, 2))
            found = []
            for i, tokens in enumerate(batch.column(4)):
                tokens = tokens.values.to_numpy().view(np.uint64)
                if place[i] == 0:
                    own = tokens.copy()
                elif similar(own, tokens, percent):
                    found.append(i)
            yield _arrow("ab", a[found], b[found])

    return rows.repartition("a", "part").sortWithinPartitions("a", "part", "place").mapInArrow(run, "a long, b long")


def _connected(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of the sets that similar pairs connect."""
    spark = sets.sparkSession
    waiting = materialize(_candidates(sets, percent), "candidates")
    links, known = spark.createDataFrame([], "a long, b long"), spark.createDataFrame([], "id long, component long")
    rows, leaders, n_links = waiting.count(), 1, 0
    while True:
        waiting = waiting.join(known, "id", "left").withColumn("of", F.coalesce("component", "id")).drop("component")
        members = waiting.groupBy("token", "of").agg(F.count("*").alias("m")).groupBy("token").agg(
            ((F.sum("m") * F.sum("m") - F.sum(F.col("m") * F.col("m"))) / 2).alias("pairs"))
        # Tokens of sets that aren't all connected yet.
        split = materialize(members.where("pairs > 0"), "split-tokens")
        pairs = split.agg(F.sum("pairs")).first()[0]
        if not pairs:
            return known
        waiting = materialize(waiting.join(split.select("token"), "token"), "candidates")
        last = pairs <= rows * (_PAIRS_PER_ROW if leaders == 1 else _THINNED_PAIRS_PER_ROW)
        if last:
            first = waiting
        else:  # those with the fewest words of their own: most of a group resembles them
            part = F.expr(f"pmod(xxhash64(id), {leaders})").alias("part")
            first = waiting.groupBy("token", part).agg(F.min(F.struct("own", "id", "n", "of", "left")).alias("f")).select("token", "f.*")
        one = first.select("token", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("of").alias("of_a"), F.col("left").alias("left_a"))
        # Under the first token that two sets share, they have no more in common than either has left.
        fits = ((F.least("n", "n_a") * 100 >= F.greatest("n", "n_a") * percent)
                & (F.least("left", "left_a") * (100 + percent) >= (F.col("n") + F.col("n_a")) * percent))
        ordered = F.col("a") < F.col("id") if last else F.lit(True)
        met = (waiting.join(one, "token").where((F.col("of") != F.col("of_a")) & fits & ordered)
               .select("a", F.col("id").alias("b")).distinct())
        links = materialize(links.unionByName(_links(materialize(met, "pairs"), sets, percent)), "links")
        before, n_links = n_links, links.count()
        if n_links > before:
            known = materialize(connected_components(links).withColumnRenamed("node", "id"), "connected")
        if last:
            return known
        waiting = waiting.join(first.select("token", "id"), ["token", "id"], "left_anti").select("token", "id", "n", "own", "left")
        leaders *= 16


def near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT,
                size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Rows are linked if the sets of their word shingles have a Jaccard similarity of ``percent``
    hundredths or more. ``component_id`` is the smallest id that links lead to, the row's own
    included. Null and empty texts have no shingles and no links. ``component_id`` is null where
    no row of a component has an id. Repeated rows stay; other columns are ignored.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc_id", F.md5("text").alias("text_key"), F.encode("text", "UTF-8").alias("text"))
    rows = materialize(_shingle_sets(texts, percent, size, whole=False).withColumn("row", F.monotonically_increasing_id()), "first-tokens")
    met = _met_elsewhere(rows.select("row", "tokens")).groupBy("row").agg(F.sum("n").alias("met"))
    needed = F.floor(F.ceil(F.col("n") * percent / 100) / 10) + 1
    # Equal sets go on as one; so do equal texts, before they are shuffled.
    go_on = materialize(rows.select("row", "n", "digest", "text_key").join(met, "row").where(F.col("met") >= needed)
                        .groupBy("digest").agg(F.min("text_key").alias("text_key")).select("text_key"), "going-on")
    again = _likely_among(texts, go_on, "text_key").groupBy("text_key").agg(F.first("text").alias("text")).join(go_on, "text_key")
    sets = materialize(_shingle_sets(again.select("text"), percent, size, whole=True)
                       .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    component = sets.select("id", "digest").join(_connected(sets, percent), "id").select("digest", "component")
    equal = materialize(rows.groupBy("digest").agg(F.min("doc_id").alias("least")).join(component, "digest", "left"), "equal-sets")
    smallest = equal.where("component IS NOT NULL").groupBy("component").agg(F.min("least").alias("smallest"))
    of_set = equal.join(smallest, "component", "left").select("digest", F.coalesce("smallest", "least").alias("component_id"))
    return rows.select("doc_id", "n", "digest").join(of_set, "digest").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
