"""Which sources of a language use words differently, and which words those are.

Terms are counted in numpy: a term of up to 8 bytes is packed into one 64-bit word, one
of up to 16 bytes into two, and these are radix-sorted and counted in runs. Longer terms
go to a bucket of their own, sorted as bytes. Spark adds up the counts per language,
source and term. Each source then gets a smoothed share of every term of its language,
and shares are compared between sources, and with the language as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.session import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Bytes of text that a task counts at a time.
SLICE_BYTES = 1 << 23
#: Cells (terms x sources) that a task compares at a time.
_CELLS = 1 << 21

_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= ord("A")) & (_BYTE <= ord("Z")), _BYTE + 32, _BYTE).astype(np.uint8)
#: Letters, and every byte of a character beyond ASCII.
_IN_TERM = ((_LOWER >= ord("a")) & (_LOWER <= ord("z"))) | (_BYTE >= 0x80)
#: The first n bytes of a big-endian word.
_FIRST = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)

_COUNTED = pa.schema([("row", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _radix_order(group: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The stable order by ``group``, then ``words``, sorted in digits of 16 bits from the last."""
    order = np.arange(len(group))
    digits = [(w >> np.uint64(shift)).astype(np.uint16) for w in reversed(words) for shift in (0, 16, 32, 48)]
    for digit in [*digits, group.astype(np.uint16)]:
        if digit.any():
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, length and number of documents of each run of equal ``keys``."""
    new = np.ones(len(doc), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    new[1:] |= doc[1:] != doc[:-1]
    return first, np.diff(first, append=len(doc)), np.add.reduceat(new, first, dtype=np.int64)


def _strings(words: list[np.ndarray], length: np.ndarray) -> pa.Array:
    """The terms that ``words`` were packed from."""
    data = np.stack(words, axis=1).astype(">u8").view(np.uint8).reshape(len(length), -1)
    data = data[np.arange(data.shape[1]) < length[:, None]]
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(length), pa.py_buffer(ends), pa.py_buffer(data))


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of each term per group of documents: ``row`` (the group), ``term``, ``n`` and ``docs``.

    ``data`` holds the UTF-8 texts one after the other, ``bounds`` where each begins and the
    last ends, ``group`` each text's group, below 65,536.
    """
    inside = np.append(_IN_TERM[data], False)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(data))]  # a term ends with its text
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    length, doc = end - start, np.searchsorted(bounds, start, "right") - 1
    text = np.concatenate([_LOWER[data], np.zeros(16, np.uint8)])
    at = np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))
    for low, high in ((1, 8), (9, 16)):
        mine = np.flatnonzero((length >= low) & (length <= high))
        if len(mine):
            s, n, d = start[mine], length[mine], doc[mine]
            words = [at[s + skip].astype(np.uint64) & _FIRST[np.minimum(n - skip, 8)] for skip in range(0, high, 8)]
            order = _radix_order(group[d], words)
            g, n, d, words = group[d][order], n[order], d[order], [w[order] for w in words]
            first, count, docs = _runs([g, *words], d)
            yield pa.RecordBatch.from_arrays([pa.array(g[first], pa.int64()), _strings([w[first] for w in words], n[first]),
                                              pa.array(count), pa.array(docs)], schema=_COUNTED)
    long = np.flatnonzero(length > 16)
    if len(long):
        raw = text.tobytes()
        rows = sorted((int(group[doc[i]]), raw[start[i]:end[i]], int(doc[i])) for i in long)
        g, d = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
        term = np.array([r[1] for r in rows], object)
        first, count, docs = _runs([g, term], d)
        yield pa.RecordBatch.from_arrays([pa.array(g[first], pa.int64()), pa.array([t.decode() for t in term[first]]),
                                          pa.array(count), pa.array(docs)], schema=_COUNTED)


def _long_text(data: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The same for one text longer than a slice, counted in pieces that end between terms."""
    parts, begin = [], 0
    while begin < len(data):
        end = min(len(data), begin + SLICE_BYTES)
        while end < len(data) and _IN_TERM[data[end]]:
            end += 1
        parts += count_terms(data[begin:end], np.array([0, end - begin]), np.zeros(1, np.int64))
        begin = end
    if parts:
        whole = pa.Table.from_batches(parts).group_by("term").aggregate([("n", "sum")]).combine_chunks()
        n = len(whole)
        yield from pa.table([pa.array(np.zeros(n, np.int64)), whole["term"], whole["n_sum"], pa.array(np.ones(n, np.int64))],
                            schema=_COUNTED).to_batches()


def _slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of documents of up to ``SLICE_BYTES``, or one longer document."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, min(last, first + 60_000)
        first = min(last, first + 60_000)


def term_counts(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``n`` occurrences of each ``term`` per ``lang`` and ``source``, and the ``docs`` that hold it.

    Terms are runs of letters A to Z, in either case, and of characters beyond ASCII. Nulls
    count as empty strings.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_string())
            bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            keys = pa.table(batch.select([0, 1])).append_column("i", pa.array(np.arange(len(texts)))).to_pandas()
            for first, last in _slices(bounds):
                part = data[bounds[first]:bounds[last]]
                # Documents of one language and source are counted together, under the first of them.
                group, at = np.unique(keys[first:last].groupby(["lang", "source"])["i"].transform("first"), return_inverse=True)
                counted = (_long_text(part) if len(part) > SLICE_BYTES
                           else count_terms(part, bounds[first:last + 1] - bounds[first], at))
                for found in counted:
                    rows = pa.array(group[found.column(0).to_numpy()])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *found.columns[1:]],
                                                     ["lang", "source", "term", "n", "docs"])

    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                               for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    return (texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shares(count: np.ndarray, size: int, scale: int = SCALE) -> np.ndarray:
    """``1 + floor(scale * (count + 1) / size)``, digit by digit so that nothing overflows."""
    rest, share = count + 1, np.zeros_like(count)
    while scale > 1:
        rest, share, scale = rest * 1000, share * 1000, scale // 1000
        share, rest = share + rest // size, rest % size
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compared(terms: DataFrame, groups: dict[str, dict[str, int]], sizes: dict[str, int], top: int) -> DataFrame:
    """Partial sums of distances between sources, and each source's most overused terms so far."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pandas()
            for lang, part in rows.groupby("lang"):
                names, block = list(groups[lang]), max(1, _CELLS // len(groups[lang]))
                place = {name: i for i, name in enumerate(names)}
                total = totals.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                for at in range(0, len(part), block):
                    terms = part[at:at + block]
                    count = np.zeros((len(names), len(terms)), np.int64)
                    which = np.repeat(np.arange(len(terms)), terms["sources"].map(len))
                    count[[place[s] for of in terms["sources"] for s in of], which] = np.concatenate(terms["counts"].to_numpy())
                    share = np.stack([shares(c, groups[lang][name]) for c, name in zip(count, names, strict=True)])
                    usual = shares(count.sum(axis=0), sizes[lang])
                    for i, name in enumerate(names):
                        total[i] += distance(share[i], share).sum(axis=1)
                        more = np.flatnonzero((count[i] > 0) & (share[i] > usual))
                        value = distance(share[i][more], usual[more])
                        if len(more) > top:  # ties stay
                            keep = value >= np.partition(value, -top)[-top]
                            more, value = more[keep], value[keep]
                        yield _report(lang, name, "term", terms["term"].to_numpy()[more], value)
        for lang, total in totals.items():
            for i, name in enumerate(groups[lang]):
                yield _report(lang, name, "pair", np.array([n for n in groups[lang] if n != name], object), np.delete(total[i], i))

    return terms.mapInArrow(run, "lang string, source string, part string, item string, value long")


def _report(lang: str, source: str, part: str, items: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    n = len(items)
    return pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                                       pa.array([part] * n, pa.string()), pa.array(items, pa.string()), pa.array(values, pa.int64())],
                                      ["lang", "source", "part", "item", "value"])


def divergence(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each overuses.

    A language keeps the terms that ``min_documents`` of its documents hold. A source's share
    ``p`` of a term is ``1 + floor(10^9 (n + 1) / (all + kept))``, with its ``n`` occurrences of the
    term, ``all`` of any kept term, and the number of terms ``kept``. The distance of ``p`` from
    ``q`` is ``floor((p - q)^2 / q)``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank`` (by value, then item):

    - part ``pair``: for every other source of the language, the distances summed over all kept terms;
    - part ``term``: the ``top`` terms of which the source has a larger share than its language.

    Nulls count as empty strings, so rows without a language or source form groups too. A source
    without kept terms has its pairs; an empty table gives no rows. Repeated rows count as often as
    they occur; other columns are ignored. The sources of a language are listed on the driver and in
    each task, since the result has a row for every two of them.
    """
    spark = documents.sparkSession
    counts = materialize(term_counts(documents, lang, source, text), "term-counts")
    kept = materialize(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"),
                                                          F.collect_list("n").alias("counts"))
                       .where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    vocabulary = {r["lang"]: r["n"] for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    found = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).groupBy("lang", "s.sources").agg(F.sum("s.counts").alias("n"))
    used = {(r["lang"], r["sources"]): r["n"] for r in found.collect()}
    every = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))])
    groups: dict[str, dict[str, int]] = {}
    for r in every.distinct().orderBy("lang", "source").collect():
        groups.setdefault(r["lang"], {})[r["source"]] = used.get((r["lang"], r["source"]), 0) + vocabulary.get(r["lang"], 0)
    sizes = {name: sum(n for (of, _), n in used.items() if of == name) + vocabulary.get(name, 0) for name in groups}

    partial = _compared(kept, groups, sizes, top)
    names = spark.createDataFrame([(name, s) for name, of in groups.items() for s in of], "lang string, source string")
    none = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item").selectExpr(
        "lang", "source", "'pair' AS part", "item", "0L AS value")
    summed = partial.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
