"""Finding documents that contain benchmark questions, also with other numbers or names.

Words become templates: a number, unit or name turns into a placeholder of its type,
and so does one of several words ("Anna Maria", "two hundred").
Windows of template words are hashed and joined with those of the benchmark. Where
windows line up, each value that the benchmark has in a slot must stand for one value
in the document throughout; then the windows count towards the question's cover.
Windows of the literal words are joined as well, since a passage full of names and
numbers says too little as a template but much as it is written.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize

WINDOW_WORDS = 5
MIN_COVER = 0.8
#: Shorter items are words that any text may hold.
MIN_ITEM_WORDS = 2
#: Words of a window that are no placeholders; others say too little.
MIN_LITERALS = 3
_NUMBER, _UNIT, _NAME = 1, 2, 3
#: The code of a number written together with its unit.
_GLUED = 1
_UNITS = {
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "g", "kg", "mg", "ounce", "ounces", "pound", "pounds", "ton", "tons", "ml", "liter", "liters", "litre", "litres",
    "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "mph", "kph", "km/h", "cent", "cents", "dollar", "dollars", "euro", "euros"}
_NUMBER_WORDS = {
    "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen", "fourteen",
    "fifteen", "sixteen", "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty", "fifty", "sixty", "seventy",
    "eighty", "ninety", "hundred", "thousand", "million", "dozen"}
_NUMERIC = re.compile(r"\d[\d.,:/]*(?:%|st|nd|rd|th)?")
_WITH_UNIT = re.compile(r"(\d[\d.,]*)([^\W\d_]+(?:/h)?)")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_CACHED_WORDS = 400_000
#: Bits of the filter that keeps windows foreign to the benchmark out of the join.
_FILTER_BITS = 1 << 24


class WordCodes(dict):
    """Maps a word as written to a hash of it in any case, with its placeholder in the
    lowest two bits (0 for none); to 0 if it has no letter or digit, and to 1 if it is a
    number and its unit."""

    def __missing__(self, written: str) -> int:
        word = bare(written)
        if not word:
            code = 0
        elif word != written and word in self:
            code = self[word]
        else:
            small = word.casefold()
            code = xxhash.xxh64_intdigest(small) & ~3 | 4
            if word[0].isdecimal():
                if (both := _WITH_UNIT.fullmatch(word)) and both[2].lower() in _UNITS:
                    code = _GLUED
                elif _NUMERIC.fullmatch(word):
                    code |= _NUMBER
            elif small in _NUMBER_WORDS or "-" in small and set(small.split("-")) <= _NUMBER_WORDS | {"one"}:
                code |= _NUMBER
            elif small in _UNITS:
                code |= _UNIT
            elif word[0].isupper() and (len(word) == 1 or word[1:].islower()):
                code |= _NAME
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[written] = code
        return code


def bare(word: str) -> str:
    """A word without the punctuation around it."""
    word = word.strip(punctuation)
    return word if word.isalnum() else _EDGES.sub("", word)


def _apart(word: str) -> list[str]:
    """A number and its unit as two words."""
    number = _WITH_UNIT.fullmatch(bare(word))[1]
    cut = word.index(number) + len(number)
    return [word[:cut], word[cut:]]


def _hashes(code: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` codes in a row."""
    n = max(0, len(code) - length + 1)
    hashes = np.full(n, length, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + code[k:k + n]
    return hashes ^ hashes >> np.uint64(32)


@dataclass(frozen=True)
class Template:
    """A text's words with their literal codes, and its tokens: a token is a word, or the
    words of one name or number. ``first`` has the first word of every token and, at its
    end, the number of words."""

    words: list[str]
    written: np.ndarray
    first: np.ndarray
    kind: np.ndarray
    code: np.ndarray

    def slots(self, start: int, end: int) -> list[str]:
        """What the placeholders among the tokens from ``start`` up to ``end`` stand for."""
        return [" ".join(map(bare, self.words[self.first[t]:self.first[t + 1]])).lower()
                for t in range(start, end) if self.kind[t]]


def template_of(text: str, codes: WordCodes) -> Template:
    words = text.split()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    if (code == _GLUED).any():
        words = [part for word in words for part in (_apart(word) if codes[word] == _GLUED else [word])]
        code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    real = np.flatnonzero(code)
    if len(real) < len(words):
        words, code = [words[i] for i in real.tolist()], code[real]
    kind = code & np.uint64(3)
    starts = np.ones(len(words) + 1, bool)
    for i in (np.flatnonzero((kind[1:] == kind[:-1]) & (kind[1:] > 0) & (kind[1:] != _UNIT)) + 1).tolist():
        # Punctuation ends a name, and figures begin a number.
        starts[i] = not words[i - 1][-1].isalnum() or words[i][0].isdigit()
    first = np.flatnonzero(starts)
    token_kind = kind[first[:-1]]
    return Template(words, code | np.uint64(3), first, token_kind, np.where(token_kind > 0, token_kind, code[first[:-1]]))


def _windows(rows: DataFrame, key: list[str], text: str, known: np.ndarray | None, short: list[int]) -> DataFrame:
    """``key`` columns, ``window``, ``position`` (of its first token), ``place`` (its first and last word),
    ``literal`` and ``slots`` of every window, or of those that ``known`` may hold. ``short`` has the lengths below five words to look for; without ``known``, a text of
    such a length is one window."""
    def found(hashes: np.ndarray) -> np.ndarray:
        if known is None:
            return np.ones(len(hashes), bool)
        bit = hashes & np.uint64(_FILTER_BITS - 1)
        return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            row, window, position, start, end, literal, slots = [], [], [], [], [], [], []
            for i, value in enumerate(batch.column(len(key))):
                text = template_of(value.as_py() or "", codes)
                hashes = _hashes(text.code, WINDOW_WORDS)
                plain = np.concatenate([[0], np.cumsum(text.kind == 0)])
                enough = plain[WINDOW_WORDS:] - plain[:-WINDOW_WORDS] >= MIN_LITERALS if len(hashes) else np.zeros(0, bool)
                lengths = [WINDOW_WORDS, *(n for n in short if known is not None or n == len(text.words))]
                for n in [0, *lengths]:  # 0 for templates
                    if n:
                        hashes, enough = _hashes(text.written, n), True
                    at = np.flatnonzero(found(hashes) & enough)
                    if 0 < n < WINDOW_WORDS:  # one place shows a short text as well as many
                        at = at[np.unique(hashes[at], return_index=True)[1]]
                    if n:
                        opens, closes = at, at + n
                        token, after = (np.searchsorted(text.first, x, "right") for x in (opens, closes - 1))
                        token = token - 1
                    else:
                        token, after = at, at + WINDOW_WORDS
                        opens, closes = text.first[token], text.first[after]
                    row += [i] * len(at)
                    window.append(hashes[at].view(np.int64))
                    position += token.tolist()
                    start += opens.tolist()
                    end += (closes - 1).tolist()
                    literal += [n > 0] * len(at)
                    slots += map(text.slots, token.tolist(), after.tolist())
            keys = [batch.column(k).take(pa.array(row, pa.int64())) for k in range(len(key))]
            place = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["first", "last"])
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(np.concatenate([np.empty(0, np.int64), *window])), pa.array(position, pa.int64()), place,
                 pa.array(literal, pa.bool_()), pa.array(slots, pa.list_(pa.string()))],
                [*key, "window", "position", "place", "literal", "slots"])

    return rows.select(*key, text).mapInArrow(run, ", ".join(f"{k} long" for k in key) + ", window long, position long, "
                                              "place struct<first: long, last: long>, literal boolean, slots array<string>")


def _filter_of(windows: DataFrame) -> np.ndarray:
    """A bit per hash value modulo ``_FILTER_BITS``: 2 MB, however large the benchmark is."""
    words = (windows.selectExpr(f"cast(pmod(window, {_FILTER_BITS}) AS int) AS place")
             .selectExpr("place DIV 32 AS word", "shiftleft(1L, place % 32) AS bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    known = np.zeros(_FILTER_BITS // 32, "<u4")
    known[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return known.view(np.uint8)


def _covered(places: Column) -> Column:
    """The number of words inside windows at ``places``."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p["first"], p["last"])))))


def _consistent(places: Column, pairs: Column) -> Column:
    """The set of ``places``, or null if a value of the item stands for several in the document."""
    values = F.array_distinct(F.flatten(F.collect_set(pairs)))
    return F.when(F.size(values) == F.size(F.array_distinct(F.transform(values, lambda v: v["asked"]))), F.collect_set(places))


def _short_lengths(benchmark: DataFrame) -> list[int]:
    """The numbers of words, below a window's, that items have."""
    @F.pandas_udf("int")
    def words(texts: pd.Series) -> pd.Series:
        codes = WordCodes()
        return texts.map(lambda t: len(template_of(t or "", codes).words))

    rows = benchmark.select(words("text").alias("n")).where(F.col("n").between(MIN_ITEM_WORDS, WINDOW_WORDS - 1)).distinct().collect()
    return sorted(r.n for r in rows)


def find_contamination(documents: DataFrame, benchmark: DataFrame, min_cover: float = MIN_COVER) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id`` and ``cover`` of documents that hold benchmark items.

    ``cover`` is the share of the item's words that the document repeats, literally
    or as a template; or, if that is more, the share repeated as a template among the
    words in windows with at least three that are neither number, unit nor name.
    Rows below ``min_cover`` are left out. An item of two to four words is found
    where all of them stand in a row, and one of a single word nowhere. ``text_key`` hashes the text, so rows without an
    id, or with a shared one, are told apart. Null texts hold nothing and are not held.
    Rows of the benchmark that share an id count as one item; a row without an id
    is named by its text's hash.
    """
    # Text in capitals or small letters shows no names, so templates are looked for in these forms too.
    forms = F.array("text", F.upper("text"), F.lower("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.xxhash64("text")).alias("item_id"),
                             F.posexplode(forms).alias("form", "text")).withColumn("form", F.col("form").cast("long"))
    known_windows = materialize(_windows(items, ["item_id", "form"], "text", None, list(range(MIN_ITEM_WORDS, WINDOW_WORDS)))
                                .where("form = 0 OR NOT literal"), "benchmark-windows")
    as_template = F.when(~F.col("literal"), F.col("place"))
    sizes = known_windows.groupBy("item_id").agg(_covered(F.collect_set("place")).alias("words"),
                                                 _covered(F.collect_set(as_template)).alias("template_words"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    seen = _windows(texts, ["doc_id", "text_key"], "text", _filter_of(known_windows), _short_lengths(benchmark)).drop("literal", "place")
    asked = known_windows.select("item_id", "window", "literal", "place", F.col("position").alias("item_position"),
                                 F.col("slots").alias("asked"))
    # Literal windows are equal but for case, in which the document may show other names.
    pairs = F.arrays_zip("asked", F.when(F.col("literal"), F.col("asked")).otherwise(F.col("slots")).alias("slots"))
    found = (seen.join(asked, "window")
             .select("doc_id", "text_key", "item_id", "literal", "place", pairs.alias("pairs"),
                     (F.col("position") - F.col("item_position")).alias("shift"))
             .groupBy("doc_id", "text_key", "item_id", "shift")
             .agg(*(_consistent(F.when(rows, F.col("place")), F.when(rows, F.col("pairs"))).alias(name)
                    for name, rows in (("all", F.lit(True)), ("template", ~F.col("literal")))))
             .groupBy("doc_id", "text_key", "item_id")
             .agg(*(_covered(F.flatten(F.collect_set(name))).alias(name) for name in ("all", "template"))))
    cover = F.greatest(F.col("all") / F.col("words"), F.try_divide("template", "template_words"))
    return (found.join(sizes, "item_id").select("doc_id", "text_key", "item_id", cover.alias("cover"))
            .where(F.col("cover") >= min_cover))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows whose text holds a benchmark item; columns stay."""
    # Written first, so that Spark knows its size and can leave the texts where they are.
    found = materialize(find_contamination(documents, benchmark).select("text_key").distinct(), "contaminated")
    return documents.join(found, F.xxhash64(documents["text"]) == found["text_key"], "left_anti")
