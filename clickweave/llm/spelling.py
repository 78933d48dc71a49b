"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Such words agree on their first or on their last half, so words are partitioned
by each half. The words of a partition become a minimised acceptor: a state stands for
all remainders that can follow. Composing it with a one-edit transducer and with itself
again gives the near pairs: where two paths part by one edit, the remainders that both
states accept complete a pair each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize

MIN_CHARS = 7
MIN_COUNT = 2
#: A form occurs at least this many times as often as its variant.
RATIO = 10
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Distinct words that a task counts before it hands them on.
_HELD = 500_000

Edit = Callable[[object, str], str]


def one_typo(every: int = 31) -> Edit:
    """A fixed fault in about one of ``every`` words of each document: one character is left out."""
    def edit(doc: object, word: str) -> str:
        h = zlib.crc32(f"{doc}:{word}".encode())
        at = h % len(word)
        return word[:at] + word[at + 1:] if h % every == 0 else word
    return edit


def word_counts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", edit: Edit | None = None,
                min_chars: int = MIN_CHARS) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_chars`` characters.

    Words are runs of Latin letters; only A to Z are lower-cased. ``edit`` may change a
    document's word before it is counted, and may shorten it.
    """
    pattern = re.compile(f"[A-Za-zÀ-ÿ]{{{min_chars},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = Counter(pattern.findall((value.as_py() or "").translate(_UPPER_TO_LOWER)))
                if edit is None:
                    total.update(found)
                else:
                    for word, n in found.items():
                        total[edit(doc, word)] += n
                if len(total) > _HELD:
                    yield counted(total)
                    total.clear()
        yield counted(total)

    def counted(total: Counter[str]) -> pa.RecordBatch:
        rows = [(w, n) for w, n in total.items() if len(w) >= min_chars]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
                                          ["word", "n"])

    return (documents.select(F.col(doc_id), F.col(text)).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Acceptor:
    """The minimised acceptor of sets of strings: equal sets of remainders are one state.

    All strings of a set have the same length; state 0 accepts the empty string alone.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}

    def add(self, strings: list[str], at: int = 0) -> int:
        """The state that accepts what ``strings``, sorted and distinct, have from ``at`` on."""
        if at == len(strings[0]):
            return 0
        arcs, first = {}, 0
        for i in range(1, len(strings) + 1):
            if i == len(strings) or strings[i][at] != strings[first][at]:
                arcs[strings[first][at]] = self.add(strings[first:i], at + 1)
                first = i
        key = tuple(arcs.items())
        state = self._known.get(key)
        if state is None:
            state = self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
        return state

    def both(self, p: int, q: int) -> list[str]:
        """The strings that states ``p`` and ``q`` both accept."""
        if p == 0 or q == 0:
            return [""] if p == q else []
        found = self._shared.get((p, q))
        if found is None:
            other = self.arcs[q]
            found = [c + rest for c, state in self.arcs[p].items() if c in other for rest in self.both(state, other[c])]
            self._shared[p, q] = found
        return found


def near_strings(short: list[str], long: list[str], whole: bool = True) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart, each once: two of ``short``, or one of ``short`` and one of ``long``.

    Both lists are sorted and distinct; strings of ``long`` have one character more. Without
    ``whole``, pairs that differ by a last character alone are left out.
    """
    acceptor = Acceptor()
    start = acceptor.add(short), acceptor.add(long) if long else None
    arcs, both = acceptor.arcs, acceptor.both
    paths = [("", *start)]
    while paths:
        before, p, q = paths.pop()
        after = list(arcs[p].items())
        for i, (a, one) in enumerate(after):
            for b, other in after[:i]:
                for rest in both(one, other):
                    yield before + a + rest, before + b + rest
        if q is not None:
            for a, one in arcs[q].items():
                for rest in both(one, p):
                    # Of equal characters in a row, the last counts as the inserted one.
                    if rest[:1] != a and (rest or whole):
                        yield before + rest, before + a + rest
        paths += [(before + a, one, arcs[q].get(a) if q is not None else None) for a, one in after]


_BEST = "word string, n_near long, form string, form_n long"


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``form``, ``form_n``) of words that have any.

    ``words`` has distinct ``word`` of two characters or more, and ``n``.
    """
    size = F.length("word")
    # A word meets those of its own length and one more, and as the longer one those of one less.
    dealt = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("chars"))
             .withColumn("half", (F.col("chars") / 2).cast("int"))
             .select("word", "n", "chars", F.explode(F.array(F.lit(True), F.lit(False))).alias("front"), "half")
             .withColumn("shared", F.when(F.col("front"), F.expr("left(word, half)")).otherwise(F.expr("right(word, chars - half)"))))

    def of_partition(chars: int, front: bool, rows: dict[str, int]) -> Iterator[tuple[str, int, str, int]]:
        half = chars // 2
        cut = slice(half, None) if front else slice(None, half - chars)
        parts: tuple[list[str], list[str]] = ([], [])
        for word in rows:
            parts[len(word) > chars].append(word[cut])
        if not parts[0] or len(rows) < 2:
            return
        shared = next(iter(rows))
        head, tail = (shared[:half], "") if front else ("", shared[half - chars:])
        best: dict[str, list] = {}
        for pair in near_strings(sorted(parts[0]), sorted(parts[1]), whole=front):
            a, b = (head + part + tail for part in pair)
            for word, near in ((a, b), (b, a)):
                found, n = best.get(word), rows[near]
                if found is None:
                    best[word] = [1, near, n]
                else:
                    found[0] += 1
                    if n > found[2] or n == found[2] and near < found[1]:
                        found[1:] = near, n
        for word, found in best.items():
            yield word, *found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, out = None, {}, []
        for batch in batches:
            for word, n, *at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != key:
                    if len(rows) > 1:
                        out += of_partition(key[0], key[1], rows)
                    key, rows = at, {}
                    if len(out) >= 10_000:
                        yield packed(out)
                        out = []
                rows[word] = n
        if len(rows) > 1:
            out += of_partition(key[0], key[1], rows)
        yield packed(out)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                           enumerate((pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                          ["word", "n_near", "form", "form_n"])

    keys = ["chars", "front", "shared"]
    found = dealt.select("word", "n", *keys).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, _BEST)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def variants(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", edit: Edit | None = None,
             min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of all texts with the spelling that each is a variant of.

    Returns ``word`` (at least ``min_chars`` characters and ``min_count`` occurrences), ``n``
    (occurrences), ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent near
    word, the first in code-point order among equals, if it occurs ``ratio`` times as often as the
    word; else null), and ``root`` (where following forms ends; the word itself without a form).

    Null and empty texts have no words, and an empty table gives no rows. Repeated rows count as
    often as they occur; other columns are ignored. A partition holds words that share half of their
    characters; its size is limited by the spellings of the other half, not by the number of texts.
    """
    counted = word_counts(documents, doc_id, text, edit, min_chars).where(F.col("n") >= min_count)
    words = materialize(counted, "words")
    often = F.col("form_n") >= ratio * F.col("n")
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, F.col("form")).alias("form"), F.when(often, F.col("form_n")).alias("form_n")), "near-words")
    # Each step along forms multiplies the count, so chains are short; each round doubles the steps.
    steps = materialize(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not steps.join(further, "root", "left_semi").take(1):
            break
        steps = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
