"""Personal data in texts, plain or disguised, with positions in the original text.

Identifiers are searched twice: in the text as it is, and in a normalised copy in
which lookalike letters, spelled digits and written-out "at" and "dot" are replaced.
Each replacement remembers the characters it came from, so spans found in the copy
are mapped back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.llm.domains import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,disguised:boolean>>"

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin ones below them.
_LOOKALIKES = dict(zip("асеіјорѕухԁһАВСЕНІЈКМОРЅТХοαΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aceijopsyxdhABCEHIJKMOPSTXoaABEZHIKMNOPTYX", strict=True))
_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
           "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = rf"(?:{'|'.join(_DIGITS)})\b"
_LETTER = re.compile(f"[{''.join(_LOOKALIKES)}！-～]")
_BRACKETED = re.compile(r"[\[({<]\ ?(?:(at|@)|dot|\.)\ ?[\])}>]", re.I)
_WRITTEN = re.compile(r"\ (?:(at)|dot)\ ", re.I)
#: A number word takes the space after it along if another follows, so that "one six eight" becomes 168.
_SPELLED = re.compile(rf"\b(?:(plus)[ -](?=[0-9]|{_DIGIT})|({_DIGIT})(?:[ -](?={_DIGIT}))?)", re.I)
_LONE_NUMBER_WORD = re.compile(rf"\A{_DIGIT}[ -]+|[ ().-]+{_DIGIT}\Z", re.I)
#: "at the dot in the middle" is no address, though .in is a domain; "at the dot com" is one.
_DETERMINERS = {"a", "an", "any", "each", "every", "her", "his", "its", "my", "no", "one", "our", "some", "that", "the",
                "their", "this", "which", "your"}
_CLEAR_ENDINGS = {"com", "org", "net", "edu", "gov", "mil", "info", "biz", "io", "dev", "app", "eu", "uk", "de", "fr", "es",
                  "nl", "ch", "pl", "se", "jp", "cn", "ca", "au", "br", "ru"}


def _domain_end(text: str, at: int) -> int | None:
    domain = _DOMAIN.match(text, at + 1)
    return domain.end() if domain else None


def _emails(text: str, domain_end: Callable[[int], int | None]) -> Iterator[tuple[int, int]]:
    """Spans of an address: the characters before each @, if a domain follows it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        end = domain_end(at) if start < at else None
        if end:
            yield start, end
        free = end or at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, rank, end, kind)`` of the identifiers written plainly in ``text``."""
    return [(a, 0, b, "email") for a, b in _emails(text, partial(_domain_end, text))] + _numbers(text)


def _numbers(text: str) -> list[tuple[int, int, int, str]]:
    found = []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end(), "card"))
    if "+" in text:
        found += [(m.start(), 3, m.end(), "phone") for m in _PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Normalised:
    """A text without disguises, and the way back to the source's characters."""

    def __init__(self, source: str):
        self.pieces: list[tuple[int, int, int, int]] = []  # start and end here, start and end in the source
        self._signs: set[int] = set()  # places of every @ and dot that was disguised
        self._words: set[int] = set()  # those written as plain words
        parts, done, length = [], 0, 0
        for a, b, new, is_word in sorted(self._disguises(source)):
            if a < done:
                continue
            plain = source[done:a]
            parts += [plain, new]
            length += len(plain)
            if new in "@.":
                self._signs.add(length)
                if is_word:
                    self._words.add(length)
            self.pieces.append((length, length + len(new), a, b))
            length += len(new)
            done = b
        self.text = "".join([*parts, source[done:]])
        self._starts = [p[0] for p in self.pieces]

    @staticmethod
    def _disguises(source: str) -> Iterator[tuple[int, int, str, bool]]:
        """Start, end and replacement of everything that may be a disguise, and whether it is a plain "at" or "dot"."""
        if not source.isascii():
            for m in _LETTER.finditer(source):
                yield m.start(), m.end(), _LOOKALIKES.get(m[0]) or chr(ord(m[0]) - 0xFEE0), False
        for m in _BRACKETED.finditer(source):
            yield (m.start() - source.startswith(" ", max(0, m.start() - 1), m.start()),
                   m.end() + source.startswith(" ", m.end()), "@" if m[1] else ".", False)
        for m in _WRITTEN.finditer(source):
            yield m.start(), m.end(), "@" if m[1] else ".", True
        for m in _SPELLED.finditer(source):
            yield m.start(), m.end(), "+" if m[1] else _DIGITS[m[2].lower()], False

    def identifiers(self) -> list[tuple[int, int, int, str]]:
        """``(start, rank, end, kind)`` of the identifiers in the copy."""
        return [(a, 0, b, "email") for a, b in _emails(self.text, self._domain_end)] + _numbers(self.text)

    def _domain_end(self, at: int) -> int | None:
        """The end of the domain after the @ at ``at``. Plain words count as signs only before a
        top-level domain, and "at" only with a disguised dot: "see it at example.com" is no address."""
        end = _domain_end(self.text, at)
        if end is None:
            return None
        dots = [i for i in range(at + 1, end) if self.text[i] == "."]
        needed = self._signs if at in self._words else self._words
        first = next((i for i in dots if i in needed), None)
        if first is None:
            return None if at in self._words else end
        doubtful = self.text[at + 1:dots[0]].lower() in _DETERMINERS
        while dots and dots[-1] >= first:
            ending = self.text[dots[-1] + 1:end].lower()
            if ending in (_CLEAR_ENDINGS if doubtful else TOP_LEVEL):
                return end
            end = dots.pop()
        return end if dots and at not in self._words else None

    def source_span(self, start: int, end: int) -> tuple[int, int] | None:
        """The source characters of a span, or None if nothing in it was rewritten."""
        i, j = bisect_right(self._starts, start) - 1, bisect_right(self._starts, end - 1) - 1
        inside = i >= 0 and start < self.pieces[i][1]
        if j < 0 or (i == j and not inside):
            return None
        a = self.pieces[i][2] if inside else start + (self.pieces[i][3] - self.pieces[i][1] if i >= 0 else 0)
        here, there = self.pieces[j][1], self.pieces[j][3]
        return a, there if end <= here else end - here + there


def find_identifiers(text: str) -> list[tuple[int, int, int, str, bool]]:
    """All identifiers, sorted; disguised ones only where no plain one covers them."""
    plain = plain_identifiers(text)
    found = [(*s, False) for s in plain]
    copy = Normalised(text)
    if copy.pieces:
        taken = sorted((a, b) for a, _, b, _ in plain)
        ends = list(accumulate((b for _, b in taken), max))

        def is_covered(start: int, end: int) -> bool:
            before = bisect_right(taken, (start, len(text) + 1)) - 1
            return before >= 0 and ends[before] >= end

        for a, rank, b, kind in copy.identifiers():
            span = copy.source_span(a, b)
            if span and not is_covered(*span):
                # One number word beside a number that is whole without it belongs to the sentence.
                lone = _LONE_NUMBER_WORD.search(text[slice(*span)]) if kind in ("card", "phone") else None
                if not lone or not is_covered(span[0] + (lone.end() if lone.start() == 0 else 0),
                                              span[1] if lone.start() == 0 else span[0] + lone.start()):
                    found.append((span[0], rank, span[1], kind, True))
    return sorted(found)


def redact(text: str) -> str:
    """``text`` with every identifier replaced by its kind, such as ``[EMAIL]``.
    Of overlapping identifiers, the first names the whole stretch."""
    parts, done = [], 0
    for a, _, b, kind, _ in find_identifiers(text):
        if a >= done:
            parts += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join([*parts, text[done:]])


def identifier_spans(text: Column) -> Column:
    """The identifiers of a text column as an array of ``(start, rank, end, kind,
    disguised)``: code points, end exclusive, sorted; empty for null and empty texts."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("start", "rank", "end", "kind", "disguised")
        return texts.map(lambda t: [dict(zip(names, s, strict=True)) for s in find_identifiers(t or "")])

    return spans(text)


def redacted(text: Column) -> Column:
    """A text column with every identifier replaced by its kind; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact(t))

    return clean(text)
