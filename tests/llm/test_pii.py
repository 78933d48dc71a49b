"""Personal data: plain identifiers against direct patterns, and disguised ones."""

import random
import re

from clickweave.llm import pii

# All addresses and numbers below are made up for these tests.


def direct(text):
    """The plain patterns, searched in the straightforward way."""
    found = [(m.start(), 0, m.end(), "email") for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d[-1::-2]) + sum(sum(divmod(2 * x, 10)) for x in d[-2::-2])
        if 12 <= len(d) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end(), "card"))
    found += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(found)


def test_plain_identifiers_equal_the_direct_patterns():
    rng = random.Random(2)
    pieces = ["a", "b.c", "@", ".", "-", " ", "1", "25", "256", "+", "(0)", "x@y.z", "4111 1111 1111 1111",
              "10.0.0.1", "é", "\n", "+44 20 7946 0958", "%", "@@", "0007"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert sorted(pii.plain_identifiers(text)) == direct(text), text


def disguised(text):
    return [(text[a:b], kind) for a, _, b, kind, hidden in pii.find_identifiers(text) if hidden]


def test_disguised_identifiers_are_mapped_back_to_the_source():
    assert disguised("write to jo.doe (at) example [dot] org, please") == [("jo.doe (at) example [dot] org", "email")]
    assert disguised("é jo at mail dot example dot com") == [("jo at mail dot example dot com", "email")]
    assert disguised("xx јое@ехample.com yy") == [("јое@ехample.com", "email")]
    assert disguised("call plus four four two zero seven nine four six zero nine five eight now") == [
        ("plus four four two zero seven nine four six zero nine five eight", "phone")]
    assert disguised("４１１１ １１１１ １１１１ １１１１") == [("４１１１ １１１１ １１１１ １１１１", "card")]
    assert pii.redact("jo (at) example.org and a@b.cd") == "[EMAIL] and [EMAIL]"


def test_every_bracket_form_is_undone_without_other_hints():
    for left, right in ("[]", "()", "{}", "<>"):
        for sign in ("at", " at ", "AT"):
            assert pii.redact(f"ask john{left}{sign}{right}example.com") == "ask [EMAIL]"
            assert pii.redact(f"ask john {left}{sign}{right} example.com") == "ask [EMAIL]"
        for sign in (".", " . ", "dot", " dot "):
            dot = left + sign + right
            assert pii.redact(f"ask john@example{dot}com") == "ask [EMAIL]"
            assert pii.redact(f"from 192{dot}168{dot}1{dot}10 on") == "from [IP] on"


def test_a_plain_fragment_does_not_hide_the_whole_identifier():
    text = "to alexander.smith.jоnes@example.com now"  # with a Cyrillic o
    assert [(text[a:b], hidden) for a, _, b, _, hidden in pii.find_identifiers(text)] == [
        ("alexander.smith.jоnes@example.com", True), ("nes@example.com", False)]
    assert pii.redact(text) == "to [EMAIL] now"
    assert pii.redact("to jo@mail.exаmple.com now") == "to [EMAIL] now"  # with a Cyrillic a


def test_written_signs_and_digits_count_wherever_an_identifier_results():
    for text in ("jane at firma dot it", "jane at firma dot co dot uk", "jane dot doe at mail dot firma dot us", "jane at firma [dot] me",
                 "jane@firma dot at", "jane at fіrma dot be"):
        assert pii.redact(f"look at this, {text}, now") == "look at this, [EMAIL], now", text
    assert pii.redact("from 192 dot 168 dot 1 dot 10 on") == pii.redact("from 192 dot one six eight dot 1 dot one zero on") == "from [IP] on"
    assert pii.redact("call +44 20 seven nine four six 0958 now") == pii.redact("call plus 44 20 7946 0958 now") == "call [PHONE] now"
    assert pii.redact("reach me at jo.doe at example dot com") == "reach me at [EMAIL]"
    assert pii.redact("call +44 20 7946 0958 one day") == "call [PHONE] one day"


def test_ordinary_texts_are_left_alone():
    for text in ("", "look at the dot on the map", "one two three four five", "Привет мир, это просто текст.",
                 "meet at noon (at) the dot", "naïve café — ½ ², ünï", "1.2.3 and 999.1.1.1",
                 "they stared at the dot in the middle", "see it at example.com", "we stayed at home.It was one of two"):
        assert pii.find_identifiers(text) == []
        assert pii.redact(text) == text


def test_very_long_runs_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "@" * 300_000, "a@b.c " * 50_000, "one " * 100_000, "a dot " * 100_000, "a at b dot " * 50_000, "+1" + " " * 300_000):
        assert isinstance(pii.redact(text), str)


def test_columns(spark):
    rows = spark.createDataFrame([(1, "a@b.cd"), (2, None), (3, "")], "id int, text string")
    got = rows.select(pii.identifier_spans(rows.text).alias("s"), pii.redacted(rows.text).alias("r")).collect()
    assert [(len(x.s), x.r) for x in got] == [(1, "[EMAIL]"), (0, None), (0, "")]
    assert rows.limit(0).select(pii.redacted(rows.text)).count() == 0
