"""Chat formatting: exact round trips, merged turns and the loss mask."""

import hashlib

from pyspark.sql import functions as F

from clickweave.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# All turns below are made up for these tests.
TURNS = [
    (1, 1, "assistant", "answer </s> with <\\s> and [\\/INST]", "x"),
    (1, 0, "user", "question [INST] one\n[TURN]", "x"),
    (2, 0, "user", "first", None),
    (2, 1, "user", "second", None),
    (2, 2, "assistant", "ünï 😀", None),
    (2, 3, "assistant", "", None),
    (2, 3, "assistant", "", None),
    (3, 0, None, None, None),
    (4, 5, "tool\nname %", "<s", None),
    (4, None, "assistant", ">early", None),
    (None, 1, "user", "no id", None),
]


def expected_turns(rows):
    out = {}
    for conv, turn, role, text, _ in rows:
        out.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: [(r, t) for _, r, t in sorted(v)] for c, v in out.items()}


def test_turns_are_read_back_exactly(spark):
    out = chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in
           out.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == expected_turns(TURNS)


def test_neighbouring_turns_of_one_role_share_a_block(spark):
    out = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert out[2].formatted == "[INST]user\nfirst[TURN]second[/INST]<s>assistant\nünï 😀[TURN][TURN]</s>"
    assert [out[2].formatted[s.start:s.end] for s in out[2].loss_spans] == ["ünï 😀", "", ""]


def test_digests_match_plain_python(spark):
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    for conv, turns in expected_turns(TURNS).items():
        learned = "".join(t for r, t in turns if r == "assistant")
        r = rows[conv]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_a_long_conversation_and_an_empty_table(spark):
    n = 3000
    many = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role",
                                     "cast(id as string) text")
    row = chat.conversation_digests(many).first()
    assert row.n_turns == n
    assert row.loss_chars == sum(len(str(i)) for i in range(n) if i % 3)
    assert chat.conversation_digests(many.limit(0)).count() == 0
