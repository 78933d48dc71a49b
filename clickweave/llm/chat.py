"""Formatting conversations as training text, with a mask over what is learned.

A conversation's turns are collected, sorted and joined with Spark expressions
alone. The template writes neighbouring turns of one role as one block::

    [INST]user\\nfirst question[TURN]second question[/INST]<s>assistant\\nanswer</s>

``<s>`` blocks hold the roles that are learned. The role name is URL-encoded, and
a control string inside a text gets a backslash after its first bracket, so the
output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.arrays import running_totals

LEARNED_ROLES = ("assistant",)
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|TURN\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|TURN\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into each control string, escaped ones included."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, an array of
    ``(start, end)`` code points, one span per learned turn and end exclusive.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Null roles and texts count as empty, null turn numbers come first,
    and rows that share a turn number follow each other by role, then text.
    Repeated rows stay. Rows with a null ``conv_id`` form one conversation.
    One conversation has to fit into one cell of a row (2 GB).
    """
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("t"))
    t = F.col("t")

    def piece(x: Column, i: Column) -> Column:
        is_learned = x["role"].isin(*learned)
        first = (i == 0) | (F.get(t, i - 1)["role"] != x["role"])
        last = (i == F.size(t) - 1) | (F.get(t, i + 1)["role"] != x["role"])
        head = F.concat(F.when(is_learned, "<s>").otherwise("[INST]"), F.url_encode(x["role"]), F.lit("\n"))
        return F.struct(
            F.when(first, head).otherwise("[TURN]").alias("head"),
            escape(x["text"]).alias("text"),
            F.when(~last, "").when(is_learned, "</s>").otherwise("[/INST]").alias("tail"),
            is_learned.alias("learned"))

    pieces = rows.select("conv_id", F.transform("t", piece).alias("p"))
    ends = pieces.withColumn("ends", running_totals(F.transform("p", lambda p: (
        F.length(p["head"]) + F.length(p["text"]) + F.length(p["tail"])).cast("bigint"))))
    spans = F.transform(
        F.filter(F.arrays_zip("p", "ends"), lambda z: z["p"]["learned"]),
        lambda z: F.struct(
            (z["ends"] - F.length(z["p"]["tail"]) - F.length(z["p"]["text"])).alias("start"),
            (z["ends"] - F.length(z["p"]["tail"])).alias("end")))
    return ends.select(
        "conv_id",
        F.array_join(F.transform("p", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``."""
    blocks = F.filter(F.split(formatted, r"\[/INST\]|</s>", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        body = F.regexp_replace(block, r"^(\[INST\]|<s>)", "")
        line = F.locate("\n", body)
        role = F.url_decode(F.substring(body, F.lit(1), line - 1))
        texts = F.split(F.substring(body, line + 1, F.length(body)), r"\[TURN\]", -1)
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The learned texts of a formatted conversation, in order."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check sums of every formatted conversation, computed from the output alone."""
    out = format_conversations(turns)
    read = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                      F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
