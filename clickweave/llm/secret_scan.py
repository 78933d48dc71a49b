"""Finding secrets in every version of a set of files, each content scanned once.

Contents are addressed by their SHA-256. A ledger remembers which rule versions
each content has been scanned with and what they found, so a later run scans
only new contents, or old ones with new rules. Findings are joined back to every
path that holds the content. Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweave.llm.arrays import running_totals

LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<start:bigint,end:bigint,rule:string>>"
#: What a scan returns: the same with the rule's place among the rules, by which equal starts are sorted, and its kind.
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A pattern (Java syntax, never matching nothing) whose matches count when
    ``group`` has at least ``min_chars`` characters. Change ``version`` with the
    pattern: the ledger then scans every content again with this rule."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_chars=8),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)


def rule_spans(text: Column, rule: Rule) -> Column:
    """The spans of a rule's matches in ``text``: code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so running
    totals of their lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
    matches = F.arrays_zip(running_totals(steps).alias("end"), found.alias("match"), checked.alias("checked"))
    spans = F.transform(
        F.filter(matches, lambda m: F.length(m["checked"]) >= rule.min_chars),
        lambda m: F.struct((m["end"] - F.length(m["match"])).alias("start"), m["end"].alias("end"), F.lit(rule.key).alias("rule")))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(spans_type()))


def spans_type() -> str:
    return LEDGER_SCHEMA.split("spans ")[1]


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the (content, rule version) pairs not yet in ``ledger``.

    ``versions`` has ``blob`` (the content's address) and ``content``. Equal
    contents are reduced to one before and after the shuffle, so a content with
    a third of all paths costs one scan and one row per task.
    """
    keys = F.array(*[F.lit(r.key) for r in rules])
    seen = (ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
    blobs = versions.groupBy("blob").agg(F.first("content").alias("content"))
    todo = (blobs.join(seen, "blob", "left")
            .withColumn("todo", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("todo") > 0))
    none = F.array().cast(spans_type())
    spans = [F.when(F.array_contains("todo", r.key), rule_spans(F.col("content"), r)).otherwise(none)
             for r in rules]
    return todo.select("blob", F.col("todo").alias("rules"), F.concat(*spans).alias("spans"))


def scan_history(versions: DataFrame, ledger_path: str, path: str = "path", content: str = "content",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` with the secrets in its content, as ``spans``.

    ``ledger_path`` is a folder that all executors reach; it is created when
    missing and gains the pairs scanned by this call. Returns ``path`` and
    ``spans`` (sorted by start, then rule order; empty when nothing is found),
    one row per input row. A null content counts as empty. Other columns are
    ignored, whatever their names.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(content), F.lit(""))
    addressed = versions.select(F.col(path).alias("path"), F.sha2(text, 256).alias("blob"), text.alias("content"))
    # An append of no rows creates the ledger on the first run.
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(LEDGER_SCHEMA)]
    spark.range(0).select(*none).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    scan_unseen(addressed, ledger, rules).write.mode("append").parquet(ledger_path)

    keys = [r.key for r in rules]
    current = F.array(*[F.lit(k) for k in keys])
    # A write that was repeated after a failure may have left rows twice.
    found = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
             .where((F.size("spans") > 0) & F.arrays_overlap("rules", current))
             .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans")))
    spans = F.transform(F.filter("spans", lambda s: s["rule"].isin(keys)), lambda s: F.struct(
        s["start"].alias("start"), (F.array_position(current, s["rule"]) - 1).cast("int").alias("rank"), s["end"].alias("end"),
        F.substring_index(s["rule"], "@", 1).alias("kind")))
    return (addressed.select("path", "blob").join(found, "blob", "left")
            .select(F.col("path").alias(path), F.array_sort(F.coalesce(spans, F.array().cast(SPANS))).alias("spans")))


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
