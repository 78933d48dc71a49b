"""Document quality by a sparse ensemble of rules that run as Spark expressions.

Small decision trees over text statistics propose rules: each path from a root to a
node is a conjunction of comparisons. A logistic regression with a lasso penalty
weighs the rules and drops most. The rest become one column expression, so scoring
needs neither a model on the executors nor Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize

MIN_SCORE = 0.7
#: Labelled documents that a model is fitted on, at most; chosen by a hash of their id.
MAX_LABELS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def is_held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the quarter kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def statistics(text: Column) -> dict[str, Column]:
    """What rules can refer to. A null text counts as empty; an empty one has zero everywhere."""
    t = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(t), F.lit(1))
    words = F.split(F.trim(t), r"\s+")
    n_words = F.greatest(F.size(words), F.lit(1))
    lines = F.split(t, "\n")
    repeats = F.size(F.filter(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: a == b), lambda same: same))

    def share(pattern: str) -> Column:
        """The share of characters left when all others are removed."""
        return F.length(F.regexp_replace(t, pattern, "")) / chars

    return {
        "symbols": share(r"[\p{L}\p{M}\p{N}\s]+"),
        "capitals": share(r"[^\p{Lu}]+"),
        "digits": share(r"[^0-9]+"),
        "word_length": F.length(t) / n_words,
        "distinct_words": F.when(t == "", 0.0).otherwise(F.size(F.array_distinct(words)) / n_words),
        "repeated_words": repeats / n_words,
        "distinct_lines": F.when(t == "", 0.0).otherwise(F.size(F.array_distinct(lines)) / F.size(lines)),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons ``(statistic, "<=" or ">", value)``."""

    conditions: frozenset[tuple[str, str, float]]

    def holds(self) -> Column:
        found = F.lit(True)
        for name, side, value in sorted(self.conditions):
            found = found & (F.col(name) <= value if side == "<=" else F.col(name) > value)
        return found


def rules_of(description: str, names: list[str]) -> list[Rule]:
    """The distinct rules in a tree ensemble's printed form: one per node below a root."""
    path: list[tuple[str, str, float]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        m = _CONDITION.match(line)
        if m:
            depth = len(m[1]) - 4  # trees are indented by four
            path[depth:] = [(names[int(m[2])], m[3], float(m[4]))]
            rules[Rule(frozenset(path))] = None
    return list(rules)


@dataclass(frozen=True)
class RuleModel:
    """An intercept and the weighted rules that the lasso kept."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, documents: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """``documents`` with a score from 0 to 1 as ``into``, in place of any column of that name."""
        own = {f"_statistic_{k}": v for k, v in statistics(F.col(text)).items()}
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            named = Rule(frozenset((f"_statistic_{n}", side, value) for n, side, value in rule.conditions))
            total = total + F.when(named.holds(), weight).otherwise(0.0)
        return documents.withColumns(own).withColumn(into, 1 / (1 + F.exp(-total))).drop(*own)

    def accepted(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """The rows of ``documents`` that score ``MIN_SCORE`` or more; columns stay."""
        scored = self.score(documents, text, into="_quality")
        # A filter on the score itself would compute the text's statistics anew for every rule that uses them;
        # Spark doesn't move a filter below an exploded column.
        return (scored.withColumn("_quality", F.explode(F.array("_quality")))
                .where(F.col("_quality") >= MIN_SCORE).drop("_quality"))


def fit(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 7) -> RuleModel:
    """Learn ``quality`` (1 good, 0 bad) of ``labels`` from the texts of ``documents``.

    Both have ``doc_id``; labels without an id or a quality are ignored. Without
    two kinds of labels, the model scores every document with their share of
    good ones, or 1 if there are none.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").alias("_label"))
    n = usable.count()
    if n > max_labels:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < max_labels)
    # At most max_labels pairs of numbers, so the documents stay where they are.
    texts = documents.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
    stats = statistics(F.col("text"))
    rows = materialize(texts.select(F.col("_label").cast("double").alias("label"),
                                    *[c.cast("double").alias(k) for k, c in stats.items()]), "quality-sample").repartition(4)
    good = rows.agg(F.avg("label")).first()[0]
    if good is None or good in (0.0, 1.0):
        p = min(max(1.0 if good is None else good, 1e-6), 1 - 1e-6)
        return RuleModel(float(_logit(p)), ())
    vectors = VectorAssembler(inputCols=list(stats), outputCol="features").transform(rows).select("label", "features", *stats)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=seed,
                                    featureSubsetStrategy="onethird").fit(vectors)
    rules = rules_of(forest.toDebugString, list(stats))
    held = rows.select("label", *[r.holds().cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    binary = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(
        binary.select("label", "features").cache())
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleModel(float(lasso.intercept), tuple(weights))


def _logit(p: float) -> float:
    return math.log(p / (1 - p))
