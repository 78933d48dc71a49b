"""Top-N per group and text reports of rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and add ``rank``.

    ``order`` must be total within a group so ranks are unique. Spark plans a
    filter on ``row_number`` as a group limit on both sides of the shuffle, so
    each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= n)


def top_by_count(counts: DataFrame, group: Sequence[str], item: str, n: int) -> DataFrame:
    """Rank items by ``cnt`` descending, then item ascending in code-point order."""
    return top_n(counts, group, [F.desc("cnt"), F.asc(item)], n)


def ranking_report(ranked: DataFrame, group: Sequence[str], item: str) -> DataFrame:
    """One row per group: the ranked items, their counts and a text report of
    lines ``No. R url: U count: C`` joined by newlines."""
    entries = F.sort_array(F.collect_list(F.struct("rank", F.col(item).alias("item"), "cnt")))
    g = ranked.groupBy(*group).agg(entries.alias("_e"))
    lines = F.transform("_e", lambda e: F.concat(
        F.lit("No. "), e["rank"].cast("string"), F.lit(" url: "), F.coalesce(e["item"], F.lit("null")),
        F.lit(" count: "), e["cnt"].cast("string")))
    return g.select(*group, F.transform("_e", lambda e: e["item"]).alias("urls"),
                    F.transform("_e", lambda e: e["cnt"]).alias("counts"),
                    F.array_join(lines, "\n").alias("report"))
