"""Row-wise projections, filters, fan-outs and routing of click rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.render import click_sentence, event_line
from clickweave.functions.urls import path_segments

#: Rows that one writer gets unless the caller sets the number of writers.
ROWS_PER_WRITER = 1_000_000


def project_fields(clicks: DataFrame) -> DataFrame:
    """Each click reduced to user, url and a constant one for later counting."""
    return clicks.select("seq", "user", "url", F.lit(1).cast("bigint").alias("one"))


def filter_equals(clicks: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (a null never does).
    A literal comparison, so it reaches the Parquet reader as a pushed filter."""
    return clicks.where(F.col(column) == F.lit(value))


def explode_positions(df: DataFrame, keys: list[str], values: Column, name: str = "value") -> DataFrame:
    """One row per element of the array ``values``: ``keys, pos, <name>``."""
    return df.select(*keys, F.posexplode(values).alias("pos", name)).withColumn("pos", F.col("pos").cast("bigint"))


def explode_fields(clicks: DataFrame) -> DataFrame:
    """Three text rows per click: user, url and event time in ms."""
    arr = F.array(F.col("user"), F.col("url"), F.col("ts_ms").cast("string"))
    return explode_positions(clicks, ["seq"], arr)


def explode_conditional(clicks: DataFrame, user_a: str, user_b: str) -> DataFrame:
    """The url for clicks of ``user_a``, all three fields for ``user_b``,
    nothing for anyone else (null users included)."""
    arr = (F.when(F.col("user") == F.lit(user_a), F.array(F.col("url")))
           .when(F.col("user") == F.lit(user_b),
                 F.array(F.col("user"), F.col("url"), F.col("ts_ms").cast("string")))
           .otherwise(F.array().cast("array<string>")))
    return explode_positions(clicks, ["seq"], arr)


def multi_emit(clicks: DataFrame, user_a: str, user_b: str) -> DataFrame:
    """Zero to two extra lines per click by user, then the rendered click.

    ``user_a`` gives ``"<user> clicks <url>"``, ``user_b`` its name twice.
    """
    u = F.coalesce(F.col("user"), F.lit("null"))
    extra = (F.when(F.col("user") == F.lit(user_a),
                    F.array(F.concat(u, F.lit(" clicks "), F.coalesce(F.col("url"), F.lit("null")))))
             .when(F.col("user") == F.lit(user_b), F.array(u, u))
             .otherwise(F.array().cast("array<string>")))
    lines = F.concat(extra, F.array(event_line(F.col("user"), F.col("url"), F.col("ts_ms"))))
    return explode_positions(clicks, ["seq"], lines, "line")


def route(clicks: DataFrame, user_a: str, user_b: str) -> DataFrame:
    """Route label per click: ``a`` for ``user_a``, else ``b`` for ``user_b``,
    else ``main``; the first match wins and a null user goes to main."""
    r = (F.when(F.col("user") == F.lit(user_a), F.lit("a"))
         .when(F.col("user") == F.lit(user_b), F.lit("b")).otherwise(F.lit("main")))
    return clicks.withColumn("route", r)


def split_by_filter(clicks: DataFrame, user_a: str, user_b: str) -> dict[str, DataFrame]:
    """Three outputs from three independent predicates: ``a`` (user A), ``b``
    (user B) and ``neither`` (a non-null user that is neither)."""
    user = F.col("user")
    return {
        "a": clicks.where(user == F.lit(user_a)),
        "b": clicks.where(user == F.lit(user_b)),
        "neither": clicks.where(user.isNotNull() & (user != F.lit(user_a)) & (user != F.lit(user_b))),
    }


def split_labels(clicks: DataFrame, user_a: str, user_b: str) -> DataFrame:
    """The outputs of :func:`split_by_filter` as one ``(seq, output)`` table,
    computed in a single pass (the three predicates are disjoint)."""
    user = F.col("user")
    out = (F.when(user == F.lit(user_a), F.lit("a")).when(user == F.lit(user_b), F.lit("b"))
           .when(user.isNotNull(), F.lit("neither")))
    return clicks.select("seq", out.alias("output")).where(F.col("output").isNotNull())


def repartition_evenly(df: DataFrame, n: int | None = None) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions; contents unchanged.

    Without ``n`` there are as many as it takes for a million rows each, and at least four."""
    return df.repartition(n or max(4, math.ceil(df.count() / ROWS_PER_WRITER)))


def url_segments(clicks: DataFrame) -> DataFrame:
    """One row per non-empty path segment: ``seq, pos, segment``."""
    return explode_positions(clicks.where(F.col("url").isNotNull()), ["seq"], path_segments(F.col("url")), "segment")


def url_length(clicks: DataFrame) -> DataFrame:
    """URL length in Unicode code points."""
    return clicks.select("seq", F.char_length("url").cast("int").alias("url_length"))


def describe_click(clicks: DataFrame) -> DataFrame:
    return clicks.select("seq", click_sentence(F.col("user"), F.col("ts_ms"), F.col("url")).alias("line"))


def render_clicks(clicks: DataFrame) -> DataFrame:
    """Each click as an ``Event{...}`` line with its UTC arrival hour bucket."""
    from clickweave.functions.render import utc_hour_bucket
    return clicks.select("seq", event_line(F.col("user"), F.col("url"), F.col("ts_ms")).alias("line"),
                         utc_hour_bucket(F.col("ingest_time")).alias("bucket"))


def url_segment_count(clicks: DataFrame) -> DataFrame:
    """Occurrences of each path segment, and the clicks containing it.

    One explode; a segment's first position in its URL marks the click once,
    so both counts come from one aggregation with partial combining.
    """
    segs = clicks.where(F.col("url").isNotNull()).select(path_segments(F.col("url")).alias("_s"))
    ex = segs.select(F.posexplode("_s").alias("_p", "segment"), "_s")
    first = (F.array_position("_s", F.col("segment")) - 1 == F.col("_p")).cast("bigint")
    return ex.groupBy("segment").agg(F.count(F.lit(1)).alias("cnt"), F.sum(first).alias("clicks"))
