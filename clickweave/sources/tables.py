"""Reading the clickstream tables of a folder and removing redelivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(folder, name))


CLICK = ("seq", "user", "url", "ts_ms")


def clicks(spark: SparkSession, folder: str, *non_null: str, columns: tuple[str, ...] = CLICK) -> DataFrame:
    """``columns`` of ``click_log``, one row per distinct ``seq``, optionally only
    rows where the ``non_null`` columns are set.

    Redelivered copies are exact, so distinct rows are distinct clicks as long as
    ``seq`` is among the columns, and Spark removes them by hashing, unsorted.
    """
    raw = read_table(spark, folder, "click_log")
    for c in non_null:
        raw = raw.where(F.col(c).isNotNull())
    return raw.select(*columns).distinct()


def behaviors(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``seq``, ``user_id`` and ``columns`` of ``behaviors``, one row per distinct ``seq``."""
    return read_table(spark, folder, "behaviors").select("seq", "user_id", *columns).distinct()


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """``feed_records`` without redelivered copies, which are exact."""
    return read_table(spark, folder, "feed_records").select(
        "topic", "partition", "offset", "timestamp", "key", "value").distinct()
