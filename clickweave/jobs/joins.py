"""Jobs joining the two keyed tag streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import joins
from clickweave.sources.tables import read_table


def join_two_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Every left tag paired with every right tag of the same key."""
    left, right = joins.split_sides(read_table(spark, folder, "tag_stream"))
    return joins.join_two_streams(left, right)


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each view or click with the latest earlier impression of its key, and how long ago that was."""
    impressions, responses = joins.split_sides(read_table(spark, folder, "tag_stream").select("seq", "side", "key", "tag", "ts_ms"))
    credited = joins.last_touch(impressions, responses)
    return credited.select("seq", "key", "tag", "ts_ms", F.col("touch_seq").alias("impression_seq"),
                           (F.col("ts_ms") - F.col("touch_ts")).alias("delay_ms"))
