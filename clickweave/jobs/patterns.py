"""Jobs detecting two-step behaviour patterns against the published rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import baskets, patterns
from clickweave.sources.tables import behaviors, read_table

TEN_SECONDS = 10_000


def pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive behaviours of a user equal to any published pattern."""
    m = patterns.match_any(behaviors(spark, folder, "behavior", "ts"), read_table(spark, folder, "behavior_rules"))
    return m.select("user_id", "first_seq", "second_seq", "action1", "action2")


def pattern_match_latest_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive behaviours equal to the single pattern in force at the second step."""
    return patterns.match_latest_rule(behaviors(spark, folder, "behavior", "ts"), read_table(spark, folder, "behavior_rules"))


def pattern_counts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and distinct users per pattern and 10 s window of the second step."""
    m = patterns.match_any(behaviors(spark, folder, "behavior", "ts"), read_table(spark, folder, "behavior_rules"))
    return patterns.pattern_counts(m, TEN_SECONDS)


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the users who viewed it, then put it into the cart, then bought it.

    Only each user's earliest qualifying time matters at every step, so redelivered
    copies do no harm and each step aggregates before it joins.
    """
    pair = ["product", "user_id"]
    rows = read_table(spark, folder, "behaviors").where("product IS NOT NULL").select(*pair, "behavior", "ts")

    def first(behavior: str, name: str, after: DataFrame | None = None) -> DataFrame:
        found = rows.where(F.col("behavior") == behavior)
        if after is not None:
            found = found.join(after, pair).where(F.col("ts") >= F.col(after.columns[-1]))
        return found.groupBy(*pair).agg(F.min("ts").alias(name))

    viewed = first("pv", "viewed")
    carted = first("cart", "carted", viewed)
    bought = first("buy", "bought", carted)
    users = viewed.join(carted, pair, "left").join(bought, pair, "left")
    return (users.groupBy("product").agg(F.count("viewed").alias("viewers"), F.count("carted").alias("carters"),
                                         F.count("bought").alias("buyers"))
            .withColumn("conversion", F.col("buyers").cast("double") / F.col("viewers")))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every two products bought by the same users, how many bought both, and how far that exceeds chance."""
    return baskets.bought_together(read_table(spark, folder, "behaviors").where("behavior = 'buy'"))
