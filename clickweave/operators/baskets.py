"""Items that occur together in the baskets of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.joins import PAIRS_PER_TASK, with_shares
from clickweave.session import materialize


def bought_together(purchases: DataFrame, user: str = "user_id", item: str = "product",
                    pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For every two items of one user's purchases, the users who bought both.

    Returns ``product_a, product_b`` (the smaller name first), ``buyers`` of both, ``buyers_a``
    and ``buyers_b`` of each, and ``lift``: how often both are bought by one user, compared with
    buyers who choose independently. Repeated purchases count once; rows with a null user or
    item are left out. The pairs of a very large basket are made by several tasks.
    """
    baskets = materialize(purchases.where(F.col(user).isNotNull() & F.col(item).isNotNull())
                          .select(F.col(user).alias("user"), F.col(item).alias("item")).distinct(), "baskets")
    users = baskets.agg(F.count_distinct("user")).first()[0]
    dealt, repeated = with_shares(baskets, baskets, "user", pairs_per_task)
    a = dealt.select("user", F.col("item").alias("product_a"), F.pmod(F.xxhash64("item"), "_shares").alias("share"))
    b = repeated.select("user", F.col("item").alias("product_b"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_shares") - 1)).alias("share"))
    both = (a.join(b, ["user", "share"]).where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count("*").alias("buyers")))
    each = baskets.groupBy("item").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        both = both.join(each.select(F.col("item").alias(f"product_{side}"), F.col("n").alias(f"buyers_{side}")), f"product_{side}")
    chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return both.select("product_a", "product_b", "buyers", "buyers_a", "buyers_b",
                       (F.col("buyers") * F.lit(users) / chance).alias("lift"))
