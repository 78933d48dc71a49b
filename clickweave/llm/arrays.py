"""Array expressions that Spark lacks, built from its higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def _totals(values: Column, first: Column) -> Column:
    """The running totals of ``values``, starting from ``first``."""
    start = F.struct(first.alias("sum"), F.array().cast("array<bigint>").alias("all"))

    def add(acc: Column, x: Column) -> Column:
        total = acc["sum"] + x
        return F.struct(total.alias("sum"), F.concat(acc["all"], F.array(total)).alias("all"))

    return F.aggregate(values, start, add, lambda acc: acc["all"])


def running_totals(values: Column) -> Column:
    """For an array of bigints, the array of its inclusive running totals.

    Appending to an array copies it, so the totals are formed in blocks: the
    cost stays near linear for arrays of a million entries. An empty array
    gives an empty array.
    """
    n_blocks = F.ceil(F.size(values) / F.lit(_BLOCK)).cast("int")
    numbers = F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(numbers, lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda a, x: a + x))
    before = F.transform(F.arrays_zip(_totals(sums, F.lit(0).cast("bigint")).alias("to"), sums.alias("own")),
                         lambda z: z["to"] - z["own"])
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("values"), before.alias("first")),
                                 lambda z: _totals(z["values"], z["first"])))
