"""Running aggregates over a stream that continue where they left off after a restart.

One output row per input row, with aggregates "so far" per key or over all
rows: counts, sums, maxima, minima, and the row holding an extreme (a max or
min of a struct). Each micro-batch computes the aggregates inside the batch
with the bucketed plan of :mod:`clickweave.plans.ordered`, which starts from
the per-key values carried from earlier batches; the carried values are written
per batch id, so a restarted or replayed batch reads the values of the batch
before it and gives the same rows again. Rows of one micro-batch must come
after those of earlier micro-batches in arrival order.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from clickweave.plans.ordered import Agg, bucket_width, floor_bucket, running
from clickweave.streaming.sinks import write_batch
from clickweave.streaming.timers import BatchState

# Key of the carried value of an aggregate over all rows: one state row.
_ALL = "_all"


def running_handler(state_root: str, out: str, aggs: dict[str, tuple[Agg, list[str]]], order: str = "seq"
                    ) -> Callable[[DataFrame, int], None]:
    """``aggs`` maps an output column to its running aggregate and the keys it
    runs per (an empty list runs over all rows). Returns a ``foreachBatch``
    handler writing each micro-batch's rows with those columns."""
    st = BatchState(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        width = bucket_width(batch, order)
        rows = batch
        schemas, before = {}, {}
        for name, (agg, keys) in aggs.items():
            plan = functools.partial(running, rows, [order], {name: agg}, [floor_bucket(order, width)], keys)
            key_fields = [rows.schema[k] for k in keys] or [StructField(_ALL, LongType())]
            schemas[name] = StructType([*key_fields, StructField("_v", plan().schema[name].dataType)])
            before[name] = st.latest(spark, f"carry_{name}", batch_id, schemas[name], keys or [_ALL])
            rows = plan(before=before[name].withColumnRenamed("_v", name))
        rows = rows.persist()
        write_batch(rows, out, batch_id)
        for name, (agg, keys) in aggs.items():
            join_keys = keys or [_ALL]
            last = rows.withColumn(_ALL, F.lit(0).cast("bigint")).groupBy(*join_keys).agg(F.max_by(name, order).alias("_v"))
            st.change(last, before[name], f"carry_{name}", batch_id, join_keys)
        st.write_max(spark, None, batch_id)  # marks the batch's state as complete
        rows.unpersist()

    return handle


def running_count_handler(state_root: str, out: str, counts: dict[str, list[str]], order: str = "seq"
                          ) -> Callable[[DataFrame, int], None]:
    """Running counts per key (an empty key list counts all rows)."""
    return running_handler(state_root, out, {n: (Agg("count", F.lit(1)), k) for n, k in counts.items()}, order)


def last_n_handler(state_root: str, out: str, n_last: int, every: int, key: str = "user", value: str = "url",
                   order: str = "seq") -> Callable[[DataFrame, int], None]:
    """On every ``every``-th row of a key, summarise its last ``n_last`` rows,
    also when they span micro-batches: each key's rank so far and its last
    ``n_last - 1`` rows are carried per batch id. Writes ``key, end_seq,
    first_seq, cnt, distinct_values`` per firing."""
    st = BatchState(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(key).isNotNull()).select(order, key, value)
        key_type = rows.schema[key].dataType
        recent = ArrayType(StructType([rows.schema[order], rows.schema[value], StructField("_r", LongType())]))
        schema = StructType([rows.schema[key], StructField("_before", LongType()), StructField("_recent", recent)])
        before = st.latest(spark, "last", batch_id, schema, [key])
        known = before.join(rows.select(key).distinct(), key, "left_semi").persist()
        totals, tail = known.select(key, "_before"), known.select(key, F.inline("_recent"))
        width = bucket_width(rows, order)
        ranked = (running(rows, [order], {"_r": Agg("count", F.lit(1))}, [floor_bucket(order, width)], [key])
                  .join(totals, key, "left")
                  .withColumn("_r", F.col("_r") + F.coalesce(F.col("_before"), F.lit(0))).drop("_before"))
        every_row = ranked.unionByName(tail).join(totals, key, "left").withColumn(
            "_before", F.coalesce(F.col("_before"), F.lit(0))).persist()
        fires = F.filter(F.sequence(F.col("_r"), F.col("_r") + F.lit(n_last - 1)),
                         lambda m: (m % every == 0) & (m > F.col("_before")))
        g = (every_row.select(key, order, value, "_r", F.explode(fires).alias("_m"))
             .groupBy(key, "_m").agg(F.max("_r").alias("_top"), F.max(order).alias("end_seq"),
                                     F.min(order).alias("first_seq"), F.count(F.lit(1)).alias("cnt"),
                                     F.size(F.collect_set(value)).cast("bigint").alias("distinct_values")))
        write_batch(g.where(F.col("_top") == F.col("_m")).drop("_top", "_m"), out, batch_id)
        new_totals = every_row.groupBy(key).agg(F.max("_r").alias("_last"))
        keep = every_row.join(new_totals, key).where(F.col("_r") > F.col("_last") - F.lit(n_last - 1))
        st.change(keep.groupBy(key).agg(F.max("_last").alias("_before"), F.collect_list(F.struct(order, value, "_r")).alias("_recent")),
                  before, "last", batch_id, [key])
        st.write_max(spark, None, batch_id)  # marks the batch's state as complete
        every_row.unpersist()
        known.unpersist()

    return handle
