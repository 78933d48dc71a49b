"""Order-dependent computations without a single-partition window.

Running aggregates ("after every row, the count so far") and as-of lookups
("the first record at or after this value") are naturally written as one
window over all rows in arrival order. On a large input that window runs in a
single task, and a per-key window runs a hot key in a single task. Both plans
here split the order into contiguous *buckets* instead:

1. every row gets a bucket, a function of its order columns that never
   decreases along the order (for example ``seq div width``);
2. a window partitioned by ``(keys, bucket)`` computes the part of the answer
   that lies inside the row's own bucket;
3. a small per-``(keys, bucket)`` summary is accumulated over earlier (or
   later) buckets and joined back as a carry.

Work per task is bounded by the bucket size, whatever the key skew; only the
summary tables (one row per non-empty bucket) are ordered as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound of rows per bucket on a large input.
MAX_BUCKET_ROWS = 1 << 20
# Rows per bucket where most rows need only what is known of their bucket.
FINE_BUCKET_ROWS = 1 << 14
# Lower bound of buckets per core, so that small inputs still spread out.
BUCKETS_PER_CORE = 4


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_width(df: DataFrame, col: str | Column, rows_per_bucket: int | None = None) -> int:
    """A bucket width over ``col`` that gives buckets of bounded row count.

    The span is measured between the 0.1% and 99.9% quantiles, so that a few
    outliers (an unset clock at 0, say) do not stretch the buckets; outliers
    simply fall into buckets of their own. One aggregation job over one column.
    """
    c = _as_col(col)
    row = df.agg(F.count(c).alias("n"),
                 F.percentile_approx(c, [0.001, 0.999], 1000).alias("q")).first()
    n, q = row["n"], row["q"]
    if not n or q is None or q[0] is None:
        return 1
    if rows_per_bucket is None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_bucket = min(MAX_BUCKET_ROWS, max(1, n // (BUCKETS_PER_CORE * cores)))
    buckets = max(1, math.ceil(n / rows_per_bucket))
    span = max(1, int(q[1]) - int(q[0]) + 1)
    return max(1, math.ceil(span / buckets))


def bucket_widths(df: DataFrame, cols: Sequence[str], rows_per_bucket: int | None = None) -> list[int]:
    """:func:`bucket_width` for several columns in one aggregation job."""
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.percentile_approx(c, [0.001, 0.999], 1000).alias(f"q{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).first()
    n = row["n"]
    if not n:
        return [1] * len(cols)
    if rows_per_bucket is None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        rows_per_bucket = min(MAX_BUCKET_ROWS, max(1, n // (BUCKETS_PER_CORE * cores)))
    buckets = max(1, math.ceil(n / rows_per_bucket))
    out = []
    for i in range(len(cols)):
        q = row[f"q{i}"]
        if q is None or q[0] is None:
            out.append(1)
            continue
        out.append(max(1, math.ceil(max(1, int(q[1]) - int(q[0]) + 1) / buckets)))
    return out


def floor_bucket(col: str | Column, width: int) -> Column:
    """``floor(col / width)``, a bucket that never decreases along ``col``."""
    return F.floor(_as_col(col) / F.lit(width)).cast("bigint")


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` is count, sum, max or min of ``expr``.

    ``max`` and ``min`` work on any orderable value, structs included, which is
    how "the row holding the largest value" and "the latest value" are written.
    """

    kind: str
    expr: Column

    def local(self) -> Column:
        return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[self.kind](self.expr)

    def total(self, c: Column) -> Column:
        return {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[self.kind](c)

    def combine(self, carry: Column, local: Column) -> Column:
        if self.kind == "count":
            return F.coalesce(carry, F.lit(0)) + local
        if self.kind == "sum":
            return (F.when(carry.isNull() & local.isNull(), F.lit(None))
                    .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))))
        if self.kind == "max":
            return F.greatest(carry, local)
        return F.least(carry, local)


def running(df: DataFrame, order: Sequence[str | Column], aggs: dict[str, Agg],
            buckets: Sequence[Column], keys: Sequence[str] = (), exclusive: bool = False,
            before: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` along ``order``.

    Each output column holds the aggregate over the rows of the same key that
    come before the row in ``order`` (``exclusive``) or up to and including it.
    ``buckets`` are columns that never decrease along ``order``; the row order
    inside a ``(keys, buckets)`` group must be total. Keys must not be null.
    ``before`` holds, per key, the aggregates over rows that come before all of ``df``.
    """
    keys = list(keys)
    bnames = [f"_bk{i}" for i in range(len(buckets))]
    part = keys + bnames
    base = df.select("*", *[b.alias(n) for b, n in zip(buckets, bnames)])

    frame_end = -1 if exclusive else Window.currentRow
    w = Window.partitionBy(*part).orderBy(*[_as_col(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, frame_end)
    local = base.select("*", *[a.local().over(w).alias(f"_loc_{name}") for name, a in aggs.items()])

    totals = base.groupBy(*part).agg(*[a.local().alias(f"_tot_{name}") for name, a in aggs.items()])
    if before is not None:  # without a bucket, so that they come first
        totals = totals.unionByName(before.select(*keys, *[F.col(name).alias(f"_tot_{name}") for name in aggs]), allowMissingColumns=True)
    wk = Window.partitionBy(*keys).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[a.total(F.col(f"_tot_{name}")).over(wk).alias(f"_car_{name}")
                                   for name, a in aggs.items()])

    joined = local.join(carry, on=part, how="left")
    out = joined.select(*df.columns, *[a.combine(F.col(f"_car_{name}"), F.col(f"_loc_{name}")).alias(name)
                                       for name, a in aggs.items()])
    return out


def split_overtaken(df: DataFrame, order: Sequence[str], newest: dict[str, Column], watermark: Callable[..., Column],
                    limit: Column) -> tuple[DataFrame, DataFrame]:
    """Rows that arrive before a watermark has reached their ``limit``, and the others with that ``watermark``.

    A row meets the ``watermark`` of the largest ``newest`` values of all rows before it in
    ``order``. It must not fall as they grow, and null has reached nothing. So the largest
    values up to a bucket's end clear most of the bucket's rows, which are neither moved nor
    sorted. Only the rest are put in order, with the few values that exceed all earlier buckets.
    """
    bucket = F.coalesce(floor_bucket(order[0], bucket_width(df, order[0], FINE_BUCKET_ROWS)), F.lit(-1 << 62))
    base = df.withColumn("_b", bucket)
    along = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    known = base.groupBy("_b").agg(*[F.max(value).alias(n) for n, value in newest.items()]).select(
        "_b", *[F.max(n).over(before).alias(f"_from_{n}") for n in newest], *[F.max(n).over(along).alias(f"_to_{n}") for n in newest])
    placed = base.join(F.broadcast(known), "_b")

    reached = F.coalesce(watermark(*[F.col(f"_to_{n}") for n in newest]) >= limit, F.lit(False))
    rises = reduce(or_, [F.coalesce(value > F.col(f"_from_{n}"), value.isNotNull()) for n, value in newest.items()])
    inside = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    met = (placed.where(reached | rises)
           .select("_b", *order, *[f"_from_{n}" for n in newest], *[value.alias(f"_own_{n}") for n, value in newest.items()],
                   F.when(reached, F.struct(*df.columns)).alias("_row"))
           .withColumn("watermark", watermark(*[F.greatest(F.col(f"_from_{n}"), F.max(f"_own_{n}").over(inside)) for n in newest]))
           .where("_row IS NOT NULL").select("_row.*", "watermark"))
    late = F.coalesce(F.col("watermark") >= limit, F.lit(False))
    in_time = placed.where(~reached).select(*df.columns).unionByName(met.where(~late).drop("watermark"))
    return in_time, met.where(late)


def asof_next(queries: DataFrame, query_value: Column, records: DataFrame, record_value: str,
              payload: Sequence[str], width: int, strict: bool = False, prefix: str = "") -> DataFrame:
    """For each query row, the record with the smallest value at or after it.

    ``records`` must have unique values in ``record_value``. The found record's
    ``payload`` columns are added to the query rows (named ``prefix + name``,
    null when no record qualifies). With ``strict`` a record must lie strictly
    after the query value. Values are bucketed by ``width``; each bucket is
    scanned once in descending order, and queries past their bucket's last
    record take the first record of the next non-empty bucket.
    """
    q_kind, r_kind = (1, 0) if strict else (0, 1)
    pstruct = F.struct(*[F.col(p) for p in payload])
    qcols = queries.columns
    q = queries.select("*", query_value.cast("bigint").alias("_av"), F.lit(q_kind).alias("_ak"),
                       F.lit(True).alias("_aq"))
    r = records.select(F.col(record_value).cast("bigint").alias("_av"), F.lit(r_kind).alias("_ak"),
                       F.lit(False).alias("_aq"), pstruct.alias("_ap"))
    u = q.unionByName(r, allowMissingColumns=True).withColumn("_ab", floor_bucket("_av", width))

    # Descending scan: the last non-null payload seen so far is the nearest later record.
    w = Window.partitionBy("_ab").orderBy(F.desc("_av"), F.desc("_ak")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = u.select("*", F.last("_ap", ignorenulls=True).over(w).alias("_in")).where("_aq")

    # The first record of the nearest later non-empty bucket, per query bucket.
    firsts = r.withColumn("_ab", floor_bucket("_av", width)).groupBy("_ab").agg(
        F.min(F.struct("_av", "_ap")).alias("_f")).select("_ab", F.col("_f._ap").alias("_nx"), F.lit(0).alias("_bk"))
    qb = scanned.where(F.col("_in").isNull()).select("_ab").distinct().select(
        "_ab", F.lit(None).cast(firsts.schema["_nx"].dataType).alias("_nx"), F.lit(1).alias("_bk"))
    wb = Window.orderBy(F.desc("_ab"), F.desc("_bk")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = (firsts.unionByName(qb).select("_ab", "_bk", F.last("_nx", ignorenulls=True).over(wb).alias("_nb"))
           .where("_bk = 1").drop("_bk"))

    res = scanned.join(nxt, on="_ab", how="left")
    found = F.coalesce(F.col("_in"), F.col("_nb"))
    return res.select(*qcols, *[found[p].alias(prefix + p) for p in payload])
