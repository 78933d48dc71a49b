"""Timer-driven streaming reports with the same firing points as the batch jobs.

Spark fires event-time timeouts on a watermark that moves only between
micro-batches, while these reports fire right after the row that lifts the
largest event time far enough. Each function here returns a ``foreachBatch``
handler that processes one micro-batch exactly with the batch plans, carrying
a small state from batch to batch: the largest event time so far and the
pending items (timers, open windows, per-user tick progress). State is written
per batch id next to the output, so a replayed batch reads the state of the
batch before it and writes the same results again.

Rows of one micro-batch must come after all rows of earlier micro-batches in
arrival order (``seq``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickweave.operators.timers import constant_spans, firing_row
from clickweave.operators.windows import with_tumbling
from clickweave.plans.ordered import Agg, asof_next, bucket_widths, floor_bucket, running
from clickweave.session import materialize
from clickweave.streaming.sinks import batch_folder, path_exists, remove_folder, write_batch


#: Batches after which a state that is stored by its changes is written as a whole.
SNAPSHOT_EVERY = 50


class BatchState:
    """State tables per micro-batch: ``<root>/<part>/batch_id=N``.

    A replayed batch needs what the batch before it left, so older versions
    go once the next batch starts. Only versions written by this object are removed.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: dict[str, int] = {}
        self._changed: dict[str, tuple[str, int]] = {}

    def read(self, spark: SparkSession, part: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        path = batch_folder(f"{self.root}/{part}", batch_id - 1)
        if not path_exists(spark, path):
            raise RuntimeError(f"missing state of batch {batch_id - 1}: {path}")
        return spark.read.schema(schema).parquet(path)

    def latest(self, spark: SparkSession, part: str, batch_id: int, schema: StructType, keys: list[str]) -> DataFrame:
        """The rows that :meth:`change` has left before ``batch_id``: the newest of each key."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        root, first = f"{self.root}/{part}", (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        paths = [batch_folder(root, b) for b in range(first, batch_id)]
        if lost := [p for p in paths if not path_exists(spark, p)]:
            raise RuntimeError(f"missing state: {lost[0]}")
        rows = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).option("basePath", root).parquet(*paths)
        if len(paths) == 1:
            return rows.drop("batch_id")
        values = [c for c in schema.names if c not in keys]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_newest"))
                .select(*[F.col(c) if c in keys else F.col("_newest")[c].alias(c) for c in schema.names]))

    def change(self, changed: DataFrame, before: DataFrame, part: str, batch_id: int, keys: list[str]) -> None:
        """Store one row for each key that this batch has changed; ``before`` is what :meth:`latest` gave.

        What a batch writes follows its own keys, not all there have ever been. Every
        ``SNAPSHOT_EVERY`` batches all rows are written together, and older versions go."""
        if batch_id % SNAPSHOT_EVERY == 0:
            changed = changed.unionByName(before.join(changed.select(*keys), keys, "left_anti"))
        root = f"{self.root}/{part}"
        write_batch(changed, root, batch_id)
        self._changed[batch_folder(root, batch_id)] = (part, batch_id)
        needed = (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY  # also for a replay of this batch
        for path in [p for p, (of, written) in self._changed.items() if of == part and written < needed]:
            remove_folder(changed.sparkSession, path)
            del self._changed[path]

    def prior_max(self, spark: SparkSession, batch_id: int):
        rows = self.read(spark, "max", batch_id, "max_ts BIGINT").collect()
        return rows[0]["max_ts"] if rows else None

    def write(self, df: DataFrame, part: str, batch_id: int) -> None:
        root = f"{self.root}/{part}"
        write_batch(df, root, batch_id)
        for path in [p for p, written in self._written.items() if written < batch_id - 1]:
            remove_folder(df.sparkSession, path)
            del self._written[path]
        self._written[batch_folder(root, batch_id)] = batch_id

    def write_max(self, spark: SparkSession, value, batch_id: int) -> None:
        self.write(spark.createDataFrame([(value,)], "max_ts BIGINT"), "max", batch_id)


def each_once(state_root: str, handle: Callable[[DataFrame, int], None], order: str = "seq"
              ) -> Callable[[DataFrame, int], None]:
    """``handle``, called without redelivered copies.

    Rows come in the order of ``order``, so one at or below the highest value of earlier
    batches is a copy. That is the only reason to leave a row out: event times and arrival
    times may lag for as long as they like.
    """
    state = BatchState(f"{state_root}/landed")

    def run(batch: DataFrame, batch_id: int) -> None:
        landed = state.prior_max(batch.sparkSession, batch_id)
        rows = (batch if landed is None else batch.where(F.col(order) > landed)).distinct().persist()
        newest = rows.agg(F.max(order)).first()[0]
        handle(rows, batch_id)
        state.write_max(batch.sparkSession, landed if newest is None else newest, batch_id)
        rows.unpersist()

    return run


def _arrivals(batch: DataFrame, key: str, prior, order: str = "seq", ts: str = "ts_ms"):
    """The batch's rows with ``_prior`` (largest event time of all earlier rows,
    earlier batches included), written once to the checkpoint folder, plus bucket widths."""
    rows = batch.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(order, key, ts)
    sw, tw = bucket_widths(rows, [order, ts])
    inner = running(rows, [order], {"_in": Agg("max", F.col(ts))}, [floor_bucket(order, sw)], exclusive=True)
    with_prior = inner.withColumn("_prior", F.greatest(F.col("_in"), F.lit(prior).cast("bigint"))).drop("_in")
    return materialize(with_prior, "batch-arrivals"), sw, tw


def _rises(rows: DataFrame, order: str = "seq", ts: str = "ts_ms") -> DataFrame:
    return rows.where(F.col("_prior").isNull() | (F.col(ts) > F.col("_prior"))).select(order, ts)


def _newest(prior, rows: DataFrame, ts: str = "ts_ms"):
    m = rows.agg(F.max(ts)).first()[0]
    vals = [v for v in (prior, m) if v is not None]
    return max(vals) if vals else None


_TIMER_STATE = "user STRING, at_ms BIGINT, set_seq BIGINT"


def event_time_timer_handler(state_root: str, out: str, delay_ms: int) -> Callable[[DataFrame, int], None]:
    """Arrival records and timers at event time + ``delay_ms``, one pending
    timer per (user, time); a timer fires right after the first later rise of
    the watermark to its time. Pending timers carry over between batches."""
    st = BatchState(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = st.prior_max(spark, batch_id)
        rows, sw, tw = _arrivals(batch, "user", prior)
        pending = st.read(spark, "pending", batch_id, _TIMER_STATE).select(
            "user", "at_ms", F.col("set_seq").alias("seq"))
        new = rows.select("user", (F.col("ts_ms") + F.lit(delay_ms)).alias("at_ms"), "seq",
                          F.greatest("_prior", "ts_ms").alias("_reached"))
        old = pending.withColumn("_reached", F.lit(prior).cast("bigint"))
        cand = old.unionByName(new).withColumn("_need", F.col("at_ms") + 1)
        fired = firing_row(cand, "seq", "_need", F.col("_reached"), _rises(rows), sw, tw, "fired_after_seq")
        timers = fired.groupBy("user", "at_ms", "fired_after_seq").agg(F.min("seq").alias("set_seq")).persist()
        arrivals = rows.select(F.lit("arrival").alias("kind"), F.col("seq").alias("set_seq"), "user",
                               F.col("ts_ms").alias("at_ms"), F.col("seq").alias("fired_after_seq"))
        done = timers.where(F.col("fired_after_seq").isNotNull()).select(
            F.lit("timer").alias("kind"), "set_seq", "user", "at_ms", "fired_after_seq")
        write_batch(arrivals.unionByName(done), out, batch_id)
        st.write(timers.where(F.col("fired_after_seq").isNull()).select("user", "at_ms", "set_seq"), "pending", batch_id)
        st.write_max(spark, _newest(prior, rows), batch_id)
        timers.unpersist()

    return handle


_WINDOW_STATE = "user STRING, window_start BIGINT, window_end BIGINT, cnt BIGINT"


def window_close_handler(state_root: str, out: str, size_ms: int, delay_ms: int) -> Callable[[DataFrame, int], None]:
    """Clicks per (user, tumbling window) with late clicks dropped, each window
    emitted right after the rise of the largest event time to its end plus
    ``delay_ms``, with the watermark that closed it. Open windows carry over."""
    st = BatchState(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = st.prior_max(spark, batch_id)
        rows, sw, tw = _arrivals(batch, "user", prior)
        met = with_tumbling(rows.withColumn("watermark", F.col("_prior") - F.lit(delay_ms + 1)), "ts_ms", size_ms)
        kept = met.where(F.col("watermark").isNull() | (F.col("watermark") < F.col("window_end") - 1))
        g = ["user", "window_start", "window_end"]
        new = kept.groupBy(*g).agg(F.count(F.lit(1)).alias("cnt"))
        open_ = (st.read(spark, "open", batch_id, _WINDOW_STATE).unionByName(new)
                 .groupBy(*g).agg(F.sum("cnt").alias("cnt")))
        ends = open_.select("window_end").distinct().withColumn("_need", F.col("window_end") + F.lit(delay_ms))
        closes = asof_next(ends, F.col("_need"), _rises(rows), "ts_ms", ["ts_ms"], tw, prefix="_c_").select(
            "window_end", (F.col("_c_ts_ms") - F.lit(delay_ms + 1)).alias("close_watermark"))
        res = open_.join(closes, "window_end", "left").persist()
        write_batch(res.where(F.col("close_watermark").isNotNull()).select(*g, "cnt", "close_watermark"), out, batch_id)
        st.write(res.where(F.col("close_watermark").isNull()).select(*g, "cnt"), "open", batch_id)
        st.write_max(spark, _newest(prior, rows), batch_id)
        res.unpersist()

    return handle


def early_firing_handler(state_root: str, out: str, size_ms: int, step_ms: int) -> Callable[[DataFrame, int], None]:
    """The count of each URL's open window so far, at every ``step_ms`` of event time and once
    more at its last millisecond. A report doesn't clear the count, and late clicks are dropped.

    A click counts from the first tick that isn't behind the largest event time before it; a
    window's first click counts at every tick. So a window's state is one number per tick, and
    only open windows have state.
    """
    st, steps = BatchState(state_root), size_ms // step_ms
    counts = [f"n{k}" for k in range(steps + 1)]
    g = ["url", "window_start", "window_end"]
    schema = ("url STRING, window_start BIGINT, window_end BIGINT, first_k INT, next_k INT, "
              + ", ".join(f"{c} BIGINT" for c in counts))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = st.prior_max(spark, batch_id)
        rows, _, _ = _arrivals(batch, "url", prior)
        newest = _newest(prior, rows)
        kept = with_tumbling(rows, "ts_ms", size_ms).where(F.col("_prior").isNull() | (F.col("_prior") < F.col("window_end")))
        behind = F.ceil((F.col("_prior") - F.col("window_start")) / F.lit(step_ms))
        k = F.greatest(F.lit(0), F.least(F.lit(steps), F.coalesce(behind, F.lit(0)))).cast("int")
        new = (kept.withColumn("k", k).groupBy(*g)
               .agg(F.min(F.struct("seq", "k")).alias("first"), *[F.count_if(F.col("k") == i).alias(c) for i, c in enumerate(counts)])
               .select(*g, F.col("first.k").alias("first_k"), F.lit(0).alias("next_k"), *counts))
        old = st.read(spark, "open", batch_id, schema)
        windows = (old.withColumn("age", F.lit(0)).unionByName(new.withColumn("age", F.lit(1))).groupBy(*g)
                   .agg(F.min_by("first_k", "age").alias("first_k"), F.max("next_k").alias("next_k"),
                        *[F.sum(c).alias(c) for c in counts]))
        watermark = F.lit(newest).cast("bigint") - 1
        reached = F.when(watermark >= F.col("window_end") - 1, F.lit(steps)).otherwise(
            F.least(F.lit(steps - 1), F.floor((watermark - F.col("window_start")) / F.lit(step_ms))))
        windows = windows.withColumn("last_k", F.coalesce(reached, F.lit(-1)).cast("int")).persist()
        so_far = F.array(*[sum((F.col(c) for c in counts[1:i + 1]), F.col(counts[0])) + (F.col("first_k") > i).cast("bigint")
                           for i in range(steps + 1)])
        tick = F.when(F.col("k") == steps, F.col("window_end") - 1).otherwise(F.col("window_start") + F.col("k") * F.lit(step_ms))
        fired = (windows.select(*g, "next_k", "last_k", F.posexplode(so_far).alias("k", "cnt"))
                 .where(F.col("k").between(F.col("next_k"), F.col("last_k"))))
        write_batch(fired.select(*g, tick.cast("bigint").alias("tick"), "cnt"), out, batch_id)
        still_open = windows.where(F.col("last_k") < steps)
        st.write(still_open.select(*g, "first_k", F.greatest("next_k", F.col("last_k") + 1).alias("next_k"), *counts), "open", batch_id)
        st.write_max(spark, newest, batch_id)
        windows.unpersist()

    return handle


_USER_STATE = "user STRING, first_seq BIGINT, f_ts BIGINT, carry BIGINT, next_k BIGINT"
_HIST_STATE = "user STRING, k BIGINT, n BIGINT"


def periodic_count_handler(state_root: str, out: str, period_ms: int, max_behind_ms: int
                           ) -> Callable[[DataFrame, int], None]:
    """Each user's cumulative clicks every ``period_ms`` of event time from the
    first click, every tick the watermark has passed, however many per batch.

    A later click counts at tick t exactly when the largest event time before
    it is at most t, so each click adds to a per-user histogram of first
    counting tick indexes; a batch emits ticks ``next_k .. K`` (K the last tick
    its final watermark reaches) as the carried count plus the histogram, and
    keeps what belongs to later ticks."""
    st = BatchState(state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = st.prior_max(spark, batch_id)
        rows, _, _ = _arrivals(batch, "user", prior)
        kept = rows.where(F.col("_prior").isNull() | (F.col("ts_ms") >= F.col("_prior") - F.lit(1 + max_behind_ms)))
        newest = _newest(prior, rows)
        users_old = st.read(spark, "users", batch_id, _USER_STATE)
        firsts = (kept.groupBy("user").agg(F.min(F.struct("seq", "ts_ms")).alias("_f"))
                  .join(users_old.select("user"), "user", "left_anti")
                  .select("user", F.col("_f.seq").alias("first_seq"), F.col("_f.ts_ms").alias("f_ts"),
                          F.lit(0).cast("bigint").alias("carry"), F.lit(1).cast("bigint").alias("next_k")))
        users = users_old.unionByName(firsts)
        since = F.col("_prior") - F.col("f_ts")
        k_min = (F.when(F.col("seq") == F.col("first_seq"), F.lit(1))
                 .otherwise(F.greatest(F.lit(1), F.ceil(since / F.lit(period_ms))))).cast("bigint")
        hist = (kept.join(users, "user").groupBy("user", k_min.alias("k")).agg(F.count(F.lit(1)).alias("n"))
                .unionByName(st.read(spark, "hist", batch_id, _HIST_STATE))
                .groupBy("user", "k").agg(F.sum("n").alias("n")))
        final_wm = newest - 1 if newest is not None else None
        last_k = (F.floor((F.lit(final_wm) - F.col("f_ts")) / F.lit(period_ms)).cast("bigint")
                  if final_wm is not None else F.lit(0).cast("bigint"))
        users = users.withColumn("last_k", F.greatest(last_k, F.col("next_k") - 1)).persist()
        due = users.where(F.col("last_k") >= F.col("next_k"))
        before = due.select("user", "f_ts", F.col("next_k").alias("_k"), F.col("carry").alias("_n"), F.col("last_k").alias("_last"))
        since = hist.join(due.select("user", "f_ts", "last_k"), "user").select(
            "user", "f_ts", F.col("k").alias("_k"), F.col("n").alias("_n"), F.col("last_k").alias("_last"))
        counted = before.unionByName(since).groupBy("user", "f_ts", "_k", "_last").agg(F.sum("_n").alias("_n"))
        emitted = constant_spans(counted, ["user", "f_ts"]).select(
            "user", (F.col("f_ts") + F.col("_k") * F.lit(period_ms)).alias("tick"), F.col("_cum").cast("bigint").alias("pv"))
        write_batch(emitted, out, batch_id)
        counted = hist.join(users.select("user", "last_k"), "user").where(F.col("k") <= F.col("last_k")).groupBy(
            "user").agg(F.sum("n").alias("_add"))
        st.write(users.join(counted, "user", "left").select(
            "user", "first_seq", "f_ts", (F.col("carry") + F.coalesce(F.col("_add"), F.lit(0))).cast("bigint").alias("carry"),
            (F.col("last_k") + 1).cast("bigint").alias("next_k")), "users", batch_id)
        st.write(hist.join(users.select("user", "last_k"), "user").where(F.col("k") > F.col("last_k")).select(
            "user", "k", "n"), "hist", batch_id)
        st.write_max(spark, newest, batch_id)
        users.unpersist()

    return handle
