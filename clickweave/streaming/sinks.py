"""Starting streaming queries with replay-safe outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own folder, replacing what a failed
    earlier attempt of the same batch left: a replayed batch gives the same
    output once."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, fmt)
    return write


def start(df: DataFrame, checkpoint: str, *, path: str | None = None, mode: str = "append",
          foreach_batch: Callable[[DataFrame, int], None] | None = None, fmt: str = "parquet",
          available_now: bool = False, trigger_seconds: int | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query whose progress lives in ``checkpoint``.

    Either ``path`` (a file sink, exactly once through its commit log) or
    ``foreach_batch`` (called with each micro-batch and its id) is the output.
    ``available_now`` processes what is there and stops.
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(fmt).option("path", path)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_seconds:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def run_until_done(q: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and surface its failure, if any."""
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """From update-mode output written batch by batch, each key's last row."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch_id")
