"""Session construction and the shared scratch location for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "clickweave",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting, the RocksDB
    state store for streaming state, and no web UI. The master and the number of
    shuffle partitions stay as the cluster sets them unless given.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the ``spark.checkpoint.dir`` setting of the session. Only a local
    session without that setting gets a fresh private folder; on a cluster the
    setting is required, because a machine-local folder is not visible to
    other executors.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    root = conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="clickweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


_written: list[str] = []


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it
    back: a lineage cut that computes the plan once (a reliable checkpoint of
    an unpersisted plan computes it twice), survives lost executors, and gives
    later stages a columnar, pruned source."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    _written.append(path)
    return spark.read.parquet(path)


def release_intermediates(spark: SparkSession) -> None:
    """Remove the tables that :func:`materialize` has written in this process.

    Call it once results are stored: DataFrames that still read them fail afterwards."""
    while _written:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
