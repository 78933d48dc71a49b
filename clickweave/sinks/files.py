"""Text and partitioned-file outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

#: Spark rolls files by rows, not bytes: this many lines of about 128 bytes make 1 GiB.
ROLL_RECORDS = (1 << 30) // 128
#: Longest time between two commits of a stream, and so the longest that a file stays open.
ROLL_SECONDS = 5 * 60


def write_text_overwrite(lines: DataFrame, path: str) -> None:
    """Write a one-column frame as UTF-8 text lines, replacing earlier output."""
    lines.write.mode("overwrite").text(path)


def append_bucketed_text(lines: DataFrame, path: str, bucket: str = "bucket", line: str = "line",
                         max_records_per_file: int = ROLL_RECORDS) -> None:
    """Append lines as UTF-8 text under one folder per ``bucket`` value."""
    (lines.select(line, bucket).write.mode("append").partitionBy(bucket)
     .option("maxRecordsPerFile", max_records_per_file).text(path))


def stream_bucketed_text(lines: DataFrame, path: str, checkpoint: str, bucket: str = "bucket",
                         line: str = "line", trigger_seconds: int = ROLL_SECONDS,
                         max_records_per_file: int = ROLL_RECORDS, available_now: bool = False) -> StreamingQuery:
    """Stream lines into hourly folders as UTF-8 text part files.

    Each micro-batch commits new part files atomically through the file sink's
    log, so a restart from ``checkpoint`` neither loses nor repeats committed
    lines. Files roll per micro-batch (the trigger interval bounds how long a
    file stays open) and at ``max_records_per_file``; Spark has no byte-size
    or idle-time roll, so the interval stands in for both.
    """
    w = (lines.select(line, bucket).writeStream.format("text").partitionBy(bucket)
         .option("checkpointLocation", checkpoint).option("path", path)
         .option("maxRecordsPerFile", max_records_per_file))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def write_routes(routed: DataFrame, path: str, route: str = "route") -> None:
    """Write every route to its own folder (``route=<name>``) in one pass."""
    routed.write.mode("overwrite").partitionBy(route).parquet(path)


def write_outputs(outputs: dict[str, DataFrame], path: str) -> None:
    """Write each named output to its own folder ``<path>/<name>``."""
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")
