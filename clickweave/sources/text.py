"""Plain-text line sources, as a table and as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"


def read_lines(spark: SparkSession, folder: str, with_file: bool = False) -> DataFrame:
    """One row per line (``value``) of the text files under ``folder``;
    optionally with the ``file`` each line came from."""
    df = spark.read.option("lineSep", LINE_SEP).text(folder)
    return df.withColumn("file", F.input_file_name()) if with_file else df


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in ``folder``; the query's checkpoint
    records which files were read, so a restart neither skips nor repeats one."""
    reader = spark.readStream.option("lineSep", LINE_SEP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
