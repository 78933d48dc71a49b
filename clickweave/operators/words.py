"""Word counting over text lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.text import space_tokens
from clickweave.plans.ordered import BUCKETS_PER_CORE, MAX_BUCKET_ROWS, Agg, bucket_width, floor_bucket, running
from clickweave.session import materialize


def tokenize(lines: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per token of each line: ``keys, pos, word`` (see
    :func:`clickweave.functions.text.space_tokens` for the splitting rule)."""
    return (lines.select(*keys, F.posexplode(space_tokens(F.col(value))).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("bigint")))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Final count per token: ``word, cnt``."""
    toks = lines.select(F.explode(space_tokens(F.col(value))).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def line_offsets(lines: DataFrame, file: str = "file", line_no: str = "line_no") -> tuple[DataFrame, int]:
    """Per file, the offset that turns (file in code-point order, line number)
    into one growing line position, and a bucket width over those positions.

    Each file's offset is the running sum of the largest line numbers of the
    files before it: files are numbered by a distributed sort of the distinct
    names, and the sum is a bucketed running aggregate, so neither many small
    files nor one huge file concentrates work in one task. The per-file table
    is small and written once to the checkpoint folder.
    """
    per_file = lines.groupBy(file).agg(F.max(line_no).alias("_last"), F.count(F.lit(1)).alias("_n"))
    numbered = materialize(per_file.orderBy(file).withColumn("_fid", F.monotonically_increasing_id()), "files")
    fw = bucket_width(numbered, "_fid")
    offsets = materialize(running(numbered, ["_fid"], {"_off": Agg("sum", F.col("_last"))},
                                  [floor_bucket("_fid", fw)], exclusive=True), "file-offsets")
    span, n = offsets.agg(F.sum("_last"), F.sum("_n")).first()
    if not n:
        return offsets.select(file, "_off"), 1
    cores = lines.sparkSession.sparkContext.defaultParallelism
    rows_per_bucket = min(MAX_BUCKET_ROWS, max(1, n // (BUCKETS_PER_CORE * cores)))
    width = max(1, math.ceil(max(1, span) / max(1, math.ceil(n / rows_per_bucket))))
    return offsets.select(file, "_off"), width


# Up to this many files, buckets of (file, line range) keep every word's carry
# table small; beyond it lines are placed by global line offsets instead.
MAX_DIRECT_FILES = 100_000


def word_count_running(lines: DataFrame, file: str = "file", line_no: str = "line_no",
                       width: int | None = None, max_direct_files: int = MAX_DIRECT_FILES) -> DataFrame:
    """For every token in arrival order (file, line, position), the number of
    equal tokens so far, as a bucketed running count keyed by word.

    The buckets follow arrival order. With a moderate number of files they are
    (file, line-number range); a word's carry then has at most one row per
    bucket. With very many files, lines get global positions from
    :func:`line_offsets` first, so the number of buckets depends on the row
    count alone.
    """
    stats = lines.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(file).alias("files"),
                      F.percentile_approx(line_no, [0.001, 0.999], 1000).alias("q")).first()
    toks_of = lambda df, extra: df.select(file, line_no, *extra, F.posexplode(space_tokens(F.col("value"))).alias(
        "pos", "word")).withColumn("pos", F.col("pos").cast("bigint"))
    if (stats["files"] or 0) <= max_direct_files:
        wd = width if width is not None else _width(stats["n"], stats["q"], lines)
        return running(toks_of(lines, []), [file, line_no, "pos"], {"cnt": Agg("count", F.lit(1))},
                       [F.col(file), floor_bucket(line_no, wd)], ["word"])
    offsets, wd = line_offsets(lines, file, line_no)
    wd = width if width is not None else wd
    positioned = lines.join(offsets, file).withColumn("line_pos", F.coalesce(F.col("_off"), F.lit(0)) + F.col(line_no))
    out = running(toks_of(positioned, ["line_pos"]), ["line_pos", "pos"], {"cnt": Agg("count", F.lit(1))},
                  [floor_bucket("line_pos", wd)], ["word"])
    return out.drop("line_pos")


def _width(n, q, df: DataFrame) -> int:
    if not n or q is None or q[0] is None:
        return 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_bucket = min(MAX_BUCKET_ROWS, max(1, n // (BUCKETS_PER_CORE * cores)))
    return max(1, math.ceil(max(1, int(q[1]) - int(q[0]) + 1) / max(1, math.ceil(n / rows_per_bucket))))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word,cnt)`` text lines for export."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("cnt")).alias("value"))
