"""Jobs over lines of plain-text files: tokenising and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import words
from clickweave.sinks.files import write_text_overwrite
from clickweave.sources.tables import read_table
from clickweave.sources.text import read_lines


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its position."""
    return words.tokenize(read_table(spark, folder, "text_lines"), ["file", "line_no"])


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The count of every token over all lines."""
    return words.word_count(read_table(spark, folder, "text_lines"))


def write_word_count(spark: SparkSession, text_folder: str, out: str) -> None:
    """Count the words of the text files under ``text_folder`` and write one
    ``(word,cnt)`` line per word into ``out``, replacing earlier output."""
    lines = read_lines(spark, text_folder)
    write_text_overwrite(words.word_count_lines(words.word_count(lines)), out)


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Every token in arrival order with the number of equal tokens so far."""
    return words.word_count_running(read_table(spark, folder, "text_lines"))
