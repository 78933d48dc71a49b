"""Caller-function jobs against plain Python or built-in Spark results."""

import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clickweave.operators import running, transforms
from clickweave.sources.tables import table_path


def _clicks(folder):
    return duckdb.sql(f"SELECT DISTINCT ON (seq) seq, \"user\", url, ts_ms FROM '{table_path(folder, 'click_log')}'").fetchall()


class _State:
    """Stands in for the state and timers of one key, which Spark keeps elsewhere; each call there is a message."""

    def __init__(self):
        self.value, self.timers, self.calls = None, set(), 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls, self.value = self.calls + 1, value

    def clear(self):
        self.calls, self.value = self.calls + 1, None

    def registerTimer(self, at):
        self.calls += 1
        self.timers.add(at)

    def deleteTimer(self, at):
        self.calls += 1
        self.timers.remove(at)


def test_writers_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(transforms, "ROWS_PER_WRITER", 100)
    sizes = [r["count"] for r in transforms.repartition_evenly(spark.range(1_000)).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and sum(sizes) == 1_000 and max(sizes) <= 120


def test_last_ten_clicks_reach_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_ROWS", 12)
    rows = [(i, "ab"[i % 3 == 0], None if i % 11 == 0 else f"./{i % 4}") for i in range(150)]  # made-up clicks
    got = running.last_n_summary(spark.createDataFrame(rows, "seq BIGINT, user STRING, url STRING"), "user", 10, 2).collect()
    expected = []
    for user in "ab":
        own = [(seq, url) for seq, u, url in rows if u == user]
        for n in range(2, len(own) + 1, 2):
            last = own[max(0, n - 10):n]
            expected.append((user, last[-1][0], last[0][0], len(last), len({url for _, url in last} - {None})))
    assert sorted(tuple(r) for r in got) == sorted(expected)
