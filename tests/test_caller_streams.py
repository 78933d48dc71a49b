"""Caller-supplied state, writers and table functions, and streams that resume or lag."""

import json
import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from clickweave.session import scratch_path
from clickweave.sources.offsets import LATEST, GroupOffsets
from clickweave.streaming import jobs, sinks

CLICKS = "seq BIGINT, user STRING, url STRING, ts_ms BIGINT, ingest_time TIMESTAMP"


def run_in_parts(spark, parts, schema, start):
    """Start ``start`` again for every part that arrives."""
    src = scratch_path(spark, "src")
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        sinks.run_until_done(start(spark.readStream.schema(schema).parquet(src)))


class LastPages(StatefulProcessor):
    """Per click: the user's last two pages before it (a list), and how often they saw this one (a map)."""

    def init(self, handle):
        self.last = handle.getListState("last", "url string")
        self.seen = handle.getMapState("seen", "url string", "n long")

    def handleInputRows(self, key, rows, timerValues):
        out = []
        for seq, url in sorted(t for pdf in rows for t in zip(pdf["seq"], pdf["url"])):
            last = [v[0] for v in self.last.get()]
            n = (self.seen.getValue((url,))[0] if self.seen.containsKey((url,)) else 0) + 1
            self.seen.updateValue((url,), (int(n),))
            self.last.put([(u,) for u in [*last, url][-2:]])
            out.append((int(seq), key[0], ",".join(last), int(n)))
        yield pd.DataFrame(out, columns=["seq", "user", "before", "n"])

    def close(self):
        pass


def test_a_known_group_goes_on_at_its_offsets(spark):
    offsets = GroupOffsets(spark, scratch_path(spark, "offsets"))
    assert offsets.starting_offsets("a/b", "clicks") == LATEST

    def finished(name, description, topics):
        source = SimpleNamespace(description=description, endOffset=json.dumps(topics))
        offsets.onQueryProgress(SimpleNamespace(progress=SimpleNamespace(name=name, sources=[source])))

    finished("a/b", "KafkaV2[Subscribe[clicks]]", {"clicks": {"0": 7, "1": 3}})
    finished("a/b", "KafkaV2[Subscribe[clicks]]", {"clicks": {"0": 9, "1": 3}})
    finished("a/b", "KafkaV2[Subscribe[other]]", {"other": {"0": 1}})
    finished(None, "KafkaV2[Subscribe[clicks]]", {"clicks": {"0": 99}})
    finished("a/b", "FileStreamSource[/x]", {"logOffset": 4})
    assert json.loads(GroupOffsets(spark, offsets.folder).starting_offsets("a/b", "clicks")) == {"clicks": {"0": 9, "1": 3}}
    assert offsets.starting_offsets("a/b", "unseen") == offsets.starting_offsets("unseen", "clicks") == LATEST


def test_clicks_that_lag_for_long_are_late_not_lost(spark):
    """The second batch arrives eleven minutes behind the first, and repeats a click of it."""
    at = pd.Timestamp("2026-03-02 08:30:00").to_pydatetime()
    back = pd.Timestamp("2026-03-02 08:19:00").to_pydatetime()
    parts = [[(0, "u", "./a", 1_000, at), (1, "u", "./a", 700_000, at)], [(1, "u", "./a", 700_000, at), (2, "u", "./a", 2_000, back)],
             [(3, "u", "./a", 701_000, back)]]
    out, checkpoint = scratch_path(spark, "out"), scratch_path(spark, "checkpoint")
    run_in_parts(spark, parts, CLICKS, lambda s: jobs.split_late(s, out, checkpoint, available_now=True))
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/late").collect()) == [2]
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/counted").collect()) == [0, 1, 3]


MINUTE = 60_000
START = 1_000 * MINUTE


def test_old_rows_are_left_out_one_by_one(spark):
    """One batch holds rows 30 and 31 minutes behind a row of their own batch."""
    after = [0, 31 * MINUTE, MINUTE, MINUTE - 1, 2 * MINUTE, MINUTE, 0]
    rows = [(seq, "u", "./a", START + ms, None) for seq, ms in enumerate(after)] + [(7, "end", "end", START * 10, None)]
    split, out = scratch_path(spark, "split"), scratch_path(spark, "out")

    def counts(stream):
        sinks.run_until_done(jobs.split_old(stream, split, f"{split}-checkpoint", available_now=True))
        return jobs.url_counts(jobs.counted_rows(spark, split, stream.schema), out, f"{out}-checkpoint", size_ms=MINUTE, available_now=True)

    run_in_parts(spark, [rows[:5], rows[5:]], CLICKS, counts)
    assert sorted(r.seq for r in spark.read.parquet(f"{split}/late").collect()) == [3, 6]
    got = {(r.window_start - START) // MINUTE: r.cnt for r in spark.read.parquet(out).where("url = './a'").collect()}
    assert got == {0: 1, 1: 2, 2: 1, 31: 1}


def test_tags_that_come_too_late_for_the_join_are_paired_afterwards(spark):
    tags = "seq BIGINT, side STRING, key STRING, tag STRING, ts_ms BIGINT"
    first = [(0, "L", "k", "impression", 0), (1, "L", "k", "impression", 40 * MINUTE), (2, "R", "k", "view", 40 * MINUTE)]
    second = [(3, "R", "k", "click", MINUTE), (4, "L", "k", "impression", 2 * MINUTE), (5, "R", "k", "click", 41 * MINUTE),
              (6, "R", None, "click", 0)]
    split, out = scratch_path(spark, "split"), scratch_path(spark, "out")

    def pairs(stream):
        sinks.run_until_done(jobs.split_old(stream, split, f"{split}-checkpoint", available_now=True))
        return jobs.joined_tags(jobs.counted_rows(spark, split, stream.schema), out, f"{out}-checkpoint", available_now=True)

    run_in_parts(spark, [first, second], tags, pairs)
    seqs = [sorted((r.left_seq, r.right_seq) for r in df.collect()) for df in (spark.read.parquet(out), jobs.late_tag_pairs(spark, split))]
    assert seqs == [[(1, 2), (1, 5)], [(0, 3), (4, 3)]]
