"""Continuous ingestion of the click topic into a clicks table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.sources import feed
from clickweave.sources.offsets import GroupOffsets
from clickweave.streaming.sinks import start, write_batch
from clickweave.streaming.timers import BatchState

_LANDED = "partition INT, landed BIGINT"


def click_ingest_writer(clicks_out: str, quarantine_out: str, state_root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: write parsed clicks and, with their raw bytes,
    the records that don't parse.

    A topic delivers each partition in offset order, so a record at or below the
    highest offset landed from its partition is a redelivered copy. That is the
    only reason to skip one: a partition may lag behind the others for any time.
    Each batch writes its own folders, replaced on replay, so every record lands
    once across restarts.
    """
    state = BatchState(state_root)

    def write(records: DataFrame, batch_id: int) -> None:
        # One row per partition of the topic.
        before = state.read(records.sparkSession, "offsets", batch_id, _LANDED)
        fresh = (records.select("partition", "offset", "timestamp", "key", "value").distinct()
                 .join(F.broadcast(before), "partition", "left")
                 .where(F.col("landed").isNull() | (F.col("offset") > F.col("landed"))).drop("landed").persist())
        parsed = feed.parse_records(fresh)
        write_batch(parsed.where("ok").select("partition", "offset", "user", "url", "ts_ms"), clicks_out, batch_id)
        bad = parsed.where("NOT ok").select("partition", "offset", "timestamp", "value")
        write_batch(bad, quarantine_out, batch_id)
        landed = fresh.select("partition", F.col("offset").alias("landed")).unionByName(before)
        state.write(landed.groupBy("partition").agg(F.max("landed").alias("landed")), "offsets", batch_id)
        fresh.unpersist()

    return write


def ingest_clicks(records: DataFrame, out: str, checkpoint: str, **run) -> StreamingQuery:
    """Ingest a stream of topic records into ``<out>/clicks`` and ``<out>/quarantine``."""
    return start(records, checkpoint, foreach_batch=click_ingest_writer(f"{out}/clicks", f"{out}/quarantine", f"{out}/state"),
                 **run)


def ingest_topic(spark: SparkSession, bootstrap_servers: str, topic: str, out: str, checkpoint: str,
                 group_id: str, offsets: GroupOffsets, trigger_seconds: int = 60) -> StreamingQuery:
    """Subscribe to a topic and ingest it.

    A query without a checkpoint goes on where its consumer group stopped, or at the latest
    offsets if the group is new. ``offsets`` must be registered with ``spark.streams.addListener``."""
    records = feed.read_topic(spark, bootstrap_servers, topic, group_id, offsets.starting_offsets(group_id, topic))
    return ingest_clicks(records, out, checkpoint, name=group_id, trigger_seconds=trigger_seconds)
