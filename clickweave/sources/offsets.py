"""Offsets of consumer groups, so that a new query goes on where the group's last one stopped.

Spark keeps a query's offsets in its checkpoint and neither reads nor commits those of the
broker's consumer groups. Here a listener stores what each batch has finished, per group, in
a folder that all of the group's queries share.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

LATEST = "latest"


class GroupOffsets(StreamingQueryListener):
    """Stores the offsets that queries named after their consumer group have finished.

    Register it with ``spark.streams.addListener``. An offset is stored after its batch is
    complete, so a query that starts from it skips nothing; it may repeat the last batch if its
    predecessor was stopped in between, which the checkpoint of the predecessor avoids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def starting_offsets(self, group: str, topic: str) -> str:
        """What to pass as ``startingOffsets``: the group's stored offsets of ``topic``, or ``latest``."""
        path = self._path(group)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return LATEST
        stored = json.loads(self.spark.read.text(path.toString(), wholetext=True).first()[0])
        return json.dumps({topic: stored[topic]}) if topic in stored else LATEST

    def store(self, group: str, offsets: dict[str, dict[str, int]]) -> None:
        """Keep ``offsets`` (topic, partition, next offset), beside those of the group's other topics."""
        path, jvm = self._path(group), self.spark.sparkContext._jvm
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        before = json.loads(self.spark.read.text(path.toString(), wholetext=True).first()[0]) if fs.exists(path) else {}
        out = fs.create(path, True)
        try:
            out.write(bytearray(json.dumps(before | offsets).encode()))
        finally:
            out.close()

    def _path(self, group: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{quote(group, safe='')}.json")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for source in event.progress.sources:
            if event.progress.name and source.description.startswith("Kafka") and source.endOffset:
                self.store(event.progress.name, json.loads(source.endOffset))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
