"""Jobs that replicate topics to a secondary store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow.schemas import MARKETPLACE_TOPICS
from marketflow.sources.folders import Folder
from marketflow.sources.layouts import by_topic_and_day
from marketflow.sources.ledgers import Ledger
from marketflow.sources.stored import LoadId
from marketflow.sources.tables import stream_table
from marketflow.sources.topics import LOG_SCHEMA, write_to_kafka
from marketflow.streaming.base import StreamJob


class TopicMirror(StreamJob):
    """Replicates each record of ``topics`` exactly once, preserving its bytes, timestamp, partition and offset."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topics: Sequence[str] = MARKETPLACE_TOPICS,
    ) -> None:
        super().__init__(spark, output, topics)
        self.records = Ledger(spark, f"{output}/records", by_topic_and_day())

    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self.records.append(self.records.unseen(self.prepare(batch_df)), load_id)

    def read(self, topic: str) -> DataFrame:
        """Read one mirrored topic, scanning only its partitions."""
        return self.records.read(
            {p for p in self.records.parts() if p.rpartition("@")[0] == topic}
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the mirror from its earliest records."""
        Folder(self.spark, self.records.path).create()
        return stream_table(self.spark, self.records.path, files_per_batch, LOG_SCHEMA)


class KafkaForwarder(StreamJob):
    """Forwards each record to its Kafka ``topic``. Delivery is at-least-once: a retried batch is sent again."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, output)
        self._servers = servers
        self._options = options

    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        write_to_kafka(batch_df, self._servers, self._options)
