"""Base classes for streaming jobs: restarts without data loss or duplicates, and deduplication of redeliveries.

Most jobs must process arbitrarily late records, which rules out watermarks. They therefore keep
their state in stored tables instead of Spark's state store. A micro-batch reads only the keys and
time ranges it affects, and appends only what changed.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketflow.operators.records import (
    POSITION_COLUMNS,
    filter_malformed,
    validate_records,
)
from marketflow.schemas import TopicSchema
from marketflow.sources.folders import Folder
from marketflow.sources.layouts import by_record_day
from marketflow.sources.ledgers import Ledger
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.workspace import materialize, create_empty_df

# How often a running job performs maintenance.
MAINTENANCE_INTERVAL_SECONDS = 10


class StreamJob(ABC):
    """A job that applies micro-batches to the tables in its ``output`` folder.

    For a job that reads a topic log, ``topics`` lists the topics it subscribes to.
    """

    def __init__(
        self, spark: SparkSession, output: str, topics: Sequence[str] | None = None
    ) -> None:
        self.spark = spark
        self.output = output
        self.topics = topics
        self._writing = threading.Lock()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it is split into micro-batches. Filters here are pushed down to the source."""
        return (
            stream_df
            if self.topics is None
            else stream_df.filter(F.col("topic").isin(list(self.topics)))
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Process one micro-batch. Must be idempotent when retried after a failure at any point.

        Each table skips loads it has already committed, so it is sufficient to write a table only
        after every table derived from its previous state.
        """

    def upkeep(self) -> None:
        """Run periodic maintenance, whether or not records arrive. Never runs concurrently with a batch."""

    def follow(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Call ``run`` and block until the query terminates, calling ``upkeep`` periodically and at the end."""
        query = self.run(stream_df, every)
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(MAINTENANCE_INTERVAL_SECONDS)
            with self._writing:
                self.upkeep()

    def run(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        checkpoint: str = "checkpoint",
    ) -> StreamingQuery:
        """Resume from the checkpoint and process all available data, or keep running with trigger interval ``every``.

        A job that reads several sources in turn uses a separate ``checkpoint`` name for each.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch ids but also gets a new query id, so load ids stay unique.
            with self._writing:
                self.apply(
                    batch_df,
                    LoadId(
                        self.spark.sparkContext.getLocalProperty(
                            "sql.streaming.queryId"
                        ),
                        batch_id,
                    ),
                )

        prepared_df = self.prepare(stream_df)
        checkpoint_dir = Folder(self.spark, f"{self.output}/{checkpoint}")
        writer = prepared_df.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        if every:
            return writer.trigger(processingTime=every).start(
                checkpointLocation=checkpoint_dir.path
            )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir.path
        )
        query.awaitTermination()
        if not checkpoint_dir.children("commits"):
            # No input has arrived yet. Create empty tables so that downstream stages can read them.
            self.apply(
                create_empty_df(self.spark, prepared_df.schema), LoadId("no input")
            )
        return query


class LogConsumer(StreamJob):
    """A job that processes each record of its framed topics exactly once and quarantines malformed ones.

    The ``ledger`` tracks every record processed so far.
    """

    schemas: tuple[TopicSchema, ...]
    ledger_columns: tuple[str, ...] = ("status",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, [schema.topic for schema in self.schemas])
        self.ledger = Ledger(spark, f"{output}/ledger", by_record_day())
        self.quarantine = StoredTable(spark, f"{output}/quarantine")

    def decode(self, records_df: DataFrame) -> DataFrame:
        """Add the ``validate_records`` columns, plus any job-specific ones, to every record."""
        return validate_records(records_df, *self.schemas)

    @abstractmethod
    def consume(self, records_df: DataFrame, load_id: LoadId) -> None:
        """Process decoded records that have been deduplicated against earlier batches."""

    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        if self.ledger.has(load_id):
            return
        records_df = materialize(self.decode(self.ledger.unseen(batch_df)))
        self.consume(records_df, load_id)
        self.quarantine.append(filter_malformed(records_df).hint("rebalance"), load_id)
        self.ledger.append(
            records_df.select(*POSITION_COLUMNS, "record_ts", *self.ledger_columns),
            load_id,
        )
