"""Topics: append-only, partitioned logs of records, stored as Parquet or read from Kafka.

Records from either backend have the ``LOG_SCHEMA`` columns, so every job accepts both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.expressions import long_array
from marketflow.operators.ordering import number_and_count_rows
from marketflow.sources.folders import Folder
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.sources.tables import stream_table

LOG_SCHEMA = "topic string, partition_no int, offset_no bigint, record_ts timestamp, record_key binary, record_value binary"

# A record forwarded from another topic retains its source partition and offset.
_ORIGIN_COLUMN_TYPES = {"source_partition": "int", "source_offset": "bigint"}

# Session configs under this prefix are passed to the Kafka client, e.g. ``<prefix>kafka.security.protocol``.
SETTING_PREFIX = "spark.marketflow."

_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "partition_no",
    "offset": "offset_no",
    "timestamp": "record_ts",
    "key": "record_key",
    "value": "record_value",
}


class Topic:
    """A Parquet-backed topic ``name`` under ``root``. Its partition count is fixed by the first append.

    Partitions define record order but do not limit parallelism, as each spans many files.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, partitions: int = 3
    ) -> None:
        self.name = name
        self._table = StoredTable(spark, f"{root}/{name}")
        self._empty_offsets = [0] * partitions

    def end_offsets(self) -> list[int]:
        """Return the next offset to be assigned in each partition."""
        return self._table.notes.get("end_offsets", self._empty_offsets)

    def has(self, load_id: LoadId | None) -> bool:
        """Return whether the given load has already been published."""
        return self._table.has(load_id)

    def append(
        self,
        records_df: DataFrame,
        order_by: Sequence[str],
        load_id: LoadId | None = None,
    ) -> None:
        """Publish rows of ``record_key`` and ``record_value``, ordered by the ``order_by`` columns.

        Records are hash-partitioned by key, and those with a null key are distributed across all
        partitions. Offsets are contiguous within each partition.
        """
        if self.has(load_id):
            return
        start_offsets = self.end_offsets()
        partition_hash = F.when(
            F.col("record_key").isNull(), F.xxhash64(*order_by)
        ).otherwise(F.xxhash64("record_key"))
        partitioned_df = records_df.withColumn(
            "partition_no",
            F.pmod(partition_hash, F.lit(len(start_offsets))).cast("int"),
        )
        numbered_df, counts_by_partition = number_and_count_rows(
            partitioned_df,
            ["partition_no", *order_by],
            "sent_no",
            F.col("partition_no"),
        )
        record_counts = [
            counts_by_partition[partition] for partition in range(len(start_offsets))
        ]
        end_offsets = [
            start + count for start, count in zip(start_offsets, record_counts)
        ]
        offset_deltas = [
            end - 1 - last_row_no
            for end, last_row_no in zip(end_offsets, accumulate(record_counts))
        ]
        log_df = numbered_df.select(
            F.lit(self.name).alias("topic"),
            "partition_no",
            (F.col("sent_no") + _lookup_by_partition(offset_deltas)).alias("offset_no"),
            F.current_timestamp().alias("record_ts"),
            "record_key",
            "record_value",
            *(
                c if c in records_df.columns else F.lit(None).cast(dtype).alias(c)
                for c, dtype in _ORIGIN_COLUMN_TYPES.items()
            ),
        )
        self._table.append(
            log_df,
            load_id,
            notes={"start_offsets": start_offsets, "end_offsets": end_offsets},
        )

    def in_latest_append(self) -> Column:
        """Return a predicate for rows whose ``partition_no`` and ``offset_no`` were assigned by the latest append."""
        return F.col("offset_no") >= _lookup_by_partition(
            self._table.notes.get("start_offsets", self._empty_offsets)
        )

    def read(self) -> DataFrame:
        """Return all records published so far."""
        return self._table.read()

    def read_latest(self) -> DataFrame:
        """Return the records from the latest append."""
        return self._table.read_latest()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the topic from its earliest offset, even if nothing has been published yet."""
        Folder(self._table.spark, self._table.path).create()
        schema = ", ".join(
            [
                LOG_SCHEMA,
                *(f"{name} {dtype}" for name, dtype in _ORIGIN_COLUMN_TYPES.items()),
            ]
        )
        return stream_table(
            self._table.spark, self._table.path, files_per_batch, schema
        )


def _lookup_by_partition(values: Sequence[int]) -> Column:
    return long_array(values)[F.col("partition_no")]


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``LOG_SCHEMA``."""
    return kafka_df.select(
        *(
            F.col(kafka_name).alias(log_name)
            for kafka_name, log_name in _KAFKA_COLUMNS.items()
        )
    )


def to_kafka_columns(log_df: DataFrame) -> DataFrame:
    """Map records to the columns that Spark's Kafka sink expects."""
    return log_df.select(
        "topic", F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )


def repartition_for_producer(log_df: DataFrame) -> DataFrame:
    """Repartition so that each key's records are in one task, in offset order. Null keys are distributed by offset."""
    partition_key = F.when(F.col("record_key").isNull(), F.col("offset_no")).otherwise(
        F.xxhash64("record_key")
    )
    return log_df.repartition("topic", partition_key).sortWithinPartitions(
        "topic", "partition_no", "offset_no"
    )


def build_kafka_options(
    spark: SparkSession, servers: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Merge the bootstrap servers, the session's Kafka configs and ``options``, in increasing precedence."""
    config_keys = [
        key for key in spark.conf.getAll if key.startswith(f"{SETTING_PREFIX}kafka.")
    ]
    client_options = {
        key.removeprefix(SETTING_PREFIX): spark.conf.get(key) for key in config_keys
    }
    return {"kafka.bootstrap.servers": servers, **client_options, **(options or {})}


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Kafka topics from their earliest offsets. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """
    reader_options = {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    } | build_kafka_options(spark, servers, options)
    return from_kafka_columns(spark.readStream.load(format="kafka", **reader_options))


def write_to_kafka(
    log_df: DataFrame, servers: str, options: Mapping[str, str] | None = None
) -> None:
    """Write each record to its Kafka ``topic`` with at-least-once delivery. Requires Spark's Kafka connector."""
    kafka_df = to_kafka_columns(repartition_for_producer(log_df))
    kafka_df.write.save(
        format="kafka", **build_kafka_options(log_df.sparkSession, servers, options)
    )
