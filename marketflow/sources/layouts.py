"""Directory partitioning schemes for stored tables, used for partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import DAY, floor_time, seconds_between, utc_date

# A hash-partitioned table gets more buckets when the average bucket size exceeds this.
BUCKET_BYTES = 1024**3

_BUCKETS_PER_HOUR = 16
_OFFSET_ORDER = ("topic", "partition_no", "offset_no")


@dataclass(frozen=True)
class PartitionLayout:
    """Derives each row's partition from one column. Files are sorted by ``sort_by``, defaulting to that column.

    Day and hour partition names sort chronologically.
    """

    kind: str
    column: str
    buckets: int | None = None
    sort_by: str | Sequence[str] | None = None

    def sized_for(self, spark: SparkSession) -> PartitionLayout:
        """Resolve an unset bucket count to the default parallelism of the cluster creating the table."""
        if self.kind == "key" and self.buckets is None:
            return replace(self, buckets=spark.sparkContext.defaultParallelism)
        return self

    def grown_for(self, table_bytes: int) -> PartitionLayout:
        """Return this layout or, if buckets average over ``BUCKET_BYTES``, a copy sized for half that limit."""
        if self.kind == "key" and table_bytes > self.buckets * BUCKET_BYTES:
            return replace(self, buckets=2 * table_bytes // BUCKET_BYTES)
        return self

    def file_order(self) -> Sequence[str]:
        """Return the columns used to sort rows within each file."""
        sort_columns = self.sort_by or self.column
        return [sort_columns] if isinstance(sort_columns, str) else sort_columns

    def part(self) -> Column:
        """Return the partition name expression. Null dates and timestamps map to ``none``."""
        value = F.col(self.column)
        match self.kind:
            case "key":
                partition = F.pmod(F.xxhash64(value), F.lit(self.buckets))
            case "date":
                partition = value
            case "day":
                partition = utc_date(value)
            case "hour":
                hour = F.floor(
                    seconds_between(floor_time(value, DAY), value) / 3600
                ).cast("string")
                partition = F.concat(
                    utc_date(value).cast("string"), F.lit("T"), F.lpad(hour, 2, "0")
                )
            case "topic_day":
                partition = F.concat(
                    F.col("topic"), F.lit("@"), utc_date(value).cast("string")
                )
            case _:
                raise ValueError(f"Unknown kind of layout: {self.kind}")
        return F.coalesce(partition.cast("string"), F.lit("none"))

    def lane(self) -> Column:
        """Return a row's write salt. Hourly partitions are few and large, so each is spread over several writers."""
        return F.pmod(
            F.xxhash64(self.column),
            F.lit(_BUCKETS_PER_HOUR if self.kind == "hour" else 1),
        )


def by_key(
    column: str, buckets: int | None = None, sort_by: str | None = None
) -> PartitionLayout:
    """Hash-partition by a key column. The bucket count scales with table size, not key cardinality."""
    return PartitionLayout("key", column, buckets, sort_by)


def by_date(column: str) -> PartitionLayout:
    """Partition by a date column."""
    return PartitionLayout("date", column)


def by_day(column: str, sort_by: str | Sequence[str] | None = None) -> PartitionLayout:
    """Partition by the UTC day of a timestamp column."""
    return PartitionLayout("day", column, sort_by=sort_by)


def by_record_day(column: str = "record_ts") -> PartitionLayout:
    """Partition topic records by UTC day, with files sorted by topic, partition and offset."""
    return by_day(column, _OFFSET_ORDER)


def by_hour(column: str, sort_by: str | None = None) -> PartitionLayout:
    """Partition by the UTC hour of a timestamp column."""
    return PartitionLayout("hour", column, sort_by=sort_by)


def by_topic_and_day() -> PartitionLayout:
    """Partition a record log by topic and UTC day, with names like ``orders@2025-06-30``."""
    return PartitionLayout("topic_day", "record_ts", sort_by=_OFFSET_ORDER)
