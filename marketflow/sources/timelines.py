"""Stored tables partitioned by day or hour, for jobs that reprocess only the time ranges affected by new data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.times import (
    HOUR,
    MICROSECOND,
    floor_time,
    shift,
    time_steps_micros,
)
from marketflow.sources.stored import StoredTable


class TimePartitionedTable(StoredTable):
    """A stored table whose layout is ``by_day`` or ``by_hour``."""

    # A micro-batch spans only a few partitions, so it can be written without a shuffle.
    shuffles_new_rows = False

    def since(self, start: Column, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows at or after the constant timestamp ``start``. See ``read`` for ``keys``."""
        time_column = self.layout.column
        min_partition = (
            self.spark.range(1, numPartitions=1)
            .select(start.alias(time_column))
            .select(self.layout.part())
            .first()[0]
        )
        return self.read({p for p in self.parts() if p >= min_partition}, keys).filter(
            F.col(time_column) >= start
        )

    def around(
        self, df: DataFrame, time_column: str, before: timedelta, after: timedelta
    ) -> DataFrame:
        """Return stored rows that may lie from ``before`` to ``after`` any timestamp in ``df``, at hour granularity."""
        hours = time_steps_micros(
            floor_time(shift(F.col(time_column), -before), HOUR),
            shift(F.col(time_column), after + MICROSECOND),
            HOUR,
        )
        stored_time = F.col(self.layout.column)
        hours_df = df.select(F.explode(hours).alias("hour")).withColumn(
            self.layout.column, F.timestamp_micros("hour")
        )
        hour_ranges = (
            hours_df.groupBy(self.layout.part())
            .agg(F.min("hour"), F.max("hour"))
            .collect()
        )
        partitions, min_hours, max_hours = (
            zip(*hour_ranges) if hour_ranges else ((), [0], [0])
        )
        start, end = (
            F.timestamp_micros(F.lit(hour)) for hour in (min(min_hours), max(max_hours))
        )
        return self.read(partitions).filter(
            (stored_time >= start) & (stored_time < shift(end, HOUR))
        )
