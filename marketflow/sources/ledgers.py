"""Stored tables of topic records, used to deduplicate redeliveries across batches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketflow.operators.records import POSITION_COLUMNS, drop_redeliveries
from marketflow.sources.stored import StoredTable

# Maximum number of offset ranges in a filter. Adjacent ranges are merged to stay within this limit.
_MAX_FILTER_RANGES = 128


class Ledger(StoredTable):
    """A table that includes ``POSITION_COLUMNS``, partitioned with ``by_record_day`` or ``by_topic_and_day``."""

    def unseen(self, records: DataFrame) -> DataFrame:
        """Deduplicate ``records`` by topic, partition and offset, and return those not already in the table.

        A redelivery has the same timestamp and offset as the original record, so only the batch's day
        partitions are read, and its offset ranges are pushed down to the file scan. Files are sorted
        by offset, so a batch of new records skips every row group.
        """
        deduplicated = drop_redeliveries(records)
        if not self.parts():
            return deduplicated
        per_partition = records.groupBy(
            "topic", "partition_no", self.layout.part().alias("part")
        )
        ranges = sorted(
            per_partition.agg(
                F.min("offset_no").alias("low"), F.max("offset_no").alias("high")
            ).collect()
        )
        existing = self.read({row.part for row in ranges}).filter(_within(ranges))
        return deduplicated.join(existing, list(POSITION_COLUMNS), "left_anti").select(
            *records.columns
        )


def _within(ranges: Sequence[Row]) -> Column:
    def build_predicate(chunk: Sequence[Row]) -> Column:
        partitions = [row.partition_no for row in chunk]
        return (
            F.col("topic").between(chunk[0].topic, chunk[-1].topic)
            & F.col("partition_no").between(min(partitions), max(partitions))
            & F.col("offset_no").between(
                min(row.low for row in chunk), max(row.high for row in chunk)
            )
        )

    size = max(math.ceil(len(ranges) / _MAX_FILTER_RANGES), 1)
    return reduce(
        or_,
        (build_predicate(ranges[i : i + size]) for i in range(0, len(ranges), size)),
        F.lit(False),
    )
