"""Jobs that maintain the stop list and filter blocked products out of the product stream."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.framing import encode_frame
from marketflow.operators.moderation import (
    EARLIEST_BLOCK,
    FORWARDED,
    STOP_LIST_SCHEMA,
    moderate_item_records,
    parse_stop_list,
)
from marketflow.schemas import FILTERED_ITEMS, ITEMS
from marketflow.sources.layouts import by_key
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.sources.topics import Topic
from marketflow.streaming.base import LogConsumer, StreamJob
from marketflow.workspace import create_empty_df

_log = logging.getLogger(__name__)


class StopListIngestion(StreamJob):
    """Merges saved stop-list files into an append-only table. Ingestion is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.products = StoredTable(
            spark, f"{output}/products", by_key("product_id"), EARLIEST_BLOCK
        )

    def apply(self, batch_df: DataFrame, load_id: LoadId | None = None) -> None:
        self.products.append(parse_stop_list(batch_df), load_id)

    def read(self) -> DataFrame:
        """Return the blocked products, or an empty DataFrame if nothing has been stored yet."""
        if self.products.exists():
            return self.products.read()
        _log.warning(
            "There is no stop list at %s yet, so no product is blocked.", self.output
        )
        return create_empty_df(self.spark, STOP_LIST_SCHEMA)

    def poll(self, files_df: DataFrame) -> DataFrame:
        """Store any new or changed entries from the files and return the full stop list."""
        existing_df = self.read()
        changes_df = EARLIEST_BLOCK.apply(
            existing_df.unionByName(parse_stop_list(files_df))
        ).subtract(existing_df)
        if not changes_df.isEmpty():
            self.products.append(changes_df)
        return self.products.read() if self.products.exists() else existing_df

    def block(self, product_ids_df: DataFrame) -> None:
        """Block the products in the ``product_id`` column as of now, without a stop-list file."""
        blocked_df = product_ids_df.filter(F.col("product_id").isNotNull()).select(
            "product_id",
            F.current_timestamp().alias("blocked_at"),
            F.lit(None).cast("long").alias("first_file_no"),
        )
        self.products.merge(blocked_df)


class Moderation(LogConsumer):
    """Forwards the valid, unblocked records of the items topic to the filtered topic.

    ``stop_list`` is called for every batch, so new blocks apply without a restart; records already
    forwarded are not retracted. The body is passed through unchanged, including undeclared fields, and
    the key is dropped. The ledger stores every record's verdict. See ``moderate_item_records`` for ``refresh``.
    """

    schemas = (ITEMS,)
    ledger_columns = ("status", "product_id", "verdict", "blocked_since")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_list: Callable[[], DataFrame],
        refresh: timedelta | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._stop_list = stop_list
        self._refresh = refresh
        self.filtered = Topic(spark, f"{output}/topics", FILTERED_ITEMS.topic)

    def decode(self, records_df: DataFrame) -> DataFrame:
        return moderate_item_records(records_df, self._stop_list(), self._refresh)

    def upkeep(self) -> None:
        # A file-backed stop list must be polled even while the stream is idle, as its files may be overwritten.
        self._stop_list()

    def consume(self, records_df: DataFrame, load_id: LoadId) -> None:
        forwarded_df = records_df.filter(F.col("verdict") == FORWARDED).select(
            F.lit(None).cast("binary").alias("record_key"),
            encode_frame(F.col("body"), FILTERED_ITEMS.schema_id).alias("record_value"),
            F.col("partition_no").alias("source_partition"),
            F.col("offset_no").alias("source_offset"),
        )
        self.filtered.append(
            forwarded_df, ["source_partition", "source_offset"], load_id
        )
