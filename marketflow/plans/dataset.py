"""Access to the input tables used by the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.moderation import filter_allowed, parse_stop_list
from marketflow.operators.series import parse_samples
from marketflow.sources.tables import backfill_stream, read_table, stream_table
from marketflow.workspace import get_scratch_dir

# Offers and models are built from orders before this cutoff and evaluated on the remaining orders.
HOLDOUT_START = datetime(2025, 6, 1, tzinfo=UTC)


class Dataset:
    """A directory of tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path to a table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        return read_table(self.spark, self.path(table_name))

    def stream(self, table_name: str) -> DataFrame:
        """Read a full table as a stream without copying its files."""
        return stream_table(self.spark, self.path(table_name))

    def replay(self, table_name: str, batches: int) -> DataFrame:
        """Replay a full table as a stream of about ``batches`` micro-batches, splitting its files if necessary."""
        return backfill_stream(
            self.spark, self.path(table_name), batches, may_copy=True
        )

    def output(self, purpose: str) -> str:
        """Return a new scratch directory for a job's topics, tables and checkpoints."""
        return get_scratch_dir(self.spark, purpose)

    def orders(self) -> DataFrame:
        """Read the validated, nested customer orders."""
        return self.table("customer_orders")

    def samples(self) -> DataFrame:
        """Read the stored time series samples and parse their labels."""
        return parse_samples(self.table("metric_samples"))

    def stop_list(self) -> DataFrame:
        """Return the products listed in the stop-list files that exist at call time."""
        return parse_stop_list(self.table("stop_list_files"))

    def moderated_catalog(self) -> DataFrame:
        """Return the catalogue entries that are not blocked by the stop list."""
        return filter_allowed(self.table("catalog_entries"), self.stop_list())
