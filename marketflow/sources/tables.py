"""Batch and streaming readers for Parquet inputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketflow.sources.folders import Folder
from marketflow.sources.stored import StoredTable
from marketflow.workspace import get_scratch_dir

# Maximum micro-batch size, so that a large backlog is processed incrementally.
BYTES_PER_BATCH = 256 * 1024**3

# Small row groups let Spark split a batch's few files across many tasks.
_REPLAY_ROW_GROUP = 20_000


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, a folder of Parquet files, or a ``StoredTable``."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    schema: StructType | str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an append-only Parquet location, oldest files first.

    Each micro-batch reads whole files, limited by ``files_per_batch`` if given and by ``bytes_per_batch`` otherwise.
    """
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", bytes_per_batch)
    )
    reader = spark.readStream.schema(schema or read_table(spark, path).schema).option(
        *rate_limit
    )
    if Folder(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        folder, slash, name = path.rpartition("/")
        return reader.parquet(f"{folder}{slash}{{{name}}}")
    has_partition_columns = any("=" in name for name in Folder(spark, path).children())
    return reader.option("recursiveFileLookup", not has_partition_columns).parquet(path)


def backfill_stream(
    spark: SparkSession, path: str, num_batches: int, may_copy: bool = False
) -> DataFrame:
    """Stream a static table in about ``num_batches`` micro-batches, so that progress is checkpointed.

    A very large table needs more batches. Batches contain whole files, so a table with few files yields
    fewer batches, unless ``may_copy`` allows first copying its rows unchanged into enough smaller files.
    """
    df = read_table(spark, path)
    num_files = len(df.inputFiles())
    if may_copy and num_files < num_batches:
        path = get_scratch_dir(spark, "replay")
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        )
        writer.option("parquet.block.row.count.limit", _REPLAY_ROW_GROUP).parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    num_batches = max(
        num_batches, math.ceil(Folder(spark, path).size() / BYTES_PER_BATCH)
    )
    return stream_table(spark, path, max(1, round(num_files / num_batches)), df.schema)
