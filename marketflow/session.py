"""Spark session setup and recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that can be changed on a running session. They affect performance only, not results.
RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Records and samples compress very well, so even a partition under 1 MB justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Static size estimates ignore compression and exploded rows. Use them only for tiny tables, and
# otherwise let AQE choose broadcast joins from runtime shuffle statistics.
BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Micro-batches repeat the same plans; cache their generated classes to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "marketflow",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | dict(overrides or {})).getOrCreate()
    _apply_default_settings(spark)
    return spark


def _apply_default_settings(spark: SparkSession) -> None:
    """Apply the recommended runtime settings unless already set by the cluster or the caller."""
    has_broadcast_override = any(
        spark.conf.get(name, None) for name in BROADCAST_SETTINGS
    )
    for name, value in (
        RUNTIME_SETTINGS
        if has_broadcast_override
        else RUNTIME_SETTINGS | BROADCAST_SETTINGS
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
