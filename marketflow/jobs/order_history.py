"""Merge the text archive, order tables and orders topic into one table with the latest state of each order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.functions.times import parse_time
from marketflow.operators.joins import bloom_filter_by_keys
from marketflow.operators.orders import parse_archive_lines
from marketflow.operators.partitioning import repartition_by_row_count
from marketflow.operators.records import (
    document_id,
    filter_malformed,
    validate_records,
    parse_valid_bodies,
)
from marketflow.schemas import ORDER, ORDERS
from marketflow.sources.layouts import by_key
from marketflow.sources.reductions import MergeSpec, latest_revision_by_key
from marketflow.sources.stored import StoredTable
from marketflow.workspace import materialize, store

SOURCES = ("archive", "table", "topic")
VERSIONS_PER_TASK = 100_000

# Order ids get reused, so orders have a composite key of order id and customer id.
_ORDER_KEY = ["order_id", "customer_id"]
# Among duplicates of an order with the same timestamp and state, keep the one with the most line items.
_VERSION_REDUCTION = MergeSpec(
    [*_ORDER_KEY, "sent_at", "state"],
    {f"in_{source}": "bool_or" for source in SOURCES},
    order=["line_count", "items", "email", "order_date", "timestamp"],
)


class _OrderTable(StoredTable):
    """A table that writes new rows without a shuffle, as full orders are too large to reshuffle just for fewer files."""

    shuffles_new_rows = False

    def loaded_for(self, orders: DataFrame) -> DataFrame:
        """Return the unmerged rows of every load for these orders, plus any Bloom filter false positives."""
        return bloom_filter_by_keys(
            self._read(self.folders()), orders.select(*_ORDER_KEY)
        )


class OrderHistory:
    """Maintains the distinct order ``versions``, the current ``orders``, and a ``quarantine`` of invalid input.

    Merges are idempotent for all three tables, so loads may overlap, arrive out of order,
    and be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.versions = _OrderTable(
            spark, f"{output}/versions", by_key("order_id"), _VERSION_REDUCTION
        )
        self.orders = _OrderTable(
            spark,
            f"{output}/orders",
            by_key("order_id"),
            latest_revision_by_key(*_ORDER_KEY),
        )
        quarantine_spec = MergeSpec(["source", "origin", "content"], {"reason": "min"})
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", reduction=quarantine_spec
        )

    def load_archive(self, lines: DataFrame) -> None:
        """Merge lines of the text archive (file_name, line_text)."""
        parsed = parse_archive_lines(lines)
        reason = F.when(~F.col("readable"), "unreadable_line")
        self._load(
            materialize(
                _validate_orders(
                    _with_source_metadata(
                        parsed, F.col("file_name"), F.col("line_text"), reason
                    )
                )
            ),
            "archive",
        )

    def load_table(self, orders: DataFrame) -> None:
        """Merge typed orders."""
        content = F.to_json(F.struct(*ORDER.names))
        self._load(
            _validate_orders(
                _with_source_metadata(orders, F.col("order_id"), content, F.lit(None))
            ),
            "table",
        )

    def load_topic(self, topic_log: DataFrame) -> None:
        """Merge the records of the orders topic. Tombstones do not delete orders."""
        records = materialize(validate_records(topic_log, ORDERS))
        valid = _with_source_metadata(
            parse_valid_bodies(records, ORDERS, "body"),
            document_id(),
            F.col("body"),
            F.lit(None),
        )
        malformed = _with_source_metadata(
            filter_malformed(records),
            document_id(),
            F.col("record_value"),
            F.col("reason"),
        )
        self._load(
            materialize(
                _validate_orders(valid.unionByName(malformed, allowMissingColumns=True))
            ),
            "topic",
        )

    def _load(self, validated: DataFrame, source: str) -> None:
        """Update both order tables from a single shuffle of the new rows and their orders' stored versions.

        The input is scanned only once before that shuffle. The resulting keys and validation results
        are used to populate the quarantine, look up the stored versions and size the partitions.
        """
        is_valid = F.col("reason").isNull()
        origin = F.when(~is_valid, F.col("origin")).alias("origin")
        validation_results, valid_count = _materialize_and_count(
            validated.select(*_ORDER_KEY, origin, "content", "reason"), is_valid
        )
        invalid = validation_results.filter(~is_valid)
        self.quarantine.merge(
            invalid.select(F.lit(source).alias("source"), "origin", "content", "reason")
        )

        valid = validated.filter(is_valid)
        line_count = F.coalesce(F.array_size("items"), F.lit(0)).alias("line_count")
        source_flags = (F.lit(name == source).alias(f"in_{name}") for name in SOURCES)
        incoming = valid.select(
            *ORDER.names,
            "sent_at",
            line_count,
            *source_flags,
            F.lit(True).alias("arrived"),
        )
        versions = self._with_stored_versions(
            incoming, validation_results.filter(is_valid), valid_count
        )
        versions = store(_with_order_totals(versions), "order-versions")
        self.versions.append(
            versions.filter("arrived").select(incoming.columns).drop("arrived")
        )
        aggregate_columns = ["updated_at", "first_sent_at", "versions", "sources"]
        self.orders.append(
            versions.filter("current").select(
                *ORDER.names, "line_count", *aggregate_columns
            )
        )

    def _with_stored_versions(
        self, incoming: DataFrame, order_keys: DataFrame, row_count: int
    ) -> DataFrame:
        """Union the ``row_count`` incoming rows with the stored versions for ``order_keys``, and deduplicate.

        The result may include a few other orders because of Bloom filter false positives.
        """
        df = incoming
        if self.versions.exists():
            stored, stored_count = _materialize_and_count(
                self.versions.loaded_for(order_keys), F.lit(True)
            )
            df = df.unionByName(stored.withColumn("arrived", F.lit(False)))
            row_count = row_count + stored_count
        # Repartition small loads by order key too, to avoid shuffling by version and then again by order.
        partitioned = repartition_by_row_count(
            df.repartition(*_ORDER_KEY), _ORDER_KEY, row_count, VERSIONS_PER_TASK
        )
        return replace(
            _VERSION_REDUCTION,
            aggregates={**_VERSION_REDUCTION.aggregates, "arrived": "bool_or"},
        ).apply(partitioned)


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.count_if(condition).alias("rows"))),
        observation.get["rows"],
    )


def _validate_orders(df: DataFrame) -> DataFrame:
    """Add ``sent_at``, set ``reason`` for missing ids or bad timestamps, and keep ``content`` for invalid rows only."""
    has_missing_id = F.col("order_id").isNull() | F.col("customer_id").isNull()
    rejection_reason = F.when(has_missing_id, "missing_id").when(
        F.col("sent_at").isNull(), "unreadable_time"
    )
    return (
        df.withColumn("sent_at", parse_time(F.col("timestamp")))
        .withColumn("reason", F.coalesce("reason", rejection_reason))
        .withColumn("content", F.when(F.col("reason").isNotNull(), F.col("content")))
    )


def _with_source_metadata(
    df: DataFrame, origin: Column, content: Column, reason: Column
) -> DataFrame:
    """Select the available order fields, plus each row's origin, raw content and rejection reason, if any."""
    fields = [name for name in ORDER.names if name in df.columns]
    return df.select(
        *fields, origin, content.cast("binary"), reason.cast("string")
    ).toDF(*fields, "origin", "content", "reason")


def _with_order_totals(versions: DataFrame) -> DataFrame:
    """Return all versions of the incoming orders, with per-order aggregates and the latest flagged ``current``.

    Timestamp ties are broken by state in ascending order, nulls last.
    """
    latest_first = Window.partitionBy(*_ORDER_KEY).orderBy(
        F.desc("sent_at"), F.asc_nulls_last("state")
    )
    order_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "current": F.row_number().over(latest_first) == 1,
        "updated_at": F.max("sent_at").over(order_window),
        "first_sent_at": F.min("sent_at").over(order_window),
        "versions": F.count("*").over(order_window),
        "sources": F.concat_ws(
            ",",
            *(
                F.when(F.bool_or(f"in_{source}").over(order_window), source)
                for source in SOURCES
            ),
        ),
        "touched": F.bool_or("arrived").over(order_window),
    }
    return versions.withColumns(window_columns).filter("touched").drop("touched")
