"""Publish products, orders and search events as validated, framed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.orders import assemble_orders
from marketflow.operators.records import encode_records
from marketflow.operators.search_activity import build_search_events
from marketflow.schemas import ITEMS, ORDERS, SEARCHES, TopicSchema
from marketflow.sources.files import read_catalog_files
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.sources.topics import Topic
from marketflow.workspace import materialize


def rejected_records_table(
    spark: SparkSession, output: str, schema: TopicSchema
) -> StoredTable:
    """Return a topic's dead-letter table, which holds each rejected row with its body and rejection reason."""
    return StoredTable(spark, f"{output}/rejected/{schema.topic}")


def _publish_records(
    encoded: DataFrame,
    schema: TopicSchema,
    order_by: Sequence[str],
    output: str,
    load: LoadId | None,
) -> Topic:
    spark = encoded.sparkSession
    is_rejected = F.col("reason").isNotNull()
    records = materialize(
        encoded.select(
            *order_by,
            "record_key",
            "record_value",
            "reason",
            "violations",
            F.when(is_rejected, F.col("body")).alias("body"),
        )
    )
    rejected = records.filter(is_rejected).drop("record_key", "record_value")
    rejected_records_table(spark, output, schema).append(
        rejected.hint("rebalance"), load
    )
    topic = Topic(spark, f"{output}/topics", schema.topic)
    topic.append(
        records.filter(~is_rejected).select(*order_by, "record_key", "record_value"),
        order_by,
        load,
    )
    return topic


def publish_catalog(
    spark: SparkSession, catalog_path: str, output: str, load: LoadId | None = None
) -> Topic:
    """Publish every entry of the JSON catalog files to the items topic, keyed by product id.

    Each run appends the full catalog again. Pass a ``load`` id to make retries idempotent.
    """
    entries = read_catalog_files(spark, catalog_path).withColumn(
        "tags", F.array_compact("tags")
    )
    has_defect = F.col("defect").isNotNull()
    encoded = encode_records(entries, ITEMS, key="product_id").withColumns(
        {
            "reason": F.coalesce("defect", "reason"),
            "violations": F.when(has_defect, F.col("findings")).otherwise(
                F.col("violations")
            ),
            "body": F.when(has_defect, F.col("source")).otherwise(F.col("body")),
        }
    )
    return _publish_records(encoded, ITEMS, ["file_name", "entry_no"], output, load)


def publish_orders(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    output: str,
    load: LoadId | None = None,
) -> Topic:
    """Assemble nested orders (see ``assemble_orders``) and publish them, keyed by order id."""
    encoded = encode_records(
        assemble_orders(headers, lines, products), ORDERS, key="order_id"
    )
    return _publish_records(encoded, ORDERS, ["timestamp", "order_id"], output, load)


def log_searches(requests: DataFrame, output: str, load: LoadId | None = None) -> Topic:
    """Publish one event for each search request that has a user and a query, even if it has no hits."""
    return _publish_records(
        encode_records(build_search_events(requests), SEARCHES),
        SEARCHES,
        ["timestamp", "request_id"],
        output,
        load,
    )
