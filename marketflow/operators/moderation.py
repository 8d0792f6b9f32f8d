"""Parse the product stop list and apply it to items, orders and the catalogue.

A stop list is a table with one row per blocked ``product_id``. Ids are matched as exact strings. The
list grows with the catalogue, so its joins never use a broadcast hint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json_values import (
    elements,
    json_type,
    get_field,
    parse_strict_object,
)
from marketflow.functions.times import ceil_time, utc_date
from marketflow.operators.joins import join_lookup
from marketflow.operators.orders import select_line_fields, parse_order_timestamps
from marketflow.operators.records import (
    TOMBSTONE,
    VALID,
    drop_redeliveries,
    validate_records,
    with_typed_body,
)
from marketflow.schemas import COMPLETED, ITEMS
from marketflow.sources.reductions import MergeSpec

FORWARDED = "forwarded"
BLOCKED = "blocked"
QUARANTINED = "quarantined"

STOP_LIST_REFRESH = timedelta(seconds=10)
STOP_LIST_SCHEMA = "product_id string, blocked_at timestamp, first_file_no bigint"

# Deduplicates a union of stop lists, keeping each product's earliest block.
EARLIEST_BLOCK = MergeSpec(
    ["product_id"], order=["blocked_at", "first_file_no"], pick="min_by"
)


def parse_stop_list(files: DataFrame) -> DataFrame:
    """Parse and merge saved files (file_no, written_at, content) into a single stop list.

    Blocked ids are the strings in the ``product_id`` array of each file's JSON object. Any other
    content is ignored. Files are additive: one cannot unblock a product listed by another.
    """
    entries = files.select(
        F.explode(
            elements(get_field(parse_strict_object(F.col("content")), "product_id"))
        ).alias("entry"),
        F.col("written_at").alias("blocked_at"),
        F.col("file_no").alias("first_file_no"),
    )
    ids = entries.filter(json_type(F.col("entry")) == "string").withColumn(
        "product_id", F.col("entry").cast("string")
    )
    return EARLIEST_BLOCK.apply(ids.select("product_id", "blocked_at", "first_file_no"))


def filter_allowed(items: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return the rows whose product is not blocked. Null product ids cannot be checked and are dropped."""
    items_with_id = items.filter(F.col("product_id").isNotNull())
    return join_lookup(
        items_with_id, stop_list.select("product_id"), "product_id", "left_anti"
    )


def blocked(items: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return the rows whose product is blocked."""
    return join_lookup(items, stop_list.select("product_id"), "product_id", "left_semi")


def flag_blocked(items: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Add a boolean ``blocked`` column, dropping rows with a null product id."""
    flags = stop_list.select("product_id", F.lit(True).alias("blocked"))
    joined = join_lookup(
        items.filter(F.col("product_id").isNotNull()), flags, "product_id", "left"
    )
    return joined.withColumn("blocked", F.col("blocked").isNotNull())


def moderate_item_records(
    log: DataFrame, stop_list: DataFrame, refresh_interval: timedelta | None = None
) -> DataFrame:
    """Assign each record of the items topic a ``verdict``: forwarded, blocked, quarantined or tombstone.

    Without ``refresh_interval``, every listed product is blocked. With it, ``blocked_since`` is the
    block's write time rounded up to a multiple of the interval. The block applies only to records
    timestamped at or after that time, so a replay produces the same verdicts as the live run.
    """
    status = F.col("status")
    product_id = F.col("product_id")
    items = (
        with_typed_body(validate_records(log, ITEMS), ITEMS, "product_id")
        .withColumn("product_id", product_id["product_id"])
        .withColumn(
            "status",
            F.when(
                (status == VALID) & product_id.isNull(), "missing_product_id"
            ).otherwise(status),
        )
    )
    effective_at = (
        ceil_time(F.col("blocked_at"), refresh_interval)
        if refresh_interval
        else F.col("blocked_at")
    )
    joined = join_lookup(
        items,
        stop_list.select("product_id", effective_at.alias("blocked_since")),
        "product_id",
        "left",
    )
    blocked_since = F.col("blocked_since")
    if refresh_interval:
        joined = joined.withColumn(
            "blocked_since", F.when(blocked_since <= F.col("record_ts"), blocked_since)
        )
    verdict = (
        F.when(status == TOMBSTONE, TOMBSTONE)
        .when(status != VALID, QUARANTINED)
        .when(blocked_since.isNotNull(), BLOCKED)
    )
    return joined.withColumn("verdict", verdict.otherwise(FORWARDED))


def count_daily_verdicts(moderated_records: DataFrame) -> DataFrame:
    """Count records and distinct products per UTC day, verdict and status. Each record is counted exactly once."""
    return (
        drop_redeliveries(moderated_records)
        .groupBy(utc_date(F.col("record_ts")).alias("day"), "verdict", "status")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def find_orders_after_block(orders: DataFrame, stop_list: DataFrame) -> DataFrame:
    """For each blocked product, summarize the orders containing it that were sent at or after its block time."""
    blocks = stop_list.select("product_id", "blocked_at")
    lines = join_lookup(
        select_line_fields(parse_order_timestamps(orders), "product_id"),
        blocks,
        "product_id",
    )
    violations = (
        lines.filter(F.col("sent_at") >= F.col("blocked_at"))
        .groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct(
                F.when(F.col("state") == COMPLETED, F.col("order_id"))
            ).alias("completed_orders"),
            F.max("sent_at").alias("last_ordered_at"),
        )
    )
    return blocks.join(violations, "product_id", "left").fillna(
        0, ["orders", "customers", "completed_orders"]
    )


def find_relisted_products(catalog: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Find unblocked products that share a SKU with a blocked one, ignoring case and surrounding spaces.

    Blocked listings are pre-aggregated by SKU and by (SKU, store) to avoid a many-to-many join
    when a SKU has many products on both sides.
    """
    normalized = catalog.select(
        "product_id", F.lower(F.trim("sku")).alias("sku_key"), "store_id"
    )
    listings = flag_blocked(normalized.filter(F.col("sku_key") != ""), stop_list)
    blocked_listings = listings.filter("blocked")
    blocked_skus = blocked_listings.groupBy("sku_key").agg(
        F.min("product_id").alias("blocked_product_id"),
        F.count_distinct("product_id").alias("blocked_products"),
    )
    blocked_store_skus = blocked_listings.groupBy("sku_key", "store_id").agg(
        F.count("*").alias("store_listings")
    )
    relisted = join_lookup(listings.filter(~F.col("blocked")), blocked_skus, "sku_key")
    return (
        join_lookup(relisted, blocked_store_skus, ["sku_key", "store_id"], "left")
        .groupBy("product_id", "sku_key", "blocked_product_id", "blocked_products")
        .agg((F.count("store_listings") > 0).alias("same_store"))
    )
