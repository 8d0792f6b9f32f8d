"""Queries for stop-list ingestion, product stream moderation and moderation audits."""

from __future__ import annotations

from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.framing import frame_body, frame_header_hex, utf8_text
from marketflow.jobs.upkeep import purge_blocked
from marketflow.operators import moderation
from marketflow.operators.records import (
    POSITION_COLUMNS,
    drop_redeliveries,
    validate_records,
    parse_valid_bodies,
)
from marketflow.plans.dataset import Dataset
from marketflow.schemas import ITEMS
from marketflow.sources.layouts import by_key
from marketflow.sources.stored import StoredTable
from marketflow.streaming.moderation import Moderation, StopListIngestion
from marketflow.streaming.takedown import ProductTakedown


def block_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the saved stop-list files into the stop-list table and return it."""
    data = Dataset(spark, data_dir)
    ingestion = StopListIngestion(spark, data.output("stop-list"))
    ingestion.run(data.replay("stop_list_files", batches=2))
    return ingestion.read()


def moderate_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the items topic against the full stop list and return the filtered topic."""
    data = Dataset(spark, data_dir)
    job = Moderation(spark, data.output("moderation"), data.stop_list)
    job.run(data.stream("topic_records"))
    value = F.col("record_value")
    return job.filtered.read().select(
        "source_partition",
        "source_offset",
        F.from_json(frame_body(value), "product_id string")["product_id"].alias(
            "product_id"
        ),
        utf8_text(F.col("record_key")).alias("record_key"),
        frame_header_hex(value).alias("header_hex"),
        frame_body(value).alias("body"),
    )


def moderate_with_live_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product record's verdict, with new blocks taking effect at the next stop-list refresh."""
    data = Dataset(spark, data_dir)
    job = Moderation(
        spark,
        data.output("moderation"),
        data.stop_list,
        refresh=moderation.STOP_LIST_REFRESH,
    )
    job.run(data.replay("topic_records", batches=2))
    moderated = job.ledger.read().filter(
        F.col("verdict").isin(moderation.FORWARDED, moderation.BLOCKED)
    )
    return moderated.select(
        "partition_no",
        "offset_no",
        "record_ts",
        "product_id",
        "verdict",
        "blocked_since",
    )


def blocked_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moderation log of all product records blocked by the stop list."""
    data = Dataset(spark, data_dir)
    items = parse_valid_bodies(
        validate_records(data.table("topic_records"), ITEMS), ITEMS
    )
    projected = items.select(
        *POSITION_COLUMNS, "record_ts", "product_id", "name", "store_id"
    )
    return (
        drop_redeliveries(moderation.blocked(projected, data.stop_list()))
        .select(projected.columns)
        .drop("topic")
    )


def moderation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product records per day by verdict: forwarded, blocked, or the reason for rejection."""
    data = Dataset(spark, data_dir)
    return moderation.count_daily_verdicts(
        moderation.moderate_item_records(data.table("topic_records"), data.stop_list())
    )


def purge_blocked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as documents, delete blocked products, and return before and after counts per store."""
    data = Dataset(spark, data_dir)
    documents = StoredTable(spark, data.output("documents"), by_key("product_id"))
    documents.append(
        data.table("catalog_entries").filter(F.col("product_id").isNotNull())
    )
    deleted = purge_blocked(documents, data.stop_list()).select(
        "store_id", F.col("product_id").alias("deleted_id")
    )
    return (
        deleted.unionByName(
            documents.read().select("store_id"), allowMissingColumns=True
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("documents_before"),
            F.count_if(F.col("deleted_id").isNull()).alias("documents_left"),
            F.count_distinct("deleted_id").alias("products_removed"),
        )
    )


def product_takedown_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's final status when stop-list files arrive after moderation and indexing have started."""
    data = Dataset(spark, data_dir)
    files = data.table("stop_list_files")
    poll_results = chain([files.limit(0)], repeat(files))
    job = ProductTakedown(spark, data.output("takedown"), lambda: next(poll_results))
    job.follow(data.replay("topic_records", batches=2))
    return job.report()


def orders_of_blocked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed for each product after it was blocked."""
    data = Dataset(spark, data_dir)
    return moderation.find_orders_after_block(data.orders(), data.stop_list())


def relisted_blocked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocked products relisted with the same SKU under a different product ID."""
    data = Dataset(spark, data_dir)
    return moderation.find_relisted_products(
        data.table("catalog_entries"), data.stop_list()
    )
