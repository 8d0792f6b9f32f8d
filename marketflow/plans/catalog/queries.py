"""Queries for the current catalogue, price history and reconciliation with orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import catalog
from marketflow.operators.records import RECORD_ORDER, get_valid_records
from marketflow.plans.dataset import Dataset
from marketflow.schemas import ITEMS
from marketflow.sources.stored import save_table
from marketflow.streaming.catalog import CurrentCatalog


def current_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the items topic into a table in micro-batches and return each product's latest version."""
    dataset = Dataset(spark, data_dir)
    job = CurrentCatalog(spark, dataset.output("catalog"))
    job.run(dataset.replay("topic_records", batches=2))
    return job.products.read().select(
        "product_id",
        *RECORD_ORDER,
        "name",
        "category",
        "price.*",
        "stock.available",
        "store_id",
        "first_seen",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price intervals from the items topic and return the saved history table."""
    dataset = Dataset(spark, data_dir)
    history = catalog.price_history(
        get_valid_records(dataset.table("topic_records"), ITEMS)
    )
    return save_table(history, dataset.output("price-history"))


def order_line_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's order lines that match the catalogue, differ from it, or reference no known product."""
    dataset = Dataset(spark, data_dir)
    return catalog.audit_order_lines(dataset.orders(), dataset.table("catalog_entries"))
