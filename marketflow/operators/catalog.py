"""Product catalog history: product versions, price validity periods, and order line audits against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.times import parse_time
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import runs
from marketflow.operators.orders import order_lines
from marketflow.operators.records import RECORD_ORDER
from marketflow.schemas import ORDER_LINE


def get_product_versions(item_records: DataFrame) -> DataFrame:
    """Return item records that have a product id, with ``first_seen`` initialized to ``record_ts`` before merging."""
    return item_records.filter(F.col("product_id").isNotNull()).withColumn(
        "first_seen", F.col("record_ts")
    )


def price_history(item_records: DataFrame) -> DataFrame:
    """Return one row per product and price period (SCD Type 2), collapsing consecutive records with the same price."""
    prices = get_product_versions(item_records).select(
        "product_id", *RECORD_ORDER, "price.amount", "price.currency"
    )
    return runs(prices, ["product_id"], RECORD_ORDER, ["amount", "currency"]).select(
        "product_id",
        F.col("run_no").cast("int").alias("version"),
        "amount",
        "currency",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_rows").alias("records"),
    )


def get_list_price_history(catalog: DataFrame) -> DataFrame:
    """Return each product's ``price`` per parseable update time (``valid_from``), keeping the last entry on ties."""
    parsed = catalog.withColumn("valid_from", parse_time(F.col("updated_at")))
    valid_entries = parsed.filter(F.col("price.amount").isNotNull()).dropna(
        subset=["product_id", "valid_from"]
    )
    return valid_entries.groupBy("product_id", "valid_from").agg(
        F.max_by("price", "entry_no").alias("price")
    )


def audit_order_lines(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each store's order lines by whether their product details match a catalog entry.

    Order lines and catalog entries are unioned and grouped by their details, which avoids join
    fan-out from duplicate lines or multiple entries per product.
    """
    detail_cols = ORDER_LINE.names
    lines = order_lines(orders).select(*detail_cols, F.lit(False).alias("is_entry"))
    variants = (
        lines.unionByName(catalog.select(*detail_cols, F.lit(True).alias("is_entry")))
        .groupBy(*detail_cols)
        .agg(
            F.count_if(~F.col("is_entry")).alias("lines"),
            F.bool_or("is_entry").alias("listed"),
        )
        .filter(F.col("lines") > 0)
    )
    entry_counts = catalog.groupBy("product_id").agg(F.count("*").alias("entries"))
    status = (
        F.when(F.col("product_id").isNull(), "no_id")
        .when(F.col("entries").isNull(), "unknown_product")
        .when(F.col("listed"), "match")
        .otherwise("differs")
    )
    return (
        join_lookup(variants, entry_counts, "product_id", "left")
        .groupBy("store_id", status.alias("status"))
        .agg(
            F.sum("lines").alias("order_lines"),
            F.count_distinct("product_id").alias("products"),
        )
    )
