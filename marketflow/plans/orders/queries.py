"""Queries for order publishing, order archiving and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.expressions import string_map
from marketflow.functions.times import DATETIME_SECONDS_FORMAT, format_time
from marketflow.jobs import order_analytics, publishing
from marketflow.jobs.order_history import OrderHistory
from marketflow.operators import orders, sales
from marketflow.operators.records import decode_published_records, get_valid_records
from marketflow.plans.dataset import Dataset
from marketflow.schemas import CANCELLED, COMPLETED, ORDER_LINE, ORDERS, PENDING
from marketflow.sources.stored import save_table
from marketflow.streaming.orders import OrderArchive

# Maps status codes in the flat ``orders`` table to order states.
STATE_BY_STATUS = {"F": COMPLETED, "P": PENDING, "O": CANCELLED}


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build orders from the flat ``orders``, ``lineitem`` and ``part`` tables, publish them and read them back."""
    data = Dataset(spark, data_dir)
    headers = data.table("orders").select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").cast("string").alias("customer_id"),
        string_map(STATE_BY_STATUS)[F.col("o_orderstatus")].alias("state"),
        format_time(F.col("o_orderdate")).alias("timestamp"),
        format_time(F.col("o_orderdate"), DATETIME_SECONDS_FORMAT).alias("order_date"),
    )
    lines = data.table("lineitem").selectExpr(
        "l_orderkey order_id", "l_linenumber line_no", "l_partkey product_id"
    )
    products = data.table("part").selectExpr(
        "p_partkey product_id", "p_name name", "p_brand brand", "p_type category"
    )
    topic = publishing.publish_orders(
        headers, lines, products, data.output("published")
    )
    return decode_published_records(topic.read(), ORDERS).select(
        *headers.columns,
        F.col("items.product_id").alias("product_ids"),
        F.col("items.name").alias("names"),
        "record_key",
        "header_hex",
    )


def archive_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the orders topic and return the archived orders."""
    data = Dataset(spark, data_dir)
    archive = OrderArchive(spark, data.output("archive"))
    archive.run(data.stream("topic_records"))
    product_ids = F.col("items.product_id").alias("product_ids")
    return archive.orders.read().select(
        "partition_no", "offset_no", *orders.ORDER_HEADER_COLUMNS, product_ids
    )


def scan_order_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text archive into typed orders, flagging and quarantining malformed lines."""
    data = Dataset(spark, data_dir)
    return order_analytics.read_text_archive(
        data.table("archive_lines"), data.output("archive-scan")
    ).select(
        "line_id",
        "readable",
        *orders.ORDER_HEADER_COLUMNS,
        F.array_size("items").alias("line_count"),
        F.col("items.name").alias("item_names"),
    )


def compact_order_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the text archive into a typed, deduplicated table and return a daily summary."""
    data = Dataset(spark, data_dir)
    compacted = order_analytics.compact_archive(
        data.table("archive_lines"), data.output("compacted")
    ).read()
    return compacted.groupBy("day").agg(
        F.count("*").alias("orders"),
        F.sum(F.col("copies") - 1).alias("copies_removed"),
        F.coalesce(F.sum(F.array_size("items.product_id")), F.lit(0)).alias(
            "order_lines"
        ),
        F.count_distinct("customer_id").alias("customers"),
    )


def consolidate_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the text archive, order table and orders topic into one row per order with its latest state."""
    data = Dataset(spark, data_dir)
    history = OrderHistory(spark, data.output("order-history"))
    history.load_archive(data.table("archive_lines"))
    history.load_table(data.orders())
    history.load_topic(data.table("topic_records"))
    return history.orders.read(
        without=["items", "email", "order_date", "timestamp"]
    ).select(
        "order_id",
        "customer_id",
        "state",
        "line_count",
        "updated_at",
        "first_sent_at",
        "versions",
        "sources",
    )


def typed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order line."""
    lines = orders.get_typed_order_lines(Dataset(spark, data_dir).orders())
    return lines.select(
        *orders.ORDER_HEADER_COLUMNS, "position", "weight", *ORDER_LINE.names
    )


def order_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order state transitions and their durations from the orders topic."""
    return orders.compute_state_transitions(
        get_valid_records(Dataset(spark, data_dir).table("topic_records"), ORDERS)
    )


def store_category_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly units, orders, buyers and cancellations by store and category, with subtotals."""
    return sales.compute_monthly_totals(Dataset(spark, data_dir).orders())


def daily_revenue_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from completed orders, using catalogue prices as of the order time."""
    data = Dataset(spark, data_dir)
    return sales.compute_daily_revenue(data.orders(), data.table("catalog_entries"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best sellers per category, for use as cold-start offers."""
    return sales.get_category_best_sellers(Dataset(spark, data_dir).orders())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of the first order."""
    return sales.compute_cohort_retention(Dataset(spark, data_dir).orders())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and overall, from stored monthly sketches."""
    data = Dataset(spark, data_dir)
    return sales.estimate_buyers(
        save_table(
            sales.build_monthly_buyer_sketches(data.orders()),
            data.output("buyer-sketches"),
        )
    )
