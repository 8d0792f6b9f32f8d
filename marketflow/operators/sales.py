"""Sales reports over nested orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.times import utc_date, utc_month, utc_week
from marketflow.operators.catalog import get_list_price_history
from marketflow.operators.ordering import as_of_join, top_k_per_group
from marketflow.operators.orders import select_line_fields, parse_order_timestamps
from marketflow.schemas import CANCELLED, COMPLETED
from marketflow.workspace import materialize

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
BUYER_SKETCH_BITS = 14


def compute_monthly_totals(orders: DataFrame) -> DataFrame:
    """Roll up units, cancellations, orders and buyers by month, store and category.

    ``level`` distinguishes subtotal nulls from lines that have no store or category.
    """
    dated_orders_df = parse_order_timestamps(orders).withColumn(
        "month", utc_month(F.col("sent_at"))
    )
    level = (
        F.when(F.grouping("month") == 1, "total")
        .when(F.grouping("store_id") == 1, "month")
        .when(F.grouping("category") == 1, "store")
        .otherwise("category")
    )
    totals_df = (
        select_line_fields(dated_orders_df, "store_id", "category")
        .rollup("month", "store_id", "category")
        .agg(
            level.alias("level"),
            F.count("*").alias("units"),
            F.count_if(F.col("state") == CANCELLED).alias("cancelled_units"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return totals_df.select("level", *totals_df.drop("level").columns)


def compute_daily_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute daily revenue from completed orders, using the list price in effect when each order was sent."""
    completed_df = parse_order_timestamps(orders.filter(F.col("state") == COMPLETED))
    # Deduplicate on a hash of the order to keep its long text fields out of the shuffle.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*orders.columns)), 256))
    deduplicated_df = completed_df.select(
        digest.alias("digest"), "sent_at", F.col("items.product_id").alias("ids")
    ).distinct()
    units_sold_df = (
        deduplicated_df.select(F.explode("ids").alias("product_id"), "sent_at")
        .groupBy("product_id", "sent_at")
        .agg(F.count("*").alias("units"))
    )
    prices_df = get_list_price_history(catalog).withColumnRenamed(
        "valid_from", "sent_at"
    )
    return (
        as_of_join(units_sold_df, prices_df, ["product_id"], "sent_at", "price")
        .groupBy(
            utc_date(F.col("sent_at")).alias("day"),
            F.col("price").isNotNull().alias("priced"),
            "price.currency",
        )
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("price.amount")).alias("revenue"),
        )
    )


def get_category_best_sellers(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return each category's top ``k`` products by order line count, with their share of the category."""
    lines_df = select_line_fields(orders, "category", "product_id").dropna(
        subset=["category", "product_id"]
    )
    sales_df = materialize(
        lines_df.groupBy("category", "product_id").agg(
            F.count("*").alias("units"), F.count_distinct("customer_id").alias("buyers")
        )
    )
    totals_df = sales_df.groupBy("category").agg(F.sum("units").alias("category_units"))
    top_products_df = top_k_per_group(
        sales_df, ["category"], [F.desc("units"), "product_id"], k
    ).join(totals_df, "category")
    share = F.col("units") / F.col("category_units")
    return top_products_df.select(
        "category", "rank", "product_id", "units", "buyers", share.alias("share")
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    customer_weeks_df = (
        parse_order_timestamps(orders)
        .select("customer_id", utc_week(F.col("sent_at")).alias("week"))
        .distinct()
    )
    # Both windows have at most one row per calendar week, so a busy customer or cohort causes no skew.
    activity_df = (
        customer_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohorts_df = activity_df.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_week"))
    )
    return cohorts_df.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute exact ``units`` and a HyperLogLog ``sketch`` of the buyers per category and month."""
    dated_orders_df = parse_order_timestamps(orders).withColumn(
        "month", utc_month(F.col("sent_at"))
    )
    lines_df = select_line_fields(dated_orders_df, "category").filter(
        F.col("category").isNotNull()
    )
    # Hash the customer ID because the sketch skips empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), BUYER_SKETCH_BITS)
    return lines_df.groupBy("category", "month").agg(
        F.count("*").alias("units"), buyer_sketch.alias("sketch")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category for each month and for ``all`` time, using only the sketches."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("units").alias("units"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )
