"""Customer purchase totals and product recommendations.

The published figures count each line of an n-line order n times, which favours products bought in
large orders. That weighting is the default here; ``weighted=False`` gives unweighted line counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.text import parse_int
from marketflow.operators.joins import join_lookup
from marketflow.operators.moderation import filter_allowed
from marketflow.operators.ordering import (
    with_row_number,
    with_group_ranks,
    top_k_per_group,
)
from marketflow.operators.orders import select_line_fields, parse_order_timestamps
from marketflow.schemas import COMPLETED
from marketflow.workspace import materialize

OFFERS_PER_USER = 3
OFFERS_PER_REQUEST = 10


def filter_by_state(orders: DataFrame, *states: str) -> DataFrame:
    """Return the orders in the given states. Without this filter, counts include cancelled and pending orders."""
    return orders.filter(F.col("state").isin(*states))


def customer_totals(orders: DataFrame) -> DataFrame:
    """Compute weighted ``items_purchased`` and unweighted ``lines_bought`` for each customer with order lines."""
    order_sizes = orders.select(
        "customer_id", F.array_size("items.product_id").cast("long").alias("lines")
    )
    line_count = F.col("lines")
    return (
        order_sizes.filter(line_count > 0)
        .groupBy("customer_id")
        .agg(
            F.sum(line_count * line_count).alias("items_purchased"),
            F.sum(line_count).alias("lines_bought"),
        )
    )


def with_int32_totals(totals: DataFrame) -> DataFrame:
    """Add ``items_purchased_int`` for consumers with 32-bit counters; null on overflow."""
    return totals.withColumn(
        "items_purchased_int", F.col("items_purchased").try_cast("int")
    )


def rank_customers(totals: DataFrame) -> DataFrame:
    """Add each customer's ``position`` by items purchased, descending, breaking ties by id."""
    return with_row_number(
        totals, [F.desc("items_purchased"), "customer_id"], "position"
    )


def top_customers(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by items purchased with their ``position``, avoiding a full sort."""
    top_k = totals.orderBy(F.desc("items_purchased"), "customer_id").limit(k)
    entry = F.struct(
        (-F.col("items_purchased")).alias("order"), "customer_id", "items_purchased"
    )
    ranked = top_k.agg(F.sort_array(F.collect_list(entry)).alias("podium")).select(
        F.posexplode("podium")
    )
    return ranked.select(
        (F.col("pos") + 1).alias("position"), "col.customer_id", "col.items_purchased"
    )


def purchases(lines: DataFrame) -> DataFrame:
    """Rename ``customer_id`` to ``user_id`` and parse ``product_id`` as an integer, null if unparseable."""
    return lines.withColumnRenamed("customer_id", "user_id").withColumn(
        "product_id", parse_int(F.col("product_id"))
    )


def count_user_products(
    orders: DataFrame, weighted: bool = True, per: Sequence[str] = ()
) -> DataFrame:
    """Count purchases per user and product as ``product_cnt`` (weighted by default) and unweighted ``line_cnt``.

    ``per`` lists additional columns of ``orders`` to group by.
    """
    return (
        purchases(select_line_fields(orders, "product_id"))
        .groupBy(*per, "user_id", "product_id")
        .agg(
            (F.sum("weight") if weighted else F.count("*")).alias("product_cnt"),
            F.count("*").alias("line_cnt"),
        )
    )


def select_top_products(counts: DataFrame, k: int = OFFERS_PER_USER) -> DataFrame:
    """Return each user's top ``k`` products by ``product_cnt``, breaking ties by id with nulls first."""
    ranked = top_k_per_group(
        counts, ["user_id"], [F.desc("product_cnt"), "product_id"], k
    )
    return ranked.select("user_id", "rank", "product_id", "product_cnt")


def get_top_products(
    orders: DataFrame, k: int = OFFERS_PER_USER, weighted: bool = True
) -> DataFrame:
    """Return each customer's ``k`` most purchased products."""
    return select_top_products(count_user_products(orders, weighted), k)


def get_top_completed_products(
    orders: DataFrame, stop_list: DataFrame, k: int = OFFERS_PER_USER
) -> DataFrame:
    """Return each user's top ``k`` products by unweighted completed purchases, excluding blocked or unparseable ids."""
    lines = filter_allowed(
        select_line_fields(filter_by_state(orders, COMPLETED), "product_id"), stop_list
    )
    valid_lines = purchases(lines).filter(F.col("product_id").isNotNull())
    return select_top_products(
        valid_lines.groupBy("user_id", "product_id").agg(
            F.count("*").alias("product_cnt")
        ),
        k,
    )


def rank_user_products(counts: DataFrame) -> DataFrame:
    """Rank all of each user's products by weighted count (``rank``) and unweighted count (``plain_rank``)."""
    sort_keys = {
        "rank": [-F.col("product_cnt"), "product_id"],
        "plain_rank": [-F.col("line_cnt"), "product_id"],
    }
    return with_group_ranks(counts, ["user_id"], sort_keys)


def collect_offer_lists(offers: DataFrame) -> DataFrame:
    """Collect each user's offered product ids into an array, sorted by count and then id, both descending."""
    sorted_offers = F.sort_array(
        F.collect_list(F.struct("product_cnt", "product_id")), asc=False
    )
    return offers.groupBy("user_id").agg(
        sorted_offers["product_id"].alias("product_ids")
    )


def filter_offer_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose command is ``recommend``."""
    return requests.filter(F.col("command") == "recommend")


def lookup_offers(
    offers: DataFrame,
    requests: DataFrame,
    order_by: Sequence[Column | str],
    limit: int = OFFERS_PER_REQUEST,
) -> DataFrame:
    """Join each ``recommend`` request to its user's top ``limit`` offers, matching user ids case-insensitively.

    Offers are limited per user before the join.
    """
    keyed_offers = offers.withColumn("user_key", F.lower("user_id")).filter(
        F.col("user_id").isNotNull()
    )
    keyed_requests = filter_offer_requests(requests).select(
        "request_id", F.lower("user_id").alias("user_key")
    )
    return join_lookup(
        keyed_requests,
        top_k_per_group(keyed_offers, ["user_key"], order_by, limit, "position"),
        "user_key",
    ).drop("user_key")


def backtest(
    orders: DataFrame, cutoff: datetime, k: int = OFFERS_PER_USER
) -> DataFrame:
    """Build offers from orders before ``cutoff`` using three methods, and evaluate them against later purchases.

    ``weighted`` and ``plain`` offer each user's own top products; ``popular`` offers the overall best
    sellers. Only users with purchases on both sides of the cutoff are evaluated.
    """
    lines = select_line_fields(parse_order_timestamps(orders), "product_id").filter(
        F.col("product_id").isNotNull()
    )
    is_before_cutoff = F.col("sent_at") < F.lit(cutoff)
    user_products = materialize(
        lines.groupBy("customer_id", "product_id").agg(
            F.sum(F.when(is_before_cutoff, F.col("weight"))).alias("weighted"),
            F.count_if(is_before_cutoff).alias("plain"),
            F.bool_or(~is_before_cutoff).alias("hit"),
        )
    )
    history = user_products.filter(F.col("plain") > 0)
    sales = history.groupBy("product_id").agg(F.sum("plain").alias("units"))
    best_sellers = [
        row.product_id for row in sales.orderBy(F.desc("units"), "product_id").take(k)
    ]

    counts = history.unpivot(
        ["customer_id", "product_id", "hit"], ["weighted", "plain"], "method", "count"
    )
    personalized_offers = top_k_per_group(
        counts, ["customer_id", "method"], [F.desc("count"), "product_id"], k
    )
    personalized_results = personalized_offers.groupBy("customer_id").agg(
        F.max("rank").alias("own_offers"),
        *(
            F.count_if(F.col("hit") & (F.col("method") == method)).alias(method)
            for method in ("weighted", "plain")
        ),
    )
    users = user_products.groupBy("customer_id").agg(
        F.bool_or("hit").alias("returned"),
        F.count_if(F.col("hit") & F.col("product_id").isin(best_sellers)).alias(
            "popular"
        ),
    )

    def build_metrics(method: str, offer_count: Column) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("users"),
            F.coalesce(F.sum(offer_count), F.lit(0)).alias("offers"),
            F.coalesce(F.sum(method), F.lit(0)).alias("hits"),
            F.count_if(F.col(method) > 0).alias("users_hit"),
        )

    metrics = F.array(
        build_metrics("weighted", F.col("own_offers")),
        build_metrics("plain", F.col("own_offers")),
        build_metrics("popular", F.lit(len(best_sellers))),
    )
    evaluated_users = users.filter("returned").join(personalized_results, "customer_id")
    report = evaluated_users.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))
    return report.withColumn("hit_rate", F.try_divide("users_hit", "users"))
