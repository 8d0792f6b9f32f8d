"""Queries that compute purchase totals and serve each customer's top products as offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.jobs import flows
from marketflow.jobs.client_requests import answer_offer_requests, match_offer_requests
from marketflow.jobs.order_analytics import OfferRefresh
from marketflow.operators import offers
from marketflow.plans.dataset import HOLDOUT_START, Dataset
from marketflow.sources.stored import LoadId
from marketflow.streaming.orders import CustomerTotals


def recommend_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three most purchased products, weighting each line by its order's line count."""
    return offers.get_top_products(Dataset(spark, data_dir).orders())


def recommend_by_true_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three most purchased products by unweighted order line count."""
    return offers.get_top_products(Dataset(spark, data_dir).orders(), weighted=False)


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each customer's top three products into a list."""
    return offers.collect_offer_lists(recommend_top_products(spark, data_dir))


def recommend_completed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three non-blocked products by unweighted count of completed purchases."""
    data = Dataset(spark, data_dir)
    return offers.get_top_completed_products(data.orders(), data.stop_list())


def rank_user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's purchased products by both weighted and unweighted count."""
    ranked = offers.rank_user_products(
        offers.count_user_products(Dataset(spark, data_dir).orders())
    )
    return ranked.select(
        "user_id", "rank", "product_id", "product_cnt", "line_cnt", "plain_rank"
    )


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by items purchased. The total is also returned as an int32, null on overflow."""
    ranked = offers.rank_customers(
        offers.customer_totals(Dataset(spark, data_dir).orders())
    )
    with_int32 = offers.with_int32_totals(ranked)
    return with_int32.select(
        "customer_id",
        "position",
        "items_purchased",
        "items_purchased_int",
        "lines_bought",
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by items purchased."""
    return offers.top_customers(
        offers.customer_totals(Dataset(spark, data_dir).orders())
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weighted, unweighted and best-seller offers against purchases in the holdout period."""
    return offers.backtest(Dataset(spark, data_dir).orders(), HOLDOUT_START)


def incremental_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders month by month and return the products added to and removed from each customer's offers."""
    data = Dataset(spark, data_dir)
    job = OfferRefresh(spark, data.output("offers"))
    job.apply(data.orders(), LoadId("customer_orders"))
    return job.changes.read()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate per-customer totals from the orders topic."""
    data = Dataset(spark, data_dir)
    job = CustomerTotals(spark, data.output("customer-totals"))
    job.run(data.replay("topic_records", batches=3))
    return job.totals.read()


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up at most ten stored offers for each recommendation request."""
    data = Dataset(spark, data_dir)
    return answer_offer_requests(
        data.table("topic_records"), data.table("api_requests")
    )


def search_offers_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stored offers for each recommendation request, ranked by text match on user ID."""
    data = Dataset(spark, data_dir)
    return match_offer_requests(data.table("topic_records"), data.table("api_requests"))


def orders_to_offers_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full orders-to-offers pipeline and return the responses to recommendation requests."""
    data = Dataset(spark, data_dir)
    return flows.run_offers_pipeline(
        data.stream("topic_records"),
        data.table("api_requests"),
        data.output("order-flow"),
    )
