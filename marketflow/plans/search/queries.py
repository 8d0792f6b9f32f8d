"""Queries for searching the moderated catalogue and analysing search activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.jobs import client_requests, flows, publishing
from marketflow.jobs.concurrency import run_concurrently
from marketflow.operators import search, search_activity, search_quality
from marketflow.operators.records import decode_published_records
from marketflow.plans.dataset import Dataset
from marketflow.schemas import SEARCH, SEARCHES
from marketflow.sources.layouts import by_key
from marketflow.sources.stored import save_table
from marketflow.streaming.catalog import CurrentSearchIndex
from marketflow.streaming.documents import SearchableItems, SearchableOffers
from marketflow.streaming.moderation import Moderation
from marketflow.streaming.requests import RequestAnswers
from marketflow.streaming.searches import (
    OrderAttribution,
    SearchSessions,
    TrendingQueries,
)
from marketflow.workspace import materialize


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each search request and return its top ten products."""
    data = Dataset(spark, data_dir)
    requests = data.table("api_requests")
    return client_requests.answer_searches(
        data.moderated_catalog(), requests, data.output("searches")
    )


def search_name_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each search request, matching on the name field only."""
    data = Dataset(spark, data_dir)
    hits = client_requests.search_catalog(
        data.moderated_catalog(), data.table("api_requests"), {"name": 1.0}
    )
    return hits.select("request_id", "rank", "entry_no", "name", "score")


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total hit count, returned hit count and top score for each search request."""
    data = Dataset(spark, data_dir)
    requests = search.filter_search_requests(data.table("api_requests"))
    return search.SearchIndex.of(data.moderated_catalog(), "entry_no").summarize(
        requests
    )


def items_to_search_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full items-to-search pipeline and return the responses to search requests."""
    data = Dataset(spark, data_dir)
    log = data.stream("topic_records")
    return flows.run_search_pipeline(
        log, data.stop_list, data.path("api_requests"), data.output("product-flow")
    )


def incremental_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index the latest version of each product on the items topic and return term statistics."""
    data = Dataset(spark, data_dir)
    index = CurrentSearchIndex(spark, data.output("current-index"), data.stop_list)
    index.run(data.replay("topic_records", batches=2))
    return (
        index.postings.read()
        .groupBy("field", "term")
        .agg(
            F.count("*").alias("df"),
            F.sum("tf").alias("occurrences"),
            F.min("product_id").alias("min_product_id"),
        )
    )


def search_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per search request, using only latest versions to avoid duplicate hits."""
    data = Dataset(spark, data_dir)
    index = CurrentSearchIndex(spark, data.output("current-index"), data.stop_list)
    index.run(data.stream("topic_records"))
    return index.search(data.table("api_requests")).select(
        "request_id", "rank", "product_id", "score"
    )


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the product and offer indexes, then serve the client request stream from them."""
    data = Dataset(spark, data_dir)
    item_index = SearchableItems(spark, data.output("item-index"))
    offer_index = SearchableOffers(spark, data.output("offer-index"))
    moderation = Moderation(spark, data.output("moderation"), data.stop_list)

    def index_items() -> None:
        moderation.run(data.stream("topic_records"))
        item_index.run(moderation.filtered.stream())

    run_concurrently(
        spark, index_items, lambda: offer_index.run(data.stream("topic_records"))
    )
    job = RequestAnswers(
        spark, data.output("answers"), item_index.output, offer_index.output
    )
    job.run(data.replay("api_requests", batches=2))
    return job.answers.read()


def suggest_query_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed term for each query term missing from the moderated catalogue."""
    data = Dataset(spark, data_dir)
    return search_quality.suggest_corrections(
        data.table("api_requests"), data.moderated_catalog()
    )


def evaluate_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the top-ten hit rate for products the user ordered within an hour, with and without the name boost."""
    data = Dataset(spark, data_dir)
    return search_quality.evaluate_ranking(
        data.table("api_requests"), data.moderated_catalog(), data.orders()
    )


def log_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an event for every search request, and read the events back."""
    data = Dataset(spark, data_dir)
    topic = publishing.log_searches(data.table("api_requests"), data.output("searches"))
    return decode_published_records(topic.read(), SEARCHES).select(
        *SEARCH.names, "header_hex", "record_key"
    )


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search queries with no results and report whether moderation is the cause."""
    data = Dataset(spark, data_dir)
    return search_activity.find_zero_hit_queries(
        data.table("api_requests"), data.table("catalog_entries"), data.stop_list()
    )


def search_to_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search-to-order conversion per query, using a one-hour window."""
    data = Dataset(spark, data_dir)
    return search_activity.compute_conversion_by_query(
        data.table("api_requests"), data.orders()
    )


def approx_frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.3% of all search term occurrences, using bounded memory."""
    return search_activity.find_frequent_terms(
        Dataset(spark, data_dir).table("api_requests")
    )


def stream_trending_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the ten most frequent queries per one-day sliding window from the search log."""
    data = Dataset(spark, data_dir)
    job = TrendingQueries(spark, data.output("trending"))
    job.run(data.replay("topic_records", batches=3))
    return job.top.read()


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize the search log by user."""
    data = Dataset(spark, data_dir)
    job = SearchSessions(spark, data.output("sessions"))
    job.run(data.replay("topic_records", batches=3))
    return job.read()


def stream_search_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and searches, attributing each order to the customer's last search in the preceding hour."""
    data = Dataset(spark, data_dir)
    job = OrderAttribution(spark, data.output("attribution"))
    job.run(data.replay("topic_records", batches=3))
    return job.orders.read().select(
        "partition_no",
        "offset_no",
        "order_id",
        "customer_id",
        "ordered_at",
        "searches",
        "query",
        "searched_at",
    )
