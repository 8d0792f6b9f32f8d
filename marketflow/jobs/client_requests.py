"""Batch jobs that serve client requests: product searches and offer lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.jobs.concurrency import run_concurrently
from marketflow.jobs.publishing import log_searches
from marketflow.operators.offers import lookup_offers, filter_offer_requests
from marketflow.operators.records import (
    RECORD_ORDER,
    drop_redeliveries,
    parse_offer_documents,
)
from marketflow.operators.search import SearchIndex, format_hit, filter_search_requests
from marketflow.operators.search_index import PRODUCT_FIELDS
from marketflow.workspace import materialize


def search_catalog(
    entries: DataFrame,
    requests: DataFrame,
    boosts: Mapping[str, float] = PRODUCT_FIELDS,
) -> DataFrame:
    """Index catalog entries and return the top hits for each search request."""
    return SearchIndex.of(entries, "entry_no", boosts).search(
        filter_search_requests(requests), entries
    )


def answer_searches(entries: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Log the search requests to the search topic under ``output``, and return their hits for display."""
    _, hits = run_concurrently(
        requests.sparkSession,
        lambda: log_searches(requests, output),
        lambda: search_catalog(entries, requests),
    )
    return hits.select(
        "request_id",
        "rank",
        "entry_no",
        "product_id",
        "score",
        format_hit().alias("display"),
    )


def answer_offer_requests(topic_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the offers in a topic log for each ``recommend`` request, in storage order."""
    matched_offers = lookup_offers(
        drop_redeliveries(parse_offer_documents(topic_log)), requests, RECORD_ORDER
    )
    return matched_offers.select(
        "request_id", "position", "doc_id", "user_id", "product_id"
    )


def match_offer_requests(topic_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Find offers for each ``recommend`` request with a ranked full-text search on user id.

    Unlike the exact lookup, this ignores padding and punctuation, and also matches the offers of other
    users whose ids share a token with the requested id.
    """
    offers = materialize(
        drop_redeliveries(parse_offer_documents(topic_log)).select(
            F.struct(*RECORD_ORDER).alias("stored_at"),
            "doc_id",
            "user_id",
            "product_id",
        )
    )
    queries = filter_offer_requests(requests).select(
        "request_id", F.col("user_id").alias("query")
    )
    hits = SearchIndex.of(offers, "stored_at", {"user_id": 1.0}).search(queries, offers)
    return hits.select("request_id", "rank", "doc_id", "user_id", "product_id", "score")
