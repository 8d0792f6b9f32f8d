"""Tests for ranked search and search activity reports against hand-computed results."""

import math
import random

import pytest

from marketflow.jobs.client_requests import answer_searches, search_catalog
from marketflow.jobs.publishing import rejected_records_table
from marketflow.operators import search, search_activity
from marketflow.schemas import SEARCHES
from marketflow.sources.topics import Topic
from tests.builders import (
    REQUEST_SCHEMA,
    at,
    make_catalog_df,
    order,
    make_orders_df,
    rows,
    make_searches_df,
    make_stop_list_df,
    table,
)

PRODUCTS = [
    {
        "product_id": "a",
        "name": "Red Lamp",
        "description": "desk light",
        "tags": ["home"],
        "category": "Light",
    },
    {
        "product_id": "b",
        "name": "Blue Chair",
        "description": "lamp stand",
        "tags": ["home"],
    },
    {
        "product_id": "c",
        "name": "Синий Стол",
        "description": "oak top",
        "tags": ["office"],
    },
]


def test_answer_searches_returns_expected_scores_and_logs_searches(spark, output):
    queries = ["lamp", "red light", "home", "СТОЛ", "lamps", None]
    hits_df = answer_searches(
        make_catalog_df(spark, PRODUCTS), make_searches_df(spark, queries), output
    )
    assert rows(hits_df, "request_id", "rank", "display", "score") == [
        (0, 1, "Light -> Red Lamp", pytest.approx(2.942488)),
        (0, 2, " -> Blue Chair", pytest.approx(0.980829)),
        (1, 1, "Light -> Red Lamp", pytest.approx(2.942488)),
        (2, 1, "Light -> Red Lamp", pytest.approx(0.470004)),
        (2, 2, " -> Blue Chair", pytest.approx(0.470004)),
        (3, 1, " -> Синий Стол", pytest.approx(2.942488)),
    ]
    assert Topic(spark, f"{output}/topics", SEARCHES.topic).read().count() == 5
    assert rows(
        rejected_records_table(spark, output, SEARCHES).read(),
        "request_id",
        "violations.path",
    ) == [(5, ["query"])]


def test_zero_hit_queries_matching_only_blocked_products_are_flagged(spark):
    requests_df = make_searches_df(spark, ["Oak!", "oak", "oak lamp", "sofa", "?"])
    zero_hit_df = search_activity.find_zero_hit_queries(
        requests_df,
        make_catalog_df(spark, PRODUCTS),
        make_stop_list_df(spark, {"c": 0}),
    )
    assert rows(zero_hit_df, "query_text", "searches", "users", "only_blocked") == [
        ("oak", 2, 1, True),
        ("sofa", 1, 1, False),
    ]


def test_conversion_is_attributed_to_searches_in_preceding_hour(spark, any_group_size):
    requests = [
        (request_id, "search", "u", "Lamp", at(second))
        for request_id, second in enumerate([-1, 0, 3000, 3600])
    ]
    orders_df = make_orders_df(
        spark, [order(1, "u", None, time=at(3600).isoformat())] * 2
    )
    conversion_df = search_activity.compute_conversion_by_query(
        table(spark, REQUEST_SCHEMA, requests), orders_df
    )
    assert rows(conversion_df) == [("lamp", 4, 2, 0.5, 2100)]
