"""Tests for evaluating multiple name boosts in one run. All products, searches and orders are synthetic."""

import random

from marketflow.operators import search, search_quality
from tests.builders import (
    REQUEST_SCHEMA,
    at,
    make_catalog_df,
    order,
    make_orders_df,
    rows,
    make_searches_df,
    table,
)


def test_postings_are_weighted_once_and_as_of_join_excludes_unpurchased_hits(
    spark, monkeypatch
):
    weigh_calls = []
    left_row_counts = []
    weigh_terms = search.weigh_terms
    as_of_join = search_quality.as_of_join

    def spy_as_of_join(left, *args, **kwargs):
        left_row_counts.append(left.count())
        return as_of_join(left, *args, **kwargs)

    monkeypatch.setattr(
        search,
        "weigh_terms",
        lambda *args: weigh_calls.append(args) or weigh_terms(*args),
    )
    monkeypatch.setattr(search_quality, "as_of_join", spy_as_of_join)
    catalog_df = make_catalog_df(
        spark,
        [
            {"product_id": str(product_id), "name": "lamp"}
            for product_id in range(1, 11)
        ],
    )
    orders_df = make_orders_df(spark, [order(1, "u", [4], time=at(9).isoformat())])
    report_df = search_quality.evaluate_ranking(
        make_searches_df(spark, ["lamp"]), catalog_df, orders_df
    )
    assert rows(report_df, "name_boost", "judged", "found", "mrr") == [
        (1, 1, 1, 0.25),
        (3, 1, 1, 0.25),
    ]
    assert (len(weigh_calls), left_row_counts) == (1, [1, 2])


def test_ranking_evaluation_handles_nulls_and_duplicates(spark):
    products = [
        {"name": "lamp"},
        {"product_id": "2", "name": "lamp"},
        {"product_id": "3"},
    ]
    searches = [
        (0, "a", "lamp"),
        (0, "a", "lamp"),
        (1, "a", None),
        (2, "a", ""),
        (3, None, "lamp"),
        (4, "b", "lamp"),
    ]
    requests_df = table(
        spark,
        REQUEST_SCHEMA,
        [
            (request_id, "search", user, query, at(0))
            for request_id, user, query in searches
        ],
    )
    purchases = [
        ("a", [2, None]),
        ("a", [2, None]),
        (None, [2]),
        ("b", None),
        ("b", []),
        ("b", [{}]),
    ]
    orders = [
        order(1, customer_id, lines, time=at(9).isoformat())
        for customer_id, lines in purchases
    ] + [order(2, "b", [2], time="soon")]
    report_df = search_quality.evaluate_ranking(
        requests_df, make_catalog_df(spark, products), make_orders_df(spark, orders)
    )
    # Searches and orders with a null user ID are attributed to a single user.
    assert rows(report_df, "name_boost", "judged", "found", "mrr") == [
        (1, 5, 3, 0.3),
        (3, 5, 3, 0.3),
    ]
