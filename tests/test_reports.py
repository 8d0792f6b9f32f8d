"""Tests for reports and dashboard panels, using inputs small enough to verify by hand."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketflow.jobs.client_requests import match_offer_requests
from marketflow.jobs.order_history import OrderHistory
from marketflow.operators import (
    catalog,
    moderation,
    offers,
    panels,
    sales,
    search_quality,
)
from marketflow.operators.records import get_valid_records
from marketflow.schemas import ITEMS
from tests.builders import (
    REQUEST_SCHEMA,
    TARGET_SCHEMA,
    at,
    make_catalog_df,
    make_log_df,
    order,
    make_orders_df,
    record,
    rows,
    make_sample_rows,
    make_samples_df,
    make_searches_df,
    make_stop_list_df,
    table,
)


def make_counter_samples(metric, rate_per_second, **labels):
    """Build samples for a counter that increases at a constant rate over the first five minutes."""
    return make_sample_rows(
        metric,
        {second: 10_000 + rate_per_second * second for second in range(15, 301, 15)},
        **labels,
    )


def get_rows_at_five_minutes(panel_df, *columns):
    return rows(panel_df.filter(F.col("ts") == at(300)), *columns)


def test_price_history(spark):
    prices = [{"amount": amount, "currency": "RUB"} for amount in (5, 5, 7, 5)]
    log_df = make_log_df(
        spark,
        [
            record("items", offset, {"product_id": "p", "price": price}, 10 * offset)
            for offset, price in enumerate(prices)
        ],
    )
    assert rows(catalog.price_history(get_valid_records(log_df, ITEMS))) == [
        ("p", 1, 5, "RUB", 0, 20, 2),
        ("p", 2, 7, "RUB", 20, 30, 1),
        ("p", 3, 5, "RUB", 30, None, 1),
    ]


def test_cohort_retention(spark):
    order_days = [("a", 6), ("a", 7), ("b", 12), ("a", 20), ("c", 13)]
    orders_df = make_orders_df(
        spark,
        [
            order(1, customer_id, [], time=f"2025-01-{day:02d} 12:00:00")
            for customer_id, day in order_days
        ],
    )
    first_week = date(2025, 1, 6)
    second_week = date(2025, 1, 13)
    assert rows(sales.compute_cohort_retention(orders_df)) == [
        (first_week, 0, 2, 2, 1),
        (first_week, 2, 1, 2, 0.5),
        (second_week, 0, 1, 1, 1),
    ]


def test_category_best_sellers(spark):
    purchases = {"a": "xxy", "b": "xz"}
    orders = [
        order(
            1,
            customer_id,
            [{"product_id": product_id, "category": "c"} for product_id in product_ids]
            + ["x"],
        )
        for customer_id, product_ids in purchases.items()
    ]
    assert rows(
        sales.get_category_best_sellers(make_orders_df(spark, orders), k=2)
    ) == [
        ("c", 1, "x", 3, 2, 0.6),
        ("c", 2, "y", 1, 1, 0.2),
    ]


def test_total_overflowing_int32_is_cast_to_null(spark):
    totals_df = table(spark, "items_purchased bigint", [(2**31 - 1,), (2**31,)])
    assert rows(offers.with_int32_totals(totals_df)) == [
        (2**31 - 1, 2**31 - 1),
        (2**31, None),
    ]


def test_backtest_with_returning_users(spark):
    # User u's top product is 1 by weight and 4 by raw count. Product 5 is the most popular overall; user w does not return.
    past_purchases = [
        ("u", [1, 2, 3]),
        ("u", [4]),
        ("u", [4]),
        ("v", [5]),
        ("w", [5, 5]),
    ]
    orders = [
        order(1, customer_id, product_ids, time=at(-1).isoformat())
        for customer_id, product_ids in past_purchases
    ]
    orders += [
        order(2, customer_id, product_ids, time=at(0).isoformat())
        for customer_id, product_ids in (("u", [4]), ("v", [5]), ("new", [1]))
    ]
    assert rows(offers.backtest(make_orders_df(spark, orders), at(0), k=1)) == [
        ("plain", 2, 2, 2, 2, 1),
        ("popular", 2, 2, 1, 1, 0.5),
        ("weighted", 2, 2, 1, 1, 0.5),
    ]


def test_memory_usage_is_summed_across_areas(spark):
    samples = make_sample_rows(panels.MEMORY_USED, {0: 1, 290: 30}, area="heap")
    samples += make_sample_rows(panels.MEMORY_USED, {100: 12}, area="nonheap")
    assert get_rows_at_five_minutes(
        panels.memory_used(make_samples_df(spark, samples)), "instance", "bytes_used"
    ) == [("b1", 42)]


def test_gc_time_is_summed_across_collectors(spark):
    samples = make_counter_samples(
        panels.GC_SECONDS, 0.02, gc="young"
    ) + make_counter_samples(panels.GC_SECONDS, 0.01, gc="old")
    assert get_rows_at_five_minutes(
        panels.gc_time_share(make_samples_df(spark, samples)), "gc_share"
    ) == [(pytest.approx(0.03),)]


def test_topic_rates_are_summed_across_brokers_and_exclude_broker_totals(spark):
    samples = make_counter_samples(
        panels.MESSAGES_IN, 2, topic="t"
    ) + make_counter_samples(panels.MESSAGES_IN, 3, instance="b2", topic="t")
    samples += make_counter_samples(panels.MESSAGES_IN, 99) + make_counter_samples(
        panels.BYTES_IN, 50, topic="t"
    )
    samples += make_counter_samples(
        panels.BYTES_OUT, 70, topic="t"
    ) + make_counter_samples(panels.BYTES_IN, 4, topic="unread")
    samples_df = make_samples_df(spark, samples)
    message_rates = get_rows_at_five_minutes(
        panels.topic_messages_in(samples_df), "topic", "messages_per_s", "instances"
    )
    assert message_rates == [("t", pytest.approx(5), 2)]
    assert get_rows_at_five_minutes(
        panels.topic_byte_rates(samples_df),
        "topic",
        "bytes_in_per_s",
        "bytes_out_per_s",
    ) == [
        ("t", pytest.approx(50), pytest.approx(70)),
        ("unread", pytest.approx(4), None),
    ]


def test_mirror_traffic_gap(spark):
    brokers_df = table(
        spark,
        TARGET_SCHEMA,
        [("b1", "main", "s", "main"), ("m1", "copy", "s", "mirror")],
    )
    samples = make_sample_rows(panels.MESSAGES_IN, {0: 10, 15: 30, 30: 5}, topic="t")
    samples += make_sample_rows(
        panels.MESSAGES_IN, {0: 0, 30: 18}, "m1", "copy", topic="t"
    )
    samples += make_sample_rows(panels.MESSAGES_IN, {0: 1, 30: 4}, topic="local")
    gaps_df = panels.mirror_traffic_gap(make_samples_df(spark, samples), brokers_df)
    assert rows(gaps_df) == [("s", "local", 3, None, 3), ("s", "t", 25, 18, 7)]


def test_daily_verdicts(spark):
    values = [{"product_id": "a"}, {"product_id": "a"}, {"product_id": "x"}, {}, None]
    log_df = make_log_df(
        spark,
        [record("items", offset, value) for offset, value in enumerate(values)] * 2,
    )
    summary_df = moderation.count_daily_verdicts(
        moderation.moderate_item_records(log_df, make_stop_list_df(spark, {"x": 0}))
    )
    assert rows(summary_df, "verdict", "status", "records", "products") == [
        ("blocked", "valid", 1, 1),
        ("forwarded", "valid", 2, 1),
        ("quarantined", "missing_product_id", 1, 0),
        ("tombstone", "tombstone", 1, 0),
    ]


def test_offer_requests_match_user_id_tokens(spark):
    user_ids = [b"anna-k", b"anna", b"bob"]
    log_df = make_log_df(
        spark,
        [
            record("recommendations", offset, b'{"user_id": "%s"}' % user_id)
            for offset, user_id in enumerate(user_ids)
        ],
    )
    matches_df = match_offer_requests(
        log_df, table(spark, REQUEST_SCHEMA, [(1, "recommend", " Anna ")])
    )
    scores = [
        math.log(1.6) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * token_count / (4 / 3)))
        for token_count in (1, 2)
    ]
    assert rows(matches_df, "rank", "user_id", "score") == [
        (1, "anna", pytest.approx(scores[0])),
        (2, "anna-k", pytest.approx(scores[1])),
    ]


def test_corrections_are_ranked_by_edit_distance_then_frequency(spark):
    long_term = "abcdefghijklmnopqrstuvwxyz"
    products = [
        {"name": "lamp camp", "tags": ["lamp"]},
        {"name": "ramp стол"},
        {"name": f"ramp {long_term}"},
    ]
    catalog_df = make_catalog_df(spark, products)
    queries = [
        "Damp damp",
        "damp lamp",
        "lmap",
        "сотл",
        "xyzzy",
        f"12{long_term}",
        f"{long_term[:-3]}123",
    ]
    assert rows(
        search_quality.suggest_corrections(make_searches_df(spark, queries), catalog_df)
    ) == [
        (f"12{long_term}", 1, long_term, 2, 1),
        (f"{long_term[:-3]}123", 1, None, None, None),
        ("damp", 2, "ramp", 1, 2),
        ("lmap", 1, "lamp", 2, 1),
        ("xyzzy", 1, None, None, None),
        ("сотл", 1, "стол", 2, 1),
    ]


def test_ranking_evaluation_uses_first_purchased_hit(spark):
    products = [{"product_id": "1", "name": "desk", "description": "lamp"}]
    products += [{"product_id": "2", "name": "lamp", "description": "x"}]
    requests = [
        (request_id, "search", user, "lamp", at(0))
        for request_id, user in enumerate("abcd")
    ]
    purchases = [("a", 2, 3600), ("b", 9, 1), ("c", 2, 0), ("d", 2, 3601)]
    orders_df = make_orders_df(
        spark,
        [
            order(1, customer_id, [product_id], time=at(second).isoformat())
            for customer_id, product_id, second in purchases
        ],
    )
    report_df = search_quality.evaluate_ranking(
        table(spark, REQUEST_SCHEMA, requests),
        make_catalog_df(spark, products),
        orders_df,
    )
    assert rows(report_df, "name_boost", "judged", "found", "mrr") == [
        (1, 2, 1, 0.25),
        (3, 2, 1, 0.5),
    ]


def test_order_history_keeps_latest_version_across_repeated_loads(spark, output):
    latest_versions = [
        order(1, "c", product_ids, state, at(9).isoformat())
        for product_ids, state in (([1], "Pending"), ([], "Completed"))
    ]
    older_version = order(1, "c", [1, 2], None, at(0).isoformat())
    invalid_time_order = order(2, "c", [], time="soon")
    history = OrderHistory(spark, output)
    for _ in range(2):
        history.load_topic(
            make_log_df(
                spark,
                [
                    record("orders", offset, value)
                    for offset, value in enumerate([*latest_versions, None, b"junk"])
                ],
            )
        )
        history.load_table(make_orders_df(spark, [older_version, invalid_time_order]))
    history.load_archive(
        table(
            spark,
            "file_name string, line_text string",
            [("f", str(latest_versions[0])), ("f", "{cut")],
        )
    )
    columns = (
        "state",
        "line_count",
        "updated_at",
        "first_sent_at",
        "versions",
        "sources",
    )
    assert rows(history.orders.read(), *columns) == [
        ("Completed", 0, 9, 0, 3, "archive,table,topic")
    ]
    reasons = [
        ("archive", "unreadable_line"),
        ("table", "unreadable_time"),
        ("topic", "too_short"),
    ]
    assert rows(history.quarantine.read(), "source", "reason") == reasons


def test_load_shuffles_full_orders_once_and_rewrites_only_affected_orders(
    spark, output, monkeypatch, written_plans
):
    monkeypatch.setattr("marketflow.jobs.order_history.VERSIONS_PER_TASK", 40)
    # A filter this small lets many unaffected orders through as false positives.
    monkeypatch.setattr("marketflow.operators.joins.FILTER_WORDS", 1)
    history = OrderHistory(spark, output)
    history.load_table(
        make_orders_df(
            spark, [order(n, "c", [1, 2], time=at(9).isoformat()) for n in range(100)]
        )
    )
    written_plans.clear()
    history.load_table(
        make_orders_df(
            spark, [order(n, "c", [1], "Pending", at(0).isoformat()) for n in range(50)]
        )
    )
    plans = "".join(written_plans)
    assert (
        sum(
            plans.count(f"Exchange hashpartitioning({key}")
            for key in ("order_id", "part")
        )
        == 1
    )
    assert (
        history.orders.read_latest().count()
        == history.versions.read_latest().count()
        == 50
    )
    pruned_df = history.orders.read(without=["items"])
    assert "items" not in pruned_df.columns
    assert (
        rows(pruned_df, "state", "line_count", "versions")
        == [("Completed", 2, 1)] * 50 + [("Completed", 2, 2)] * 50
    )


def test_as_of_join_excludes_purchases_without_a_matching_search(spark, monkeypatch):
    purchase_counts = []
    as_of_join = search_quality.as_of_join

    def spy_as_of_join(searches_df, purchases_df, *args, **kwargs):
        purchase_counts.append(purchases_df.count())
        return as_of_join(searches_df, purchases_df, *args, **kwargs)

    monkeypatch.setattr(search_quality, "as_of_join", spy_as_of_join)
    requests_df = table(spark, REQUEST_SCHEMA, [(0, "search", "a", "lamp", at(0))])
    orders_df = make_orders_df(
        spark,
        [
            order(1, customer_id, list(range(50)), time=at(9).isoformat())
            for customer_id in "abc"
        ],
    )
    report_df = search_quality.evaluate_ranking(
        requests_df,
        make_catalog_df(spark, [{"product_id": "2", "name": "lamp"}]),
        orders_df,
    )
    assert rows(report_df, "name_boost", "judged", "found", "mrr") == [
        (1, 1, 1, 1.0),
        (3, 1, 1, 1.0),
    ]
    assert purchase_counts == [1, 1]
