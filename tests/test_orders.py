"""Tests for order lines, totals, offers and sales reports, using hand-computed cases."""

from datetime import UTC, date, datetime

import pytest

from marketflow.jobs import order_analytics, publishing
from marketflow.operators import catalog, offers, orders, sales
from marketflow.operators.records import decode_published_records, get_valid_records
from marketflow.schemas import ORDERS
from marketflow.sources.files import read_archive_files, read_order_files
from marketflow.sources.tables import read_table
from tests.builders import (
    REQUEST_SCHEMA,
    at,
    make_catalog_df,
    make_log_df,
    order,
    make_orders_df,
    record,
    rows,
    make_stop_list_df,
    table,
)

SAMPLE_ORDERS = [
    order(1, "u1", [10, 9, 30, 40]),
    order(2, "u1", [50], "Cancelled"),
    order(3, "u1", [50], "Pending"),
    order(4, "u2", [7, " 007 "]),
    order(5, "u3", []),
    order(6, "u3", None),
]


@pytest.fixture
def sample(spark):
    return make_orders_df(spark, SAMPLE_ORDERS)


@pytest.fixture
def archive(tmp_path):
    # The last two lines are intentionally malformed.
    lines = [*map(str, SAMPLE_ORDERS), "", "{'order_id': '7', 'gift': True}", "{'order"]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "u1.json").write_text("\n".join(lines))
    return str(tmp_path / "archive")


def test_customer_totals_sum_squared_order_sizes(sample):
    totals_df = offers.customer_totals(sample)
    assert rows(offers.rank_customers(totals_df)) == [("u1", 18, 6, 1), ("u2", 4, 2, 2)]
    assert rows(offers.top_customers(totals_df, 1)) == [(1, "u1", 18)]
    assert rows(offers.customer_totals(offers.filter_by_state(sample, "Pending"))) == [
        ("u1", 1, 1)
    ]


@pytest.mark.parametrize(
    "weighted, ranked, listed",
    [(True, [9, 10, 30], [30, 10, 9]), (False, [50, 9, 10], [50, 10, 9])],
)
def test_top_products(sample, weighted, ranked, listed):
    top_products_df = offers.get_top_products(sample, weighted=weighted)
    assert [product for _, _, product, _ in rows(top_products_df)] == [*ranked, 7]
    assert rows(offers.collect_offer_lists(top_products_df)) == [
        ("u1", listed),
        ("u2", [7]),
    ]


def test_unparseable_product_ids_group_as_null_and_rank_first_in_ties(
    spark, any_group_size
):
    orders_df = make_orders_df(
        spark,
        [
            order(1, "u", ["x", None, 3, 3, 2, 1]),
            order(2, "u", [4]),
            *[order(3, "u", [5])] * 3,
        ],
    )
    assert rows(offers.collect_offer_lists(offers.get_top_products(orders_df))) == [
        ("u", [3, None, 1])
    ]
    ranked_df = offers.rank_user_products(offers.count_user_products(orders_df))
    assert rows(ranked_df, "rank", "product_id", "plain_rank") == [
        (1, None, 2),
        (2, 3, 3),
        (3, 1, 4),
        (4, 2, 5),
        (5, 5, 1),
        (6, 4, 6),
    ]


def test_top_completed_products_exclude_blocked_ids_by_exact_string_match(
    spark, sample
):
    top_products_df = offers.get_top_completed_products(
        sample, make_stop_list_df(spark, {"9": 0, "7": 0})
    )
    assert rows(top_products_df) == [
        ("u1", 1, 10, 1),
        ("u1", 2, 30, 1),
        ("u1", 3, 40, 1),
        ("u2", 1, 7, 1),
    ]


def test_offer_lookup_ignores_case_but_not_whitespace(spark):
    offers_df = table(
        spark,
        "user_id string, product_id int",
        [("Яна", n) for n in range(12)] + [(None, 1)],
    )
    request_rows = [
        (1, "recommend", "яНА"),
        (2, "recommend", "яна "),
        (3, "recommend", None),
        (4, "search", "Яна"),
    ]
    result_df = offers.lookup_offers(
        offers_df, table(spark, REQUEST_SCHEMA, request_rows), ["product_id"]
    )
    assert rows(result_df, "request_id", "position", "product_id") == [
        (1, n + 1, n) for n in range(10)
    ]


def test_backtest_without_returning_users_reports_every_method(sample):
    report_df = offers.backtest(sample, datetime(2030, 1, 1, tzinfo=UTC))
    assert rows(report_df) == [
        (method, 0, 0, 0, 0, None) for method in ("plain", "popular", "weighted")
    ]


def test_archive_parser_requires_one_well_formed_object_per_line(spark):
    # All lines except the first two are intentionally malformed.
    lines = [
        r"""{'order_id': '1', 'email': 'it\'s a 5" box', 'note': [null]}""",
        ' {"order_id": "2"} ',
        "{'order_id': '3', 'note': None}",
        r"{'order_id': '4', 'note': {'deep': ['\xa0']}}",
        "{'order_id': '5', 'note': NaN}",
        "{'order_id': '6'} {'order_id': '7'}",
        "{'order_id': '6'}, {'order_id': '7'}",
        "{'order_id': '8'}]}",
        "[{'order_id': '9'}]",
        "null",
        "{'order_id': '10', 'items': [",
    ]
    parsed_df = orders.parse_archive_lines(
        table(spark, "n int, line_text string", enumerate([*lines, "", " \t"]))
    )
    assert rows(parsed_df, "n", "readable", "order_id", "email") == [
        (0, True, "1", "it's a 5\" box"),
        (1, True, "2", None),
        *((n, False, None, None) for n in range(2, len(lines))),
    ]


def test_batch_job_publishes_unframed_json(spark, archive, output):
    totals_topic, top_products_topic = order_analytics.analyze_text_archive(
        spark, archive, output
    )
    assert rows(totals_topic.read(), "record_key", "record_value") == [
        (None, b'{"customer_id":"u1","items_purchased":18}'),
        (None, b'{"customer_id":"u2","items_purchased":4}'),
    ]
    assert rows(top_products_topic.read(), "record_value")[-1] == (
        b'{"user_id":"u2","product_id":7}',
    )
    assert top_products_topic.read().count() == 4
    assert rows(read_table(spark, f"{output}/unreadable")) == [
        ("u1.json", "{'order"),
        ("u1.json", "{'order_id': '7', 'gift': True}"),
    ]


@pytest.mark.parametrize("infer_schema", [False, True])
def test_order_files_can_be_read_directly(spark, archive, infer_schema):
    assert rows(
        offers.customer_totals(read_order_files(spark, archive, infer_schema))
    ) == [("u1", 18, 6), ("u2", 4, 2)]


def test_repeated_compaction_overwrites_table(spark, archive, output):
    lines_df = read_archive_files(spark, archive)
    for _ in range(2):
        compacted_table = order_analytics.compact_archive(
            lines_df.union(lines_df), output
        )
    assert rows(compacted_table.lookup(date(2025, 1, 1)), "order_id", "copies") == [
        (str(n), 2) for n in range(1, 7)
    ]
    assert len(compacted_table.read().inputFiles()) == 1


def test_publish_orders_sorts_lines_and_validates_schema(spark, output):
    headers_df = table(
        spark,
        "order_id int, customer_id string, timestamp string",
        [(1, "c", "t"), (2, "c", "t"), (3,)],
    )
    line_rows = [(1, None, 9), (1, 2, 10), (1, 2, 9), (1, 2, 9), (1, 1, 404), (3, 1, 9)]
    lines_df = table(spark, "order_id int, line_no int, product_id int", line_rows)
    products_df = table(spark, "product_id int, name string", [(9, "nine"), (10, None)])
    published_df = decode_published_records(
        publishing.publish_orders(headers_df, lines_df, products_df, output).read(),
        ORDERS,
    )
    assert rows(published_df, "record_key", "items.product_id") == [
        ("1", ["9", "9", "10", "9"]),
        ("2", []),
    ]
    rejected_df = publishing.rejected_records_table(spark, output, ORDERS).read()
    assert rows(rejected_df, "order_id", "reason", "violations.path") == [
        ("3", "schema_violation", ["customer_id", "timestamp"])
    ]


def test_state_transitions_track_reused_order_ids_per_customer(spark, any_group_size):
    events = [
        ("a", "Pending", 0),
        ("a", "Completed", 9),
        ("a", "Pending", 1.5),
        ("a", "Completed", 9),
    ]
    events.append(("b", "Pending", 5))
    log_df = make_log_df(
        spark,
        [
            record("orders", offset, order(1, customer, [], state), second)
            for offset, (customer, state, second) in enumerate(events)
        ],
    )
    assert rows(
        orders.compute_state_transitions(get_valid_records(log_df, ORDERS))
    ) == [
        ("(new)", "Pending", 2, None, None),
        ("Completed", "Completed", 1, 0, 0),
        ("Pending", "Completed", 1, 7.5, 7.5),
        ("Pending", "Pending", 1, 1.5, 1.5),
    ]


def test_revenue_uses_price_as_of_order_time(spark, any_group_size):
    prices = [("01", 1.0), ("02", 2.0), ("02", 3.0), ("03", None), ("32", 9.0)]
    entries = [
        {
            "product_id": "p",
            "price": {"amount": amount, "currency": "RUB"},
            "updated_at": f"2025-01-{day} 00:00:00",
        }
        for day, amount in prices
    ]
    order_rows = [
        order(1, "c", ["p"], time="2024-12-31 23:59:59"),
        *[order(2, "c", ["p", "p", None], time="2025-01-02 00:00:00")] * 2,
        order(3, "c", ["p"], time="2025-01-05T01:00:00+03:00"),
        order(4, "c", ["p"], "Pending"),
    ]
    assert rows(
        sales.compute_daily_revenue(
            make_orders_df(spark, order_rows), make_catalog_df(spark, entries)
        )
    ) == [
        (date(2024, 12, 31), False, None, 1, None),
        (date(2025, 1, 2), False, None, 1, None),
        (date(2025, 1, 2), True, "RUB", 2, 6.0),
        (date(2025, 1, 4), True, "RUB", 1, 3.0),
    ]


def test_monthly_totals_distinguish_subtotals_from_null_store_ids(spark):
    totals_df = sales.compute_monthly_totals(
        make_orders_df(spark, [order(1, "c", [None, {"store_id": "s"}], None)])
    )
    assert rows(
        totals_df, "level", "store_id", "units", "cancelled_units", "orders"
    ) == [
        ("category", None, 1, 0, 1),
        ("category", "s", 1, 0, 1),
        ("month", None, 2, 0, 1),
        ("store", None, 1, 0, 1),
        ("store", "s", 1, 0, 1),
        ("total", None, 2, 0, 1),
    ]


def test_duplicate_catalog_entries_do_not_fan_out_audited_lines(spark):
    lamp = {"product_id": "1", "name": "lamp"}
    orders_df = make_orders_df(spark, [order(1, "c", [lamp, lamp, "1", "01", None])])
    audit_df = catalog.audit_order_lines(
        orders_df, make_catalog_df(spark, [lamp, lamp, {}])
    )
    assert rows(audit_df, "status", "order_lines", "products") == [
        ("differs", 1, 1),
        ("match", 2, 1),
        ("no_id", 1, 0),
        ("unknown_product", 1, 1),
    ]


def test_typed_order_lines_keep_rows_with_unparseable_values(spark):
    order_rows = [
        order(1, "c", ["1.5", " 2"], time="soon"),
        order(2, "c", [None], time=at(3).isoformat()),
    ]
    lines_df = orders.get_typed_order_lines(make_orders_df(spark, order_rows))
    assert rows(
        lines_df, "order_id", "position", "weight", "product_id", "timestamp"
    ) == [
        ("1", 1, 2, None, None),
        ("1", 2, 2, 2, None),
        ("2", 1, 1, None, 3),
    ]
