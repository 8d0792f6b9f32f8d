"""Tests for streaming jobs with late records, redeliveries, replays and crashes between any two writes."""

import random

import pytest
from pyspark.sql import functions as F

from marketflow.functions.times import MINUTE
from marketflow.jobs.order_analytics import OfferRefresh
from marketflow.operators.alerts import compute_alert_states, broker_down_rule
from marketflow.operators.notifications import build_notification_messages
from marketflow.operators.scrapes import scrape_failed, build_up_samples
from marketflow.operators.series import compute_counter_rates, get_time_bounds
from marketflow.schemas import ORDERS
from marketflow.sources.stored import LoadId
from marketflow.streaming.catalog import CurrentCatalog, CurrentSearchIndex
from marketflow.streaming.documents import DocumentIndex, OfferIndex, SearchableItems
from marketflow.streaming.mirror import TopicMirror
from marketflow.streaming.monitoring import Alerting, CounterRates, ScrapeAlerts
from marketflow.streaming.orders import CustomerTotals, OrderArchive
from marketflow.streaming.searches import (
    OrderAttribution,
    SearchSessions,
    TrendingQueries,
)
from marketflow.streaming.throughput import TopicThroughput
from tests.builders import (
    SCRAPE_SCHEMA,
    TARGET_SCHEMA,
    ParquetStreamSource,
    at,
    make_log_df,
    order,
    make_orders_df,
    record,
    rows,
    make_sample_rows,
    make_samples_df,
    make_search_event,
    make_searches_df,
    make_stop_list_df,
    table,
)
from tests.interruptions import run_with_crashes

HOUR = 3600
DAY = 24 * HOUR


def apply_batches_with_crashes(spark, job_factory, *batches):
    """Apply batches, simulating a crash after every write and resuming with a new job instance."""
    for batch_id, batch in enumerate(batches):
        batch_df, load_id = make_log_df(spark, batch), LoadId("feed", batch_id)
        run_with_crashes(
            lambda batch_df=batch_df, load_id=load_id: job_factory().apply(
                batch_df, load_id
            )
        )
    return job_factory()


def test_mirror_copies_allowed_topics_exactly_once(spark, tmp_path, output):
    source = ParquetStreamSource(spark, tmp_path / "log")
    first_batch = [
        record("orders", 0, None),
        record("orders", 0, None),
        record("orders-retry", 0, b"x"),
    ]
    second_batch = [
        record("orders", 0, None),
        record("orders", 1, b"", DAY),
        record("items", 0, b"\xff"),
    ]
    for batch in (first_batch, second_batch):
        mirror = TopicMirror(spark, output)
        mirror.run(source.deliver(batch))
    assert rows(mirror.records.read()) == rows(make_log_df(spark, second_batch))
    assert rows(mirror.read("items"), "record_value") == [(b"\xff",)]


def test_archive_preserves_arbitrary_customer_ids(spark, output):
    customer_ids = ["007", "7", "a/b=c", " Яна", "яна", ""]
    records = [
        record("orders", n, order(1, customer_id, [1]) | {"undeclared": 1})
        for n, customer_id in enumerate(customer_ids)
    ]
    invalid_record = record("orders", 9, {"order_id": "1"})
    archive = apply_batches_with_crashes(
        spark,
        lambda: OrderArchive(spark, output),
        [*records[:4], invalid_record],
        [*records, invalid_record],
    )
    assert rows(archive.orders.read(), "offset_no", "customer_id") == list(
        enumerate(customer_ids)
    )
    assert rows(archive.quarantine.read(), "offset_no", "reason") == [
        (9, "schema_violation")
    ]
    ((body,),) = rows(archive.of_customer("007"), "body")
    assert "undeclared" in body
    assert len(archive.of_customer("007").inputFiles()) < len(
        archive.orders.read().inputFiles()
    )


def test_replaying_a_topic_adds_no_documents(spark, tmp_path):
    payloads = [order(1, "c", []), order(1, "c", []), None, b"junk"]
    records = [
        record("orders", n, payload, n * DAY) for n, payload in enumerate(payloads)
    ]
    records.append(record("recommendations", 0, b'{"x": 1}'))
    order_index = DocumentIndex(spark, str(tmp_path / "orders"), ORDERS)
    offer_index = OfferIndex(spark, str(tmp_path / "offers"))
    for job in (order_index, offer_index):
        job.apply(make_log_df(spark, records * 2), LoadId("first run"))
        job.apply(make_log_df(spark, records), LoadId("replay"))
    assert rows(order_index.documents.read(), "doc_id", "record_time") == [
        ("orders+0+0", 0),
        ("orders+0+1", DAY),
    ]
    assert rows(order_index.quarantine.read(), "offset_no") == [(3,)]
    assert rows(offer_index.documents.read(), "doc_id", "source") == [
        ("recommendations+0+0", '{"x": 1}')
    ]


def test_customer_totals_deduplicate_late_redeliveries(spark, output):
    first_order = record("orders", 5, order(1, "c", [1, 2]), 10)
    late_order = record("orders", 1, order(1, "c", [1]), -30 * DAY)
    empty_order = record("orders", 6, order(2, "d", []), 20 * DAY)
    job = apply_batches_with_crashes(
        spark,
        lambda: CustomerTotals(spark, output),
        [first_order, first_order],
        [empty_order],
        [late_order, first_order],
    )
    assert rows(job.totals.read()) == [("c", 2, 3, 5, 10)]


def test_older_version_does_not_overwrite_values_or_fill_nulls(spark, output):
    newer = record("items", 1, {"product_id": "p", "name": "new"}, 20)
    older = record("items", 2, {"product_id": "p", "name": "old", "sku": "s"}, 10)
    job = apply_batches_with_crashes(
        spark,
        lambda: CurrentCatalog(spark, output),
        [newer],
        [older, record("items", 3, None, 30)],
    )
    assert rows(job.products.read(), "name", "sku", "record_ts", "first_seen") == [
        ("new", None, 20, 10)
    ]


def test_current_index_removes_superseded_versions(spark, output):
    def make_item_record(offset, product_id, name, seconds):
        return record(
            "items", offset, {"product_id": product_id, "name": name}, seconds
        )

    index = apply_batches_with_crashes(
        spark,
        lambda: CurrentSearchIndex(
            spark, output, lambda: make_stop_list_df(spark, {"x": 0})
        ),
        [
            make_item_record(0, "a", "red lamp", 1),
            make_item_record(1, "b", "chair", 5),
            make_item_record(2, "c", "desk", 1),
        ],
        [
            make_item_record(3, "a", "blue lamp", 2),
            make_item_record(4, "b", "sofa", 4),
            make_item_record(5, "c", "", 2),
            make_item_record(6, "x", "x", 2),
        ],
    )
    assert rows(index.postings.read(), "product_id", "term") == [
        ("a", "blue"),
        ("a", "lamp"),
        ("b", "chair"),
    ]
    assert rows(
        index.search(make_searches_df(spark, ["red", "lamp"])), "request_id", "name"
    ) == [(1, "blue lamp")]


def make_search_record(offset, query, seconds, user="u", kind="search"):
    return record(
        "client-search", offset, make_search_event(user, query, kind), seconds
    )


def test_late_search_updates_only_affected_trending_windows(spark, output):
    first_batch = [
        make_search_record(0, "Lamp!", 0),
        make_search_record(1, "?", 0),
        make_search_record(2, "desk", 3 * DAY),
        make_search_record(3, "x", 0, kind="ad"),
    ]
    late_batch = [
        make_search_record(4, "sofa", 6 * HOUR),
        make_search_record(5, "SOFA", 6 * HOUR),
        first_batch[0],
    ]
    job = apply_batches_with_crashes(
        spark, lambda: TrendingQueries(spark, output, k=1), first_batch, late_batch
    )
    assert rows(job.top.read(), "window_start", "query_text", "searches") == [
        (-18 * HOUR, "lamp", 1),
        *((hours * HOUR, "sofa", 2) for hours in (-12, -6, 0, 6)),
        *((hours * HOUR, "desk", 1) for hours in (54, 60, 66, 72)),
    ]


def test_late_search_merges_two_sessions(spark, output):
    first_batch = [
        make_search_record(0, "old", -DAY),
        make_search_record(1, "a", -1800),
        make_search_record(2, "c", 1800),
        make_search_record(3, "d", 3600.001),
    ]
    job = apply_batches_with_crashes(
        spark,
        lambda: SearchSessions(spark, output),
        first_batch,
        [make_search_record(4, "b", 0)],
        first_batch,
    )
    assert rows(job.read()) == [
        ("u", -DAY, -DAY, 1, "old", "old"),
        ("u", -1800, 1800, 3, "a", "c"),
        ("u", 3600.001, 3600.001, 1, "d", "d"),
    ]


def test_late_searches_and_orders_update_attribution(spark, output, any_group_size):
    def make_order_record(offset, seconds, customer_id="u"):
        return record("orders", offset, order(offset, customer_id, []), seconds)

    job = apply_batches_with_crashes(
        spark,
        lambda: OrderAttribution(spark, output),
        [
            make_order_record(0, 600),
            make_order_record(1, 600, "U"),
            make_search_record(0, "edge", -3000),
            make_search_record(1, "too early", -3001),
        ],
        [
            make_search_record(2, "late", -1),
            make_search_record(3, "late tie", -1),
            make_search_record(4, "after", 601),
            make_order_record(2, -3000),
        ],
    )
    assert rows(job.orders.read(), "offset_no", "searches", "query", "searched_at") == [
        (0, 3, "late tie", -1),
        (1, 0, None, None),
        (2, 2, "edge", -3000),
    ]


@pytest.mark.parametrize("window", [MINUTE, 3 * MINUTE])
def test_streaming_rates_match_batch_rates(spark, output, window):
    counter_rows = make_sample_rows(
        "m_total", {seconds: (seconds + 300) % 200 for seconds in range(-300, 300, 15)}
    )
    for batch_id, batch in enumerate(
        [counter_rows[::2], counter_rows[21::2], counter_rows[:25]]
    ):
        samples_df, load_id = make_samples_df(
            spark, batch + make_sample_rows("gauge", {1: 1, 2: 2})
        ), LoadId("feed", batch_id)
        run_with_crashes(
            lambda samples_df=samples_df, load_id=load_id: CounterRates(
                spark, output, window
            ).apply(samples_df, load_id)
        )
    expected_df = compute_counter_rates(
        make_samples_df(spark, counter_rows), window, MINUTE
    )
    assert rows(CounterRates(spark, output).rates.read(), *expected_df.columns) == rows(
        expected_df
    )


def test_offer_refresh_counts_each_month_once(spark, output):
    january_orders = [order(1, "u", [1, 2, 3]), order(2, "u", [9], time="soon")]
    february_orders = [order(3, "u", ["x", "x", 3], time="2025-03-01T01:00:00+03:00")]
    for load_name, orders in (
        ("first", january_orders),
        ("second", february_orders),
        ("first", january_orders),
    ):
        orders_df, load_id = make_orders_df(spark, orders), LoadId(load_name)
        run_with_crashes(
            lambda orders_df=orders_df, load_id=load_id: OfferRefresh(
                spark, output
            ).apply(orders_df, load_id)
        )
    job = OfferRefresh(spark, output)
    assert [(month.month, *rest) for month, _, *rest in rows(job.changes.read())] == [
        *((1, product_id, "added", 3) for product_id in (1, 2, 3)),
        (2, None, "added", 6),
        (2, 2, "removed", 3),
    ]
    assert rows(job.offers.read()) == [
        ("u", 1, None, 6),
        ("u", 2, 3, 6),
        ("u", 3, 1, 3),
    ]
    assert rows(job.untimed.read(), "order_id") == [("2",)]


def test_throughput_counts_late_and_redelivered_records_once(spark, output):
    first_record = record("t", 0, b"abc", 5)
    job = apply_batches_with_crashes(
        spark,
        lambda: TopicThroughput(spark, output),
        [
            first_record,
            record("t", 1, None, HOUR),
            record("t", 9, b"from the future", 9000 * DAY),
        ],
        [first_record, record("t", 2, b"de", 6), record("t", 3, b"", 3 * DAY)],
        [record("t", 4, b"late", 7), first_record],
    )
    expected = [
        ("t", 0, 3, 9),
        ("t", HOUR, 1, 0),
        ("t", 3 * DAY, 1, 0),
        ("t", 9000 * DAY, 1, 15),
    ]
    assert rows(job.windows.read()) == expected


def test_current_index_removes_products_blocked_between_loads(spark, output):
    blocked_products = {}
    index = CurrentSearchIndex(
        spark, output, lambda: make_stop_list_df(spark, blocked_products)
    )
    item_records = [
        record("items", n, {"product_id": product_id, "name": "lamp"})
        for n, product_id in enumerate("abc")
    ]
    index.apply(make_log_df(spark, item_records), LoadId("feed", 0))
    blocked_products.update(a=0, b=0)
    index.apply(
        make_log_df(
            spark, [record("items", 3, {"product_id": "a", "name": "desk"}, 1)]
        ),
        LoadId("feed", 1),
    )
    assert rows(index.postings.read(), "product_id", "term") == [("c", "lamp")]
    assert rows(index.products.read(), "product_id") == [("c",)]


def test_late_search_rewrites_only_affected_session(spark, output):
    job = SearchSessions(spark, output)
    first_batch = [
        make_search_record(n, "q", n // 2 * DAY, user="uv"[n % 2]) for n in range(6)
    ]
    for batch_id, batch in enumerate(
        [first_batch, [make_search_record(9, "late", 60)]]
    ):
        job.apply(make_log_df(spark, batch), LoadId("feed", batch_id))
    assert [
        rows(change_df, "user_id", "ended_at")
        for change_df in job.sessions.latest_change()
    ] == [[("u", 0)], [("u", 60)]]


def test_scrape_alerts_match_batch_and_late_scrape_recomputes_only_affected_instance(
    spark, output
):
    rng = random.Random(5)
    scrapes = [
        (instance, at(15 * n), rng.choice([200, None, None]))
        for n in range(60)
        for instance in "abc"
    ]
    late_scrapes = [("a", at(20), 200), ("a", at(16), None)]
    job = ScrapeAlerts(spark, output)
    for batch_id, batch in enumerate(
        [scrapes[:60:2], scrapes[60:120], scrapes[:60], scrapes[120:], late_scrapes]
    ):
        job.apply(table(spark, SCRAPE_SCHEMA, batch), LoadId("feed", batch_id))
    breached = scrape_failed().alias("breached")
    evaluations_df = table(spark, SCRAPE_SCHEMA, scrapes + late_scrapes).select(
        "instance", "ts", breached
    )
    expected_df = (
        compute_alert_states(evaluations_df, ["instance"], MINUTE, MINUTE)
        .filter("turning_point")
        .drop("turning_point")
    )
    assert rows(job.history.turning_points.read()) == rows(expected_df)
    assert set(rows(job.history.turning_points.read_latest(), "instance")) == {("a",)}


def test_notifications_match_batch_and_closed_groups_are_not_rewritten(spark, output):
    brokers_df = table(
        spark,
        TARGET_SCHEMA,
        [(instance, "main", "s", "main", "broker") for instance in "ab"],
    )
    rule = broker_down_rule(brokers_df)
    all_scrapes = []

    def make_outage_scrapes(instance, start):
        return [
            (instance, at(start + seconds), None if seconds < 120 else 200)
            for seconds in range(0, 600, 60)
        ]

    job = Alerting(spark, output, [rule])
    for batch_id, batch in enumerate(
        [
            make_outage_scrapes("a", 0) + make_outage_scrapes("a", HOUR),
            make_outage_scrapes("a", 2 * HOUR),
            make_outage_scrapes("b", HOUR + 30),
        ]
    ):
        job.apply(
            build_up_samples(table(spark, SCRAPE_SCHEMA, batch), brokers_df),
            LoadId("feed", batch_id),
        )
        all_scrapes += batch
        written_hours = rows(
            job.notifications.read_latest()
            .select(F.floor(F.hour("sent_at")))
            .distinct()
        )
        assert written_hours == [[(0,), (1,)], [(2,)], [(1,)]][batch_id]
    samples_df = build_up_samples(table(spark, SCRAPE_SCHEMA, all_scrapes), brokers_df)
    start, end = get_time_bounds(samples_df)
    expected_df = build_notification_messages(
        rule.raised_alerts(rule.states(samples_df, start, end)), end
    )
    assert rows(job.notifications.read()) == rows(expected_df)
    assert ("Kafka broker b is down for more than 1 minute.",) in rows(
        job.notifications.read(), "description"
    )


def test_purged_products_leave_no_gaps_in_search_ranks(spark, tmp_path):
    def make_item_log_df(topic):
        return make_log_df(
            spark,
            [
                record(topic, n, {"product_id": product_id, "name": "lamp"})
                for n, product_id in enumerate("ab")
            ],
        )

    blocked_products = {}
    all_versions_index = SearchableItems(spark, str(tmp_path / "all"))
    current_index = CurrentSearchIndex(
        spark,
        str(tmp_path / "newest"),
        lambda: make_stop_list_df(spark, blocked_products),
    )
    all_versions_index.apply(make_item_log_df("filtered-items"), LoadId("feed"))
    current_index.apply(make_item_log_df("items"), LoadId("feed"))
    blocked_products["a"] = 0
    all_versions_index.purge(make_stop_list_df(spark, blocked_products))
    current_index.purge()
    for index in (all_versions_index, current_index):
        assert rows(
            index.search(make_searches_df(spark, ["lamp"])), "rank", "product_id"
        ) == [(1, "b")]
