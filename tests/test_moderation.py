"""Tests for catalog publishing, the stop list and moderation. Malformed files and records are synthetic."""

import json

from pyspark.sql import functions as F

from marketflow.jobs import publishing, upkeep
from marketflow.operators import moderation
from marketflow.operators.records import decode_published_records, validate_records
from marketflow.schemas import ITEMS
from marketflow.sources.files import STOP_FILE_SCHEMA, read_stop_list_files
from marketflow.sources.layouts import by_key
from marketflow.sources.stored import StoredTable
from marketflow.streaming.moderation import Moderation, StopListIngestion
from tests.builders import (
    ParquetStreamSource,
    at,
    make_catalog_df,
    framed,
    make_log_df,
    order,
    make_orders_df,
    record,
    rows,
    make_stop_list_df,
    table,
)


def test_publish_catalog_publishes_valid_entries_and_rejects_invalid_ones(
    spark, tmp_path, output
):
    entries = [
        {
            "product_id": " 1",
            "name": "Стол",
            "tags": ["a", None],
            "price": {"amount": 5, "currency": None},
            "sku": None,
        },
        {"product_id": 2},
        {"product_id": "3", "stock": {"available": "many"}},
        {"name": "no id"},
        {"product_id": " 1", "stock": {"available": 2.0}, "undeclared": 1},
    ]
    (tmp_path / "shops").mkdir()
    (tmp_path / "shops" / "a.json").write_text(json.dumps(entries, indent=1))
    (tmp_path / "shops" / "b.json").write_text('[{"product_id": "4"}, {"prod')
    for _ in range(2):
        topic = publishing.publish_catalog(spark, str(tmp_path / "shops"), output)

    published_df = decode_published_records(topic.read(), ITEMS)
    versions = [("Стол", ["a"], 5.0, None), (None, None, None, 2)] * 2
    assert rows(
        published_df,
        "offset_no",
        "record_key",
        "name",
        "tags",
        "price.amount",
        "stock.available",
    ) == [(offset, " 1", *version) for offset, version in enumerate(versions)]
    assert set(rows(validate_records(topic.read(), ITEMS), "status", "schema_id")) == {
        ("valid", 258)
    }
    reason_counts = rows(
        publishing.rejected_records_table(spark, output, ITEMS)
        .read()
        .groupBy("reason")
        .count()
    )
    assert reason_counts == [
        ("bad_json", 2),
        ("missing_key", 2),
        ("schema_violation", 4),
    ]


def test_stop_list_merge_is_order_independent(spark, output):
    files = [
        (1, at(20), '{"product_id": ["a", 5, null, "", ["n"]]}'),
        (3, at(10), '{"product_id": ["a", "A "]}'),
        (2, at(10), '{"product_id": ["a"]}'),
        (4, at(0), '{"product_id": "b"}'),
        (5, at(0), '{"product_id": ["c", "'),
        (6, at(0), "{'product_id': ['d']}"),
        (7, at(0), None),
    ]
    stop_list = StopListIngestion(spark, output)
    for batch in (files[:1], files[1:], files[:2]):
        stop_list.apply(table(spark, STOP_FILE_SCHEMA, batch))
    assert rows(stop_list.products.read()) == [("", 20, 1), ("A ", 10, 3), ("a", 10, 2)]


def test_missing_and_corrupt_stop_list_files_are_ignored(spark, tmp_path, output):
    stop_list = StopListIngestion(spark, output)
    input_dir = tmp_path / "files"
    stop_list.apply(read_stop_list_files(spark, str(input_dir)))
    assert stop_list.products.read().isEmpty()
    input_dir.mkdir()
    (input_dir / "good.json").write_text('{\n "product_id": ["1"]\n}')
    (input_dir / "bad.json").write_bytes(b"\xff\x00")
    stop_list.apply(read_stop_list_files(spark, str(input_dir)))
    assert rows(stop_list.products.read(), "product_id") == [("1",)]


def test_every_record_gets_exactly_one_verdict(spark, tmp_path, output):
    unnamed_item_json = '{"product_id":  "3", "undeclared": [1.50]}'
    values = [
        *({"product_id": product_id} for product_id in ("1", "1", "2", "02", 4)),
        framed(unnamed_item_json),
        {},
        b"junk",
        None,
    ]
    records = [record("items", offset, value) for offset, value in enumerate(values)]
    job = Moderation(spark, output, lambda: make_stop_list_df(spark, {"2": 99}))
    job.run(
        ParquetStreamSource(spark, tmp_path / "log").deliver(
            [*records, *records, record("orders", 0, {})]
        )
    )

    expected_verdicts = "forwarded forwarded blocked forwarded quarantined forwarded quarantined quarantined tombstone"
    assert rows(job.ledger.read(), "offset_no", "verdict") == list(
        enumerate(expected_verdicts.split())
    )
    assert rows(job.quarantine.read(), "offset_no", "reason") == [
        (4, "schema_violation"),
        (6, "missing_product_id"),
        (7, "too_short"),
    ]
    forwarded = rows(job.filtered.read(), "source_offset", "record_key", "record_value")
    assert [offset for offset, _, _ in forwarded] == [0, 1, 3, 5]
    assert forwarded[-1] == (5, None, framed(unnamed_item_json, 2))


def test_new_block_applies_without_restart_and_is_not_retroactive(
    spark, tmp_path, output
):
    stop_list = StopListIngestion(spark, str(tmp_path / "stop"))
    log_source = ParquetStreamSource(spark, tmp_path / "log")
    stop_list.block(table(spark, "product_id string", []))
    job = Moderation(
        spark, output, StopListIngestion(spark, str(tmp_path / "stop")).products.read
    )
    query = job.run(
        log_source.deliver([record("items", 0, {"product_id": "1"})]),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        stop_list.block(table(spark, "product_id string", [("1",)]))
        log_source.deliver(
            [record("items", offset, {"product_id": "1"}) for offset in (0, 1)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.ledger.read(), "offset_no", "verdict") == [
        (0, "forwarded"),
        (1, "blocked"),
    ]
    assert rows(job.filtered.read(), "source_offset") == [(0,)]


def test_block_takes_effect_at_next_stop_list_refresh(spark):
    events = [("a", 19.999), ("a", 20), ("b", 9), ("b", 10)]
    log_df = make_log_df(
        spark,
        [
            record("items", offset, {"product_id": product_id}, second)
            for offset, (product_id, second) in enumerate(events)
        ],
    )
    moderated_df = moderation.moderate_item_records(
        log_df,
        make_stop_list_df(spark, {"a": 10.5, "b": 10}),
        moderation.STOP_LIST_REFRESH,
    )
    assert rows(moderated_df, "offset_no", "verdict", "blocked_since") == [
        (0, "forwarded", None),
        (1, "blocked", 20),
        (2, "forwarded", None),
        (3, "blocked", 10),
    ]


def test_purge_blocked_is_idempotent(spark, output):
    documents_table = StoredTable(spark, output, by_key("product_id", 4))
    stop_list_df = make_stop_list_df(spark, {"1": 0, "x": 0})
    documents_table.append(
        make_catalog_df(
            spark, [{"product_id": product_id} for product_id in "1123456789"]
        )
    )
    assert rows(upkeep.purge_blocked(documents_table, stop_list_df), "entry_no") == [
        (1,),
        (2,),
    ]
    folders = documents_table.folders()
    assert upkeep.purge_blocked(documents_table, stop_list_df).isEmpty()
    assert (documents_table.folders(), len(documents_table.superseded_folders())) == (
        folders,
        1,
    )
    assert rows(documents_table.read().agg(F.count("*"), F.min("product_id"))) == [
        (8, "2")
    ]


def test_finds_relisted_products_by_normalized_sku(spark):
    listings = [
        ("b1", " SKU ", "s1"),
        ("b2", "sku", None),
        ("n1", "Sku", "s1"),
        ("n2", "sku", None),
        ("b1", " ", "s1"),
    ]
    fields = "product_id", "sku", "store_id"
    catalog_df = make_catalog_df(
        spark, [dict(zip(fields, listing)) for listing in [*listings * 2, ("n3", "")]]
    )
    assert rows(
        moderation.find_relisted_products(
            catalog_df, make_stop_list_df(spark, {"b1": 0, "b2": 0})
        )
    ) == [
        ("n1", "sku", "b1", 2, True),
        ("n2", "sku", "b1", 2, False),
    ]


def test_counts_orders_at_or_after_block_time(spark):
    states = {4: "Completed", 5: None, 6: "Completed"}
    order_rows = [
        order(n, "c", ["p", "p"], state, at(n).isoformat())
        for n, state in states.items()
    ]
    violations_df = moderation.find_orders_after_block(
        make_orders_df(spark, order_rows * 2),
        make_stop_list_df(spark, {"p": 5, "q": 0}),
    )
    assert rows(violations_df) == [("p", 5, 2, 1, 1, 6), ("q", 0, 0, 0, 0, None)]
