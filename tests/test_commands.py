"""End-to-end CLI tests, including pipelines where one job's output is the next job's input."""

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from marketflow.cli import build_parser, main
from marketflow.schemas import ORDER
from marketflow.sources.stored import StoredTable
from marketflow.sources.tables import read_table
from tests.builders import (
    REQUEST_SCHEMA,
    ParquetStreamSource,
    at,
    order,
    record,
    rows,
    make_searches_df,
    table,
)
from tests.odd_tables import EdgeCaseTableGenerator

# Maps each command and its inputs to the table it writes under --output. %name refers to an edge-case table.
JOBS = {
    "log-searches --requests %api_requests": "topics/client-search",
    "mirror-topics --log %topic_records --topics orders,items": "records",
    "decode-log --log %topic_records": "orders",
    "topic-throughput --log %topic_records": "windows",
    "index-topic --log %topic_records --topic recommendations": "documents",
    "current-catalog --log %topic_records": "products",
    "current-search-index --log %topic_records --stop-list %stop": "postings",
    "price-history --log %topic_records": "",
    "archive-orders --log %topic_records": "orders",
    "publish-orders --headers %headers --lines %lines --products %lines": "topics/orders",
    "analyze-orders --archive %texts": "topics/analytic-topic",
    "compact-archive --archive %texts": "orders",
    "consolidate-orders --archive %texts --orders %customer_orders --log %topic_records": "orders",
    "refresh-offers --orders %customer_orders": "offers",
    "customer-totals --log %topic_records": "totals",
    "search --entries %catalog_entries --stop-list %stop --requests %api_requests": "hits",
    "recommend --log %topic_records --requests %api_requests": "",
    "trending-queries --log %topic_records": "top",
    "search-sessions --log %topic_records": "sessions",
    "attribute-orders --log %topic_records": "orders",
    "label-scrapes --scrape-log %scrape_log --targets %scrape_targets": "",
    "record-rates --samples %metric_samples": "rates",
    "broker-down-alerts --scrape-log %scrape_log --targets %scrape_targets": "",
    "low-broker-count-alerts --samples %metric_samples --minimum 2": "",
    "track-scrape-alerts --scrape-log %scrape_log": "transitions",
    "notify --alerts %raised_alerts": "",
    "monitoring-flow --raw %raw_readings --scrape-log %scrape_log --samples %metric_samples --rules %metric_rules "
    "--targets %scrape_targets": "notifications",
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = EdgeCaseTableGenerator(seed=2).write(tmp_path_factory.mktemp("tables"))

    def run_command(line: str) -> None:
        main(
            [
                f"{folder}/{arg[1:]}.parquet" if arg.startswith("%") else arg
                for arg in line.split()
            ]
        )

    run_command("block-product --product-id 1 --stop-list %stop")
    spark.read.parquet(f"{folder}/archive_lines.parquet").select(
        "line_text"
    ).write.text(f"{folder}/texts.parquet")
    headers_df = table(
        spark, "order_id int, customer_id string, timestamp string", [(1, "c", "t")]
    )
    headers_df.write.parquet(f"{folder}/headers.parquet")
    table(
        spark, "order_id int, line_no int, product_id int", [(1, 1, 9)]
    ).write.parquet(f"{folder}/lines.parquet")
    return run_command


@pytest.mark.parametrize("line", JOBS, ids=lambda line: line.split()[0])
def test_command_writes_output_table(spark, run, output, line):
    run(f"{line} --output {output}")
    assert not read_table(spark, f"{output}/{JOBS[line]}").isEmpty()


def test_downsamples_normalized_readings_and_lists_old_versions(
    spark, run, output, capsys
):
    run(
        f"normalize-readings --raw %raw_readings --rules %metric_rules --targets %scrape_targets --output {output}/a"
    )
    for minutes in (5, 60):
        run(f"downsample --samples {output}/a --minutes {minutes} --output {output}/b")
    total_samples = sum(
        count for (count,) in rows(read_table(spark, f"{output}/b"), "samples")
    )
    assert total_samples == read_table(spark, f"{output}/a").count() > 0
    run(f"compact-table --table {output}/b")
    assert capsys.readouterr().out.split() == [
        f"{output}/b/v0000000001/part=2025-07-01"
    ]


def test_product_pipeline_from_catalog_file_to_search_results(spark, tmp_path):
    products = [{"product_id": product_id, "name": "lamp"} for product_id in "123"]
    (tmp_path / "shop.json").write_text(json.dumps(products))
    (tmp_path / "stop.json").write_text('{"product_id": ["1"]}')
    make_searches_df(spark, ["lamp"]).write.parquet(f"{tmp_path}/requests")
    for line in (
        "publish-catalog --files @/shop.json --output @/shop",
        "load-stop-list --files @/stop.json --stop-list @/stop",
        "moderate-items --log @/shop/topics/items --stop-list @/stop --output @/moderated",
        "index-topic --log @/moderated/topics/filtered-items --topic filtered-items --output @/index",
        "block-product --product-id 2 --stop-list @/stop",
        "purge-blocked --documents @/index/documents --stop-list @/stop",
        "product-flow --log @/shop/topics/items --stop-list @/stop --requests @/requests --output @/flow",
    ):
        main([arg.replace("@", str(tmp_path)) for arg in line.split()])
    assert read_table(spark, f"{tmp_path}/moderated/topics/filtered-items").count() == 2
    assert rows(read_table(spark, f"{tmp_path}/index/documents"), "product_id") == [
        ("3",)
    ]
    assert rows(read_table(spark, f"{tmp_path}/flow/hits"), "rank", "product_id") == [
        (1, "3")
    ]


def run_commands(folder, *lines):
    """Run CLI commands in order, replacing @ with the folder path."""
    for line in lines:
        main([arg.replace("@", str(folder)) for arg in line.split()])


@contextmanager
def running(spark, folder, line):
    """Run a streaming command in a background thread and stop all active queries on exit."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            main,
            [*line.replace("@", str(folder)).split(), "--every", "200 milliseconds"],
        )
        try:
            yield
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()


def wait_for_rows(stored_table, expected_count, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not (stored_table.exists() and stored_table.read().count() == expected_count):
        assert (
            time.monotonic() < deadline
        ), f"{stored_table.path} never reached {expected_count} rows."
        time.sleep(0.3)


def test_moderation_polls_initially_missing_stop_list_and_purge_updates_both_indexes(
    spark, tmp_path
):
    log_source = ParquetStreamSource(spark, tmp_path / "log")
    names = {"1": "lamp", "2": "red lamp", "3": "desk"}
    items = [
        record("items", n, {"product_id": product_id, "name": names[product_id]})
        for n, product_id in enumerate("1231")
    ]
    log_source.deliver(items[:3])
    ledger = StoredTable(spark, f"{tmp_path}/moderated/ledger")
    command = "moderate-items --log @/log --stop-list @/stop --stop-files @/stop.json --output @/moderated"
    with running(spark, tmp_path, command):
        wait_for_rows(ledger, 3)
        run_commands(
            tmp_path,
            "current-search-index --log @/log --stop-list @/stop --output @/newest",
        )
        (tmp_path / "stop.json").write_text('{"product_id": ["1"]}')
        log_source.deliver(items[3:])
        wait_for_rows(ledger, 4)
    assert [verdict for _, verdict in rows(ledger.read(), "offset_no", "verdict")] == [
        "forwarded"
    ] * 3 + ["blocked"]

    make_searches_df(spark, ["lamp"]).write.parquet(f"{tmp_path}/requests")
    run_commands(
        tmp_path,
        "index-topic --log @/moderated/topics/filtered-items --topic filtered-items --output @/all",
    )
    # BM25 after the purge: one of two documents contains the term, in a name of 2 tokens (average length 1.5).
    expected_score = 3 * math.log(2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 1.5))
    for index, purge_path in (("all", "all/documents"), ("newest", "newest")):
        run_commands(
            tmp_path, f"purge-blocked --documents @/{purge_path} --stop-list @/stop"
        )
        run_commands(
            tmp_path,
            f"search-index --index @/{index} --requests @/requests --output @/found",
        )
        hits = rows(
            read_table(spark, f"{tmp_path}/found/hits"), "rank", "product_id", "score"
        )
        assert hits == [(1, "2", pytest.approx(expected_score))]


def test_stop_list_ingests_overwritten_file(spark, tmp_path):
    stop_list_table = StoredTable(spark, f"{tmp_path}/stop/products")
    with running(
        spark, tmp_path, "load-stop-list --files @/stop.json --stop-list @/stop"
    ):
        for expected_count, blocked_id in enumerate("ab", 1):
            (tmp_path / "stop.json").write_text(
                json.dumps({"product_id": [blocked_id]})
            )
            wait_for_rows(stop_list_table, expected_count)
    assert rows(stop_list_table.read(), "product_id") == [("a",), ("b",)]


def test_takedown_applies_without_new_records_and_preserves_earlier_blocks(
    spark, tmp_path
):
    items = [
        record("items", n, {"product_id": product_id, "name": product_id})
        for n, product_id in enumerate("abc")
    ]
    ParquetStreamSource(spark, tmp_path / "log").deliver(items)
    for blocked_id, remaining_terms in (("a", "bc"), ("b", "c")):
        (tmp_path / "stop.json").write_text(json.dumps({"product_id": [blocked_id]}))
        run_commands(
            tmp_path,
            "product-takedown --log @/log --stop-files @/stop.json --output @/out",
        )
        assert rows(
            read_table(spark, f"{tmp_path}/out/item-index/postings"), "term"
        ) == [(term,) for term in remaining_terms]


def test_serves_requests_from_stored_indexes(spark, tmp_path):
    products = [
        {"product_id": "1", "name": "lamp"},
        {"product_id": "2", "name": "desk", "description": "lamp"},
    ]
    offers = [
        record(
            "recommendations", n, b'{"user_id": "Anna", "product_id": %d}' % (7 - 2 * n)
        )
        for n in range(2)
    ]
    items = [record("filtered-items", n, product) for n, product in enumerate(products)]
    ParquetStreamSource(spark, tmp_path / "log").deliver(offers + items)
    requests = [
        (1, "search", "u", "Lamp", at(0)),
        (2, "recommend", "ANNA"),
        (3, "recommend", None),
    ]
    ParquetStreamSource(spark, tmp_path / "requests", REQUEST_SCHEMA).deliver(requests)
    run_commands(
        tmp_path,
        "index-topic --log @/log --topic filtered-items --output @/items",
        "index-topic --log @/log --topic recommendations --output @/offers",
    )
    with mock.patch(
        "marketflow.streaming.postings.build_postings",
        side_effect=AssertionError("indexed again"),
    ):
        run_commands(
            tmp_path,
            "search-index --index @/items --field name --requests @/requests --output @/by-name",
            "lookup-offers --index @/offers --requests @/requests --output @/offered",
            "serve-requests --item-index @/items --offer-index @/offers --requests @/requests --output @/served",
        )
    assert rows(read_table(spark, f"{tmp_path}/by-name/hits"), "product_id") == [("1",)]
    assert rows(read_table(spark, f"{tmp_path}/offered"), "position", "product_id") == [
        (1, 7),
        (2, 5),
    ]
    assert rows(
        read_table(spark, f"{tmp_path}/served/answers"),
        "request_id",
        "kind",
        "product_ids",
    ) == [
        (1, "name", ["1"]),
        (1, "search", ["1", "2"]),
        (2, "recommend", ["7", "5"]),
        (3, "recommend", []),
    ]
    assert read_table(spark, f"{tmp_path}/served/topics/client-search").count() == 1


def test_refresh_offers_counts_late_arriving_files_exactly_once(spark, tmp_path):
    orders_source = ParquetStreamSource(spark, tmp_path / "orders", ORDER.toDDL())
    january, february = (
        order(1, "u", [month], time=f"2025-0{month}-01 00:00:00") for month in (1, 2)
    )
    for batch in (
        [january, february],
        [january, january, february, order(2, "u", [9], time="soon")],
        None,
    ):
        if batch:
            orders_source.deliver(batch)
        run_commands(tmp_path, "refresh-offers --orders @/orders --output @/out")
    assert rows(read_table(spark, f"{tmp_path}/out/offers")) == [
        ("u", 1, 1, 3),
        ("u", 2, 2, 2),
    ]
    assert rows(read_table(spark, f"{tmp_path}/out/untimed"), "order_id") == [("2",)]


def test_kafka_options_are_passed_to_reader_and_writer(spark, tmp_path):
    # The server and credentials are dummy values, and the Kafka connector is mocked.
    options = "--kafka-option security.protocol=SASL_SSL --kafka-option kafka.sasl.jaas.config=user=test"
    client_config = {
        "bootstrap.servers": "b:1",
        "security.protocol": "SASL_SSL",
        "sasl.jaas.config": "user=test",
    }
    expected = {f"kafka.{name}": value for name, value in client_config.items()}
    with mock.patch.object(
        DataStreamReader, "load", side_effect=OSError
    ) as mock_load, pytest.raises(OSError):
        run_commands(
            tmp_path, f"{options} archive-orders --log kafka://b:1 --output @/archive"
        )
    ParquetStreamSource(spark, tmp_path / "log").deliver([record("t", 0, b"x")])
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        run_commands(
            tmp_path,
            f"{options} relay-to-kafka --log @/log --servers b:1 --output @/relay",
        )
    assert (
        expected.items() <= mock_load.call_args.kwargs.items()
        and expected.items() <= mock_save.call_args.kwargs.items()
    )


def test_query_command_prints_named_query_and_rejects_unknown_name(
    spark, data_dir, capsys
):
    main(["query", "--name", "top_customers", "--data-dir", data_dir])
    assert "items_purchased" in capsys.readouterr().out
    with pytest.raises(ValueError, match="top_customers"):
        main(["query", "--name", "nonsense", "--data-dir", data_dir])


def test_dashboard_accepts_cluster_end_time_and_duration(spark, data_dir, output):
    command = [
        "dashboard",
        "--samples",
        f"{data_dir}/metric_samples.parquet",
        "--output",
        output,
    ]
    main(
        [
            *command,
            "--cluster",
            "kafka-main",
            "--end",
            "2025-07-07T03:10:00+03:00",
            "--minutes",
            "2",
        ]
    )
    assert len(set(rows(read_table(spark, output), "job", "ts"))) == 2
    with pytest.raises(ValueError, match="end time"):
        main([*command, "--end", "noon"])


def test_output_path_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["archive-orders", "--log", "somewhere"])
    assert "--output" in capsys.readouterr().err
