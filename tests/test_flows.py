"""End-to-end tests of the three pipelines, covering a crash after every write and incremental input."""

from marketflow.jobs import flows
from marketflow.operators.panels import LEADER_COUNT
from marketflow.sources.tables import read_table
from tests.builders import (
    READING_SCHEMA,
    REQUEST_SCHEMA,
    RULE_SCHEMA,
    SAMPLE_SCHEMA,
    SCRAPE_SCHEMA,
    TARGET_SCHEMA,
    ParquetStreamSource,
    at,
    order,
    record,
    rows,
    make_sample_rows,
    make_stop_list_df,
    table,
)
from tests.interruptions import run_with_crashes


def test_offers_pipeline_end_to_end(spark, tmp_path, output):
    log_source = ParquetStreamSource(spark, tmp_path / "log")
    requests_df = table(spark, REQUEST_SCHEMA, [(1, "recommend", "ANNA")])

    def run_pipeline():
        return rows(flows.run_offers_pipeline(log_source.stream(), requests_df, output))

    first_record = record("orders", 0, order(1, "Anna", [1]))
    log_source.deliver([first_record, record("orders", 1, b"junk")])
    assert run_with_crashes(run_pipeline) == [(1, "Anna", 1)]
    log_source.deliver([first_record])
    assert run_pipeline() == [(1, "Anna", 1)]
    assert read_table(spark, f"{output}/topics/recommendations").count() == 1
    log_source.deliver([record("orders", 2, order(2, "Anna", [2, 3, 4]))])
    assert run_pipeline() == [(1, "Anna", 2), (1, "Anna", 3), (1, "Anna", 4)]


def test_search_pipeline_end_to_end(spark, tmp_path, output):
    log_source = ParquetStreamSource(spark, tmp_path / "log")
    request_source = ParquetStreamSource(spark, tmp_path / "requests", REQUEST_SCHEMA)

    def run_pipeline():
        hits_df = flows.run_search_pipeline(
            log_source.stream(),
            lambda: make_stop_list_df(spark, {"x": 0}),
            request_source.path,
            output,
        )
        return rows(hits_df, "rank", "source_offset", "product_id")

    item_records = [
        record("items", offset, {"product_id": product_id, "name": "lamp"})
        for offset, product_id in enumerate("axa")
    ]
    request_source.deliver([(1, "search", "u", "Lamp", at(0))])
    log_source.deliver(item_records[1:])
    assert run_with_crashes(run_pipeline) == [(1, 2, "a")]
    log_source.deliver(item_records)
    assert run_pipeline() == [(1, 0, "a"), (2, 2, "a")]
    assert rows(read_table(spark, f"{output}/search-index/documents"), "query") == [
        ("Lamp",)
    ]


def test_alerting_pipeline_end_to_end(spark, tmp_path, output):
    reading_source, scrape_source, sample_source = (
        ParquetStreamSource(spark, tmp_path / str(n), schema)
        for n, schema in enumerate([READING_SCHEMA, SCRAPE_SCHEMA, SAMPLE_SCHEMA])
    )
    targets_df = table(
        spark,
        TARGET_SCHEMA,
        [(broker, "main", "s", "main", "broker") for broker in ("b1", "b2", "b3")],
    )
    rules_df = table(
        spark,
        RULE_SCHEMA,
        [(1, "broker", "^leaders: ", LEADER_COUNT, "GAUGE", [], None, 1.0)],
    )

    def run_pipeline():
        streams = (
            reading_source.stream(),
            scrape_source.stream(),
            sample_source.stream(),
        )
        notifications_df = flows.run_alerting_pipeline(
            *streams, rules_df, targets_df, output
        )
        return rows(notifications_df, "sent_at", "reason", "message")

    down_message = "KafkaBrokerDown\nKafka broker down (instance b3)"
    low_count_message = "LowBrokerCount\nFewer than 3 live brokers in main"
    sample_source.deliver(
        [
            row
            for broker in ("b1", "b2")
            for row in make_sample_rows(LEADER_COUNT, {0: 5}, broker)
        ]
    )
    scrape_source.deliver([("b3", at(second), None) for second in range(0, 120, 15)])
    firing = [
        (75, "first", f"[FIRING] {down_message}"),
        (75, "first", f"[FIRING] {low_count_message}"),
    ]
    assert run_with_crashes(run_pipeline) == firing

    reading_source.deliver(
        [
            (broker, at(second), "leaders", "5")
            for broker in ("b1", "b2", "b3")
            for second in (240, 480)
        ]
    )
    scrape_source.deliver([("b3", at(240), 200)])
    assert run_pipeline() == [
        *firing,
        (435, "changed", f"[RESOLVED] {down_message}"),
        (435, "changed", f"[RESOLVED] {low_count_message}"),
    ]
