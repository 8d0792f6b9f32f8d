"""Check that predefined queries with approximate or nondeterministic results stay within their error bounds."""

from collections import Counter

import pytest

from marketflow.operators.search_activity import find_frequent_terms
from marketflow.plans.alerts import queries as alerts
from marketflow.plans.dataset import Dataset
from marketflow.plans.metrics.queries import approx_scrape_duration_quantiles
from marketflow.plans.orders.queries import approx_distinct_buyers
from marketflow.plans.search.queries import approx_frequent_search_terms
from marketflow.plans.statements import load_sql_statement
from marketflow.plans.topics.queries import index_filtered_items_stream
from tests.builders import rows
from tests.comparison import assert_same_rows, connect_duckdb, execute_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def test_approx_distinct_buyers_is_within_five_percent(spark, large_dir):
    exact = connect_duckdb(large_dir).sql(
        load_sql_statement(approx_distinct_buyers, "exact_distinct_buyers")
    )
    assert rows(approx_distinct_buyers(spark, large_dir)) == [
        (*group, pytest.approx(buyers, rel=0.05, abs=2))
        for *group, buyers in sorted(exact.fetchall())
    ]


def test_approx_frequent_terms_has_full_recall_and_bounded_error(spark, large_dir):
    counts = connect_duckdb(large_dir).sql(
        load_sql_statement(approx_frequent_search_terms, "exact_term_counts")
    )
    exact = Counter(dict(counts.fetchall()))
    total = exact.total()
    estimates = rows(approx_frequent_search_terms(spark, large_dir))
    assert {term for term, count in exact.items() if count >= 0.003 * total} <= {
        term for term, _, _ in estimates
    }
    for term, estimate, total_tokens in estimates:
        assert (
            total_tokens == total
            and exact[term] >= 0.002 * total
            and abs(estimate - exact[term]) <= 0.001 * total
        )


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    query_expr = "CASE WHEN id % 1000 < 3 THEN 'frequent' WHEN id % 625 = 7 THEN 'rare' ELSE concat('w', id) END AS query"
    requests_df = spark.range(400_000, numPartitions=5).selectExpr(
        "'search' AS command", query_expr
    )
    assert rows(find_frequent_terms(requests_df)) == [
        ("frequent", pytest.approx(1200, abs=400), 400_000)
    ]


def test_approx_quantiles_have_bounded_rank_error(spark, large_dir):
    exact = connect_duckdb(large_dir).sql(
        load_sql_statement(approx_scrape_duration_quantiles, "sorted_scrape_durations")
    )
    estimates = rows(approx_scrape_duration_quantiles(spark, large_dir))
    for (_, _, count, max_duration, *quantiles), (_, _, durations) in zip(
        estimates, sorted(exact.fetchall()), strict=True
    ):
        assert (count, max_duration) == (len(durations), durations[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank for rank, duration in enumerate(durations, 1) if duration == value
            ]
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_indexes_one_document_per_forwarded_item(spark, data_dir, duck):
    documents_df = index_filtered_items_stream(spark, data_dir)
    forwarded_sql = load_sql_statement(index_filtered_items_stream, "forwarded_items")
    assert_same_rows(
        documents_df.drop("doc_id", "record_time").toArrow(),
        execute_sql(duck, forwarded_sql),
    )
    valid_df = documents_df.filter(
        documents_df.doc_id.rlike(r"^filtered-items\+\d+\+\d+$")
    ).dropna(subset="record_time")
    assert valid_df.select("doc_id").distinct().count() == documents_df.count()


def test_alerting_pipeline_notifications_match_batch_alerts(spark, data_dir):
    notifications_df = alerts.readings_to_notifications_end_to_end(spark, data_dir)
    instance_expr = "str_to_map(labels, ',', '=').instance AS instance"
    notified_df = notifications_df.filter("alertname = 'KafkaBrokerDown'").selectExpr(
        instance_expr, "starts_at"
    )
    fired_df = alerts.broker_down_alert(spark, data_dir).filter(
        "ts = active_since + INTERVAL 1 MINUTE"
    )
    ((max_ts,),) = rows(
        Dataset(spark, data_dir).table("scrape_log").selectExpr("max(ts) AS ts")
    )

    def filter_by_flush_cutoff(alert_rows):
        return {alert for alert in alert_rows if alert[1] <= max_ts - 360}

    expected = filter_by_flush_cutoff(rows(fired_df, "instance", "ts"))
    assert expected and filter_by_flush_cutoff(rows(notified_df)) == expected
    counts_df = notifications_df.groupBy(
        "alertname", "sent_at", "firing", "resolved"
    ).count()
    assert counts_df.filter("count != firing + resolved").isEmpty()
