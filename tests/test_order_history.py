"""Tests for the number of scans and shuffles in an order history load. All orders are synthetic."""

from pyspark.sql import functions as F

from marketflow.jobs.order_history import OrderHistory
from tests.builders import at, make_log_df, order, make_orders_df, rows, table


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing ``accumulator`` each time a row is read."""

    def count_read():
        accumulator.add(1)
        return True

    return df.filter(F.udf(count_read, "boolean").asNondeterministic()())


def make_twenty_orders_df(spark, offset_seconds):
    return make_orders_df(
        spark,
        [
            order(order_id, "c", [1], time=at(offset_seconds).isoformat())
            for order_id in range(20)
        ],
    )


def test_load_scans_input_twice_and_stored_versions_once(spark, output, monkeypatch):
    history = OrderHistory(spark, output)
    history.load_table(make_twenty_orders_df(spark, 0))
    input_reads = spark.sparkContext.accumulator(0)
    stored_reads = spark.sparkContext.accumulator(0)
    original_read = history.versions._read
    monkeypatch.setattr(
        history.versions,
        "_read",
        lambda folders: with_read_counter(original_read(folders), stored_reads),
    )
    history.load_table(with_read_counter(make_twenty_orders_df(spark, 9), input_reads))
    assert (input_reads.value, stored_reads.value) == (2 * 20, 20)
    assert (
        rows(history.orders.read(), "first_sent_at", "updated_at", "versions")
        == [(0, 9, 2)] * 20
    )


def test_small_load_shuffles_by_order_id_once(spark, output, written_plans):
    OrderHistory(spark, output).load_table(make_twenty_orders_df(spark, 0))
    assert "".join(written_plans).count("Exchange hashpartitioning(order_id") == 1


def test_partition_count_accounts_for_new_and_stored_versions(
    spark, output, monkeypatch, written_plans
):
    monkeypatch.setattr("marketflow.jobs.order_history.VERSIONS_PER_TASK", 4)
    history = OrderHistory(spark, output)
    for offset_seconds in (0, 9):
        history.load_table(make_twenty_orders_df(spark, offset_seconds))
    assert ", 10), REPARTITION_BY_NUM" in "".join(written_plans)


def test_load_handles_empty_invalid_and_duplicate_input(spark, output):
    history = OrderHistory(spark, output)
    valid_order = order(1, "c", None, None, at(0).isoformat())
    invalid_orders = [
        order(2, None, [1]),
        order(3, "c", [1]) | {"order_id": None},
        order(1, "c", [], time=None),
    ]
    for batch in ([], invalid_orders * 2, [valid_order, valid_order, *invalid_orders]):
        history.load_table(make_orders_df(spark, batch))
    history.load_topic(make_log_df(spark, []))
    history.load_archive(
        table(spark, "file_name string, line_text string", [("f", None), ("f", " ")])
    )
    columns = "order_id", "state", "line_count", "versions", "sources"
    assert rows(history.orders.read(), *columns) == [("1", None, 0, 1, "table")]
    expected_quarantined = [
        (None, "missing_id"),
        ("1", "unreadable_time"),
        ("2", "missing_id"),
    ]
    assert rows(history.quarantine.read(), "origin", "reason") == expected_quarantined
