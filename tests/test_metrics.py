"""Tests for counter rates, gauges, dashboard panels and metric renaming rules, using hand-computed cases."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketflow.functions.times import MINUTE
from marketflow.operators import panels, readings, series
from tests.builders import (
    READING_SCHEMA,
    RULE_SCHEMA,
    at,
    get_final_plan,
    rows,
    make_sample_rows,
    make_samples_df,
    table,
)


def test_counter_rates_handle_resets_window_boundaries_and_stale_samples(spark):
    cases = {
        "steady": ({15: 100, 30: 130, 45: 160, 60: 190}, 2.0, 0),
        "reset": ({15: 100, 30: 130, 45: 30, 60: 60}, 2.0, 1),
        "from_zero": ({15: 0, 30: 30, 45: 60, 60: 90}, 1.5, 0),
        "drop_before_range": ({0: 500, 15: 100, 30: 130, 45: 160, 60: 190}, 2.0, 0),
        "flat_with_stale": ({15: 5, 30: math.nan, 45: math.inf, 60: 5}, 0.0, 0),
        "gap_of_exactly_1.1": ({11: 100, 21: 110}, 20 / 60, 0),
    }
    sample_rows = [
        row
        for name, (values, _, _) in cases.items()
        for row in make_sample_rows(name, values)
    ]
    rates_df = series.compute_counter_rates(
        make_samples_df(
            spark, sample_rows * 2 + make_sample_rows("single", {60: 1}) * 2
        ),
        MINUTE,
        MINUTE,
    )
    assert rows(
        rates_df.filter(F.col("ts") == at(60)), "metric", "value", "resets"
    ) == [
        (name, pytest.approx(rate), resets)
        for name, (_, rate, resets) in sorted(cases.items())
    ]


def test_long_series_is_continuous_across_time_blocks(spark):
    samples_df = make_samples_df(
        spark,
        make_sample_rows(
            "m", {second: 1000 + 2 * second for second in range(0, 8000, 10)}
        ),
    )
    has_full_window = F.col("ts").between(at(300), at(7990))
    rates_df = series.compute_counter_rates(
        samples_df, 5 * MINUTE, timedelta(seconds=45)
    ).filter(has_full_window)
    assert rows(rates_df, "ts", "value") == [
        (second, pytest.approx(2)) for second in range(315, 7990, 45)
    ]
    assert rows(
        series.compute_instant_values(samples_df, timedelta(seconds=15)), "ts", "value"
    ) == [
        (second, 1000 + 2 * min(second // 10 * 10, 7990))
        for second in range(0, 7990 + 300, 15)
    ]


def test_gauge_expires_after_five_minutes_or_on_stale_sample(spark):
    instant_values_df = series.compute_instant_values(
        make_samples_df(spark, make_sample_rows("m", {0: 0, 600: 7, 661: None}) * 2),
        MINUTE,
    )
    assert rows(instant_values_df, "ts", "value") == [
        (0, 0),
        (60, 0),
        (120, 0),
        (180, 0),
        (240, 0),
        (600, 7),
        (660, 7),
    ]


def test_sum_without_groups_by_remaining_labels(spark):
    sample_rows = [
        *make_sample_rows("m", {0: 1}, "b1", request="Fetch", version="8"),
        *make_sample_rows("m", {0: 2}, "b2", version="9", request="Fetch", topic=""),
        *make_sample_rows("m", {0: 4}, "b2", version="9"),
    ]
    summed_df = series.with_label_text(
        series.sum_without(make_samples_df(spark, sample_rows), "instance", "version")
    )
    assert rows(summed_df, "labels", "value", "series") == [
        ("", 4, 1),
        ("request=Fetch", 3, 2),
    ]


def test_label_matchers_require_full_match_and_treat_missing_as_empty(spark):
    topics = ["orders", "orders-retry", "Items", None]
    samples_df = make_samples_df(
        spark,
        [
            row
            for n, topic in enumerate(topics)
            for row in make_sample_rows("m", {0: n}, topic=topic)
        ],
    )
    matched_df = series.select_series(
        samples_df, "m", series.label_matches("topic", "orders|items|")
    )
    assert rows(matched_df, "value") == [(0,), (3,)]
    assert (
        series.select_series(
            samples_df, "m", series.label("topic") != "", series.label("job") == "main"
        ).count()
        == 3
    )


def test_last_value_is_null_when_latest_sample_is_stale(spark):
    last_values_df = series.get_last_values(
        make_samples_df(
            spark,
            make_sample_rows("a", {0: 80, 9: None})
            + make_sample_rows("b", {3: math.nan}),
        )
    )
    band = series.band(F.col("last_good_value"), panels.DEFAULT_THRESHOLDS)
    assert rows(
        last_values_df, "metric", "last_ts", "last_value", "last_good_ts", band
    ) == [
        ("a", 9, None, 0, "red"),
        ("b", 3, None, None, None),
    ]


def test_dashboard_includes_lookback_samples_and_filters_by_cluster(spark):
    counter_values = {second: 1000 + second for second in range(0, 900, 15)}
    sample_rows = [
        *make_sample_rows(panels.LEADER_COUNT, {301: 0}),
        *make_sample_rows(panels.LEADER_COUNT, {600: 1}, job="mirror"),
        *make_sample_rows(panels.BYTES_IN, counter_values, topic="items"),
        *make_sample_rows(panels.BYTES_IN, counter_values),
    ]
    assert rows(
        panels.dashboard(
            make_samples_df(spark, sample_rows), F.lit(at(600)), MINUTE, "main"
        )
    ) == [
        ("main", "brokers", "", 600, 1),
        ("main", "bytesin", "items", 600, pytest.approx(1)),
    ]


def test_applies_first_matching_rule_from_target_rule_set(spark, targets):
    label_templates = [("$1", "<$2>"), ("x", "$3")]
    rule_rows = [
        (3, "broker", r"<(.*)>", "fallback", "GAUGE", [], None, 0.001),
        (
            2,
            "broker",
            r"app<(\w+)=([^,>]*)(?:, (x))?>(\w+)",
            "App--$4$9",
            "GAUGE",
            label_templates,
            None,
            1.0,
        ),
        (
            1,
            "connect",
            r"(?i)STATUS: ([a-z]+)",
            "status",
            "UNTYPED",
            [("status", "$1")],
            1.0,
            2.0,
        ),
    ]
    reading_rows = [
        ("b1", at(0), r"app<topic=a$1\b>Size", " 1.5E3"),
        ("b1", at(1), "other<>", "2000"),
        ("b1", at(2), "app<topic=a>Size", "NaN"),
        ("b1", at(3), "status", "running"),
        ("c1", at(4), "status", "running"),
        ("c1", at(5), "status", None),
        ("c1", at(6), "status", "paused"),
        ("stranger", at(7), "other<>", "1"),
    ]
    samples_df = readings.normalize_readings(
        table(spark, READING_SCHEMA, reading_rows),
        table(spark, RULE_SCHEMA, rule_rows),
        targets,
    )
    assert rows(
        series.with_label_text(samples_df), "ts", "rule_no", "metric", "labels", "value"
    ) == [
        (0, 2, "app_size", r"topic=<a$1\b>", 1500),
        (1, 3, "fallback", "", 2),
        (4, 1, "status", "status=running", 2),
        (6, 1, "status", "status=paused", 2),
    ]


def test_applies_first_matching_rule_from_large_rule_set(spark, targets):
    rule_rows = [
        (n, "broker", f"^r{n % 1200}:", "m", "GAUGE", [], None, 1.0)
        for n in range(1500)
    ]
    rules_df = table(spark, RULE_SCHEMA, rule_rows)
    readings_df = table(
        spark,
        READING_SCHEMA,
        [("b1", at(0), f"r{n}", "1") for n in (0, 49, 50, 1199, 1200)],
    )
    assert rows(
        readings.normalize_readings(readings_df, rules_df, targets), "rule_no"
    ) == [(0,), (49,), (50,), (1199,)]


def make_many_series_df(spark, *metrics):
    """Build a DataFrame with 50 series of 20 samples for each metric."""
    values = {second: second % 200 for second in range(0, 300, 15)}
    return make_samples_df(
        spark,
        [
            row
            for metric in metrics
            for n in range(50)
            for row in make_sample_rows(metric, values, f"b{n}")
        ],
    )


def test_partition_count_scales_with_sample_count_for_every_panel_type(
    spark, monkeypatch
):
    samples_df = make_many_series_df(
        spark, panels.MEMORY_USED, panels.CPU_SECONDS, panels.GC_SECONDS
    )
    expected = rows(panels.dashboard(samples_df, F.lit(at(300))))
    monkeypatch.setattr(series, "SAMPLES_PER_TASK", 50)
    repartitioned_df = panels.dashboard(samples_df, F.lit(at(300)))
    assert get_final_plan(repartitioned_df).count(", 20), REPARTITION_BY_NUM") == 3
    assert rows(repartitioned_df) == expected


def test_counter_rate_partitions_are_not_skewed(spark, monkeypatch):
    monkeypatch.setattr(series, "SAMPLES_PER_TASK", 50)
    rates_df = series.compute_counter_rates(
        make_many_series_df(spark, "m"), 5 * MINUTE, MINUTE
    )
    partition_sizes = [
        count
        for _, count in rows(
            rates_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert len(partition_sizes) > 10 and max(partition_sizes) < sum(partition_sizes) / 5


def test_downsample_shuffles_large_input_once(spark, monkeypatch):
    samples_df = make_many_series_df(spark, "m")
    expected = rows(series.downsample(samples_df))
    monkeypatch.setattr(series, "SAMPLES_PER_TASK", 200)
    downsampled_df = series.downsample(samples_df.union(samples_df))
    assert get_final_plan(downsampled_df).count("Exchange hashpartitioning") == 1
    assert rows(downsampled_df) == expected


def test_counter_rates_repartition_large_input_before_collect_set(spark, monkeypatch):
    samples_df = make_many_series_df(spark, "m")
    expected = rows(series.compute_counter_rates(samples_df, 5 * MINUTE, MINUTE))
    monkeypatch.setattr(series, "SAMPLES_PER_TASK", 200)
    rates_df = series.compute_counter_rates(
        samples_df.union(samples_df), 5 * MINUTE, MINUTE
    )
    _, pre_shuffle_plan = get_final_plan(rates_df).split("Exchange hashpartitioning")
    assert "collect_set" not in pre_shuffle_plan
    assert rows(rates_df) == expected
