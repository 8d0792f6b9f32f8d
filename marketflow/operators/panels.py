"""Broker dashboard panels and the traffic comparison between main and mirror clusters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.expressions import string_map
from marketflow.functions.times import MINUTE
from marketflow.operators.series import (
    LOOKBACK,
    compute_counter_growth,
    compute_counter_rates,
    compute_instant_values,
    label,
    select_series,
    sum_without,
    filter_trailing_window,
)

# Metric names exported by brokers.
LEADER_COUNT = "kafka_server_replicamanager_leadercount"
MEMORY_USED = "jvm_memory_bytes_used"
CPU_SECONDS = "process_cpu_seconds_total"
GC_SECONDS = "jvm_gc_collection_seconds_sum"
MESSAGES_IN = "kafka_server_brokertopicmetrics_messagesin_total"
BYTES_IN = "kafka_server_brokertopicmetrics_bytesin_total"
BYTES_OUT = "kafka_server_brokertopicmetrics_bytesout_total"

PANEL_BY_METRIC = {
    LEADER_COUNT: "brokers",
    MEMORY_USED: "memory",
    CPU_SECONDS: "cpu",
    GC_SECONDS: "gc",
    MESSAGES_IN: "messagesin",
    BYTES_IN: "bytesin",
    BYTES_OUT: "bytesout",
}

# Panel colour for values at or above each threshold.
BROKER_COUNT_THRESHOLDS = {1: "red", 2: "amber", 3: "green"}
DEFAULT_THRESHOLDS = {float("-inf"): "green", 80: "red"}

FINE_STEP = timedelta(seconds=15)
CPU_WINDOW = MINUTE
RATE_WINDOW = 5 * MINUTE
DASHBOARD_SPAN = 30 * MINUTE


def live_brokers(samples: DataFrame, step: timedelta = FINE_STEP) -> DataFrame:
    """Count the reporting brokers per cluster and step. Steps with none produce no row."""
    reporting_df = compute_instant_values(select_series(samples, LEADER_COUNT), step)
    return reporting_df.groupBy("job", "ts").agg(
        F.count("*").cast("int").alias("live_brokers")
    )


def cpu_usage(samples: DataFrame, step: timedelta = FINE_STEP) -> DataFrame:
    """Compute CPU usage per instance, in cores."""
    rates_df = compute_counter_rates(
        select_series(samples, CPU_SECONDS), CPU_WINDOW, step
    )
    return rates_df.select(
        "job", "instance", "labels", "ts", F.col("value").alias("cpu_cores")
    )


def memory_used(samples: DataFrame, step: timedelta = FINE_STEP) -> DataFrame:
    """Compute memory usage per instance, summed over all memory areas."""
    totals_df = sum_without(
        compute_instant_values(select_series(samples, MEMORY_USED), step), "area"
    )
    return totals_df.select(
        "job", "instance", "labels", "ts", F.col("value").alias("bytes_used")
    )


def gc_time_share(samples: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Compute the fraction of time each instance spends in garbage collection, across all collectors."""
    totals_df = sum_without(
        compute_counter_rates(select_series(samples, GC_SECONDS), RATE_WINDOW, step),
        "gc",
    )
    return totals_df.select(
        "job", "instance", "labels", "ts", F.col("value").alias("gc_share")
    )


def _compute_topic_rates(
    samples: DataFrame, metrics: list[str], step: timedelta
) -> DataFrame:
    """Compute per-series rates, excluding broker totals (no topic label) to avoid double counting."""
    rates_df = compute_counter_rates(
        select_series(samples, metrics, label("topic") != ""), RATE_WINDOW, step
    )
    return rates_df.withColumn("topic", label("topic"))


def topic_messages_in(samples: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Compute inbound messages per second and the number of receiving brokers by cluster and topic."""
    return (
        _compute_topic_rates(samples, [MESSAGES_IN], step)
        .groupBy("job", "topic", "ts")
        .agg(
            F.sum("value").alias("messages_per_s"),
            F.count_distinct("instance").cast("int").alias("instances"),
        )
    )


def topic_byte_rates(samples: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Compute inbound and outbound bytes per second by cluster and topic."""
    column_by_metric = {BYTES_IN: "bytes_in_per_s", BYTES_OUT: "bytes_out_per_s"}
    sums = [
        F.sum(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
        for metric, name in column_by_metric.items()
    ]
    return (
        _compute_topic_rates(samples, list(column_by_metric), step)
        .groupBy("job", "topic", "ts")
        .agg(*sums)
    )


def dashboard(
    samples: DataFrame,
    end: Column,
    span: timedelta = DASHBOARD_SPAN,
    job: str | None = None,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Compute all seven panels over ``(end - span, end]`` for the cluster ``job``, or all clusters if omitted."""
    recent_df = filter_trailing_window(samples, end, span + max(LOOKBACK, RATE_WINDOW))
    if job is not None:
        recent_df = recent_df.filter(F.col("job") == job)
    metric = F.col("metric")
    topic_metrics = [MESSAGES_IN, BYTES_IN, BYTES_OUT]
    gauges_df = compute_instant_values(
        select_series(recent_df, [LEADER_COUNT, MEMORY_USED]), step
    )
    cpu_df = compute_counter_rates(
        select_series(recent_df, CPU_SECONDS), CPU_WINDOW, step
    )
    rates_df = compute_counter_rates(
        select_series(recent_df, [GC_SECONDS, *topic_metrics]), RATE_WINDOW, step
    )
    points_df = filter_trailing_window(
        gauges_df.unionByName(cpu_df.unionByName(rates_df).drop("resets")), end, span
    )
    legend = (
        F.when(metric == LEADER_COUNT, "")
        .when(metric.isin(topic_metrics), label("topic"))
        .otherwise(F.col("instance"))
    )
    return (
        points_df.filter(~metric.isin(topic_metrics) | (label("topic") != ""))
        .groupBy(
            "job",
            string_map(PANEL_BY_METRIC)[metric].alias("panel"),
            legend.alias("legend"),
            "ts",
        )
        .agg(
            F.sum(F.when(metric == LEADER_COUNT, 1.0).otherwise(F.col("value"))).alias(
                "value"
            )
        )
    )


def mirror_traffic_gap(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the inbound message counts of the main and mirror clusters, and their difference, by site and topic."""
    growth_df = compute_counter_growth(
        select_series(samples, MESSAGES_IN, label("topic") != "")
    )
    brokers_df = targets.filter(F.col("kind").isin("main", "mirror")).select(
        "instance", "site", "kind"
    )
    main_total, mirror_total = (
        F.sum(F.when(F.col("kind") == kind, F.col("growth")))
        for kind in ("main", "mirror")
    )
    gap = F.coalesce(main_total, F.lit(0.0)) - F.coalesce(mirror_total, F.lit(0.0))
    return (
        growth_df.join(brokers_df, "instance")
        .groupBy("site", label("topic").alias("topic"))
        .agg(
            main_total.alias("main_messages"),
            mirror_total.alias("mirror_messages"),
            gap.alias("gap"),
        )
    )
