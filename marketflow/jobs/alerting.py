"""Batch jobs that evaluate alert rules and generate notifications. Each job writes one table and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.labels import render_label_template
from marketflow.operators.alerts import (
    INACTIVE,
    NO_DATA,
    broker_down_rule,
    low_broker_count_rule,
)
from marketflow.operators.notifications import (
    NotificationTiming,
    assign_groups,
    get_latest_event_time,
    notifications,
)
from marketflow.operators.scrapes import build_up_samples
from marketflow.operators.series import get_time_bounds
from marketflow.sources.stored import save_table


def broker_down_alerts(
    scrapes_df: DataFrame, targets_df: DataFrame, output: str
) -> DataFrame:
    """Write one row per broker and evaluation time at which it is down, over the time range of the scrapes."""
    rule = broker_down_rule(targets_df)
    breached_df = rule.states(
        build_up_samples(scrapes_df, targets_df), *get_time_bounds(scrapes_df)
    ).filter("breached")
    alerts_df = breached_df.select(
        "instance",
        "ts",
        "job",
        F.lit(rule.name).alias("alertname"),
        F.lit(rule.severity).alias("severity"),
        "state",
        "active_since",
        render_label_template(F.lit(rule.summary), rule.labels()).alias("summary"),
    )
    return save_table(alerts_df, output)


def low_broker_count_alerts(
    samples_df: DataFrame, output: str, min_brokers: int = 3
) -> DataFrame:
    """Write the live broker count and alert state per cluster and minute, over the time range of the samples."""
    broker_count = F.col("value")
    state = F.col("state")
    alerts_df = (
        low_broker_count_rule(min_brokers)
        .states(samples_df, *get_time_bounds(samples_df))
        .select(
            "job",
            "ts",
            broker_count.alias("live_brokers"),
            F.when(broker_count.isNull(), NO_DATA).otherwise(state).alias("state"),
            F.when(state != INACTIVE, F.col("active_since")).alias("active_since"),
        )
    )
    return save_table(alerts_df, output)


def notify(
    alerts_df: DataFrame, output: str, timing: NotificationTiming = NotificationTiming()
) -> DataFrame:
    """Write notifications for fired alerts, up to the latest alert start or end time."""
    grouped_df = assign_groups(
        alerts_df.select("alertname", "starts_at", "ends_at"), timing
    )
    return save_table(
        notifications(grouped_df, get_latest_event_time(alerts_df), timing), output
    )
