"""Alert rules and the state transitions between inactive, pending and firing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.labels import labels_from_columns
from marketflow.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    floor_time,
    shift,
    time_steps_micros,
)
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import preceding_value, with_preceding_aggregates
from marketflow.operators.panels import (
    DASHBOARD_SPAN,
    FINE_STEP,
    LEADER_COUNT,
    live_brokers,
)
from marketflow.operators.scrapes import UP, brokers
from marketflow.operators.series import LOOKBACK, compute_instant_values, select_series

INACTIVE = "inactive"
PENDING = "pending"
FIRING = "firing"
NO_DATA = "nodata"


def compute_alert_states(
    evaluations: DataFrame,
    group_cols: Sequence[str],
    hold: timedelta,
    keep_firing: timedelta = timedelta(0),
) -> DataFrame:
    """Add ``state``, ``previous_state`` and ``active_since`` to evaluations (group columns, ts, breached).

    An alert is pending until the breach has lasted ``hold``, then firing. A pending alert clears as soon as
    the breach ends; a firing alert clears only after ``keep_firing`` without a breach. A null ``breached``
    means no data and clears the alert immediately. The clearing evaluation retains the alert's ``active_since``.

    States are derived from the latest preceding event of each type, which avoids iterating over history row by row.
    """
    ts = F.col("ts")
    breached = F.coalesce("breached", F.lit(False))
    changed_at = F.when(~breached.eqNullSafe(F.col("_was_breached")), ts)
    last_changed_at = F.coalesce(changed_at, F.col("_flipped_at"))
    should_fire = (
        F.when(F.col("breached").isNull(), False)
        .when(breached & (ts >= shift(last_changed_at, hold)), True)
        .when(~breached & (ts >= shift(last_changed_at, keep_firing)), False)
    )
    state = (
        F.when(F.coalesce(should_fire, F.col("_was_firing")), FIRING)
        .when(breached, PENDING)
        .otherwise(INACTIVE)
    )
    previous_state = (
        F.when(F.col("_was_firing"), FIRING)
        .when(F.col("_was_breached"), PENDING)
        .otherwise(INACTIVE)
    )
    activated_at = F.when(breached & (previous_state == INACTIVE), ts)
    history = with_preceding_aggregates(
        evaluations,
        group_cols,
        ["ts"],
        {"_was_breached": preceding_value(breached)},
        {"_flipped_at": preceding_value(changed_at)},
        {"_was_firing": preceding_value(should_fire)},
        {"_activated_at": preceding_value(activated_at)},
    )
    return history.select(
        *evaluations.columns,
        state.alias("state"),
        previous_state.alias("previous_state"),
        F.when(previous_state != INACTIVE, F.col("_activated_at"))
        .otherwise(activated_at)
        .alias("active_since"),
        (
            (state != previous_state) | (changed_at.isNotNull() & (state == FIRING))
        ).alias("turning_point"),
    )


def get_latest_alert_change_points(
    change_points: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the change points of each group's latest alert. Replaying them restores the group's state."""
    latest = change_points.groupBy(*group_cols).agg(
        F.max("active_since").alias("active_since")
    )
    return join_lookup(
        change_points, latest, [*group_cols, "active_since"], "left_semi"
    ).select(change_points.columns)


@dataclass(frozen=True)
class AlertRule:
    """A named alert condition on metric samples.

    ``evaluate(samples, start, end)`` returns the ``group`` columns, ``ts`` and ``breached`` for
    timestamps in ``[start, end]``, with a maximum lookback of ``reach``. ``summary`` and
    ``description`` are templates rendered with the alert's labels.
    """

    name: str
    severity: str
    summary: str
    group: tuple[str, ...]
    evaluate: Callable[[DataFrame, Column, Column], DataFrame]
    reach: timedelta
    hold: timedelta = MINUTE
    keep_firing: timedelta = timedelta(0)
    description: str = ""

    def labels(self) -> Column:
        """Build the alert labels from the rule's severity and group columns."""
        return labels_from_columns(
            severity=F.lit(self.severity), **{name: F.col(name) for name in self.group}
        )

    def states(self, samples: DataFrame, start: Column, end: Column) -> DataFrame:
        """Evaluate the rule over ``[start, end]`` and add alert states, starting from inactive."""
        return compute_alert_states(
            self.evaluate(samples, start, end), self.group, self.hold, self.keep_firing
        )

    def raised_alerts(self, states: DataFrame) -> DataFrame:
        """Return one row per fired alert, with its start and end time, in the format sent to notifiers."""
        periods = states.groupBy(*self.group, "active_since").agg(
            F.min(F.when(F.col("state") == FIRING, F.col("ts"))).alias("starts_at"),
            F.min(F.when(F.col("state") == INACTIVE, F.col("ts"))).alias("ends_at"),
        )
        return periods.filter(F.col("starts_at").isNotNull()).select(
            F.lit(self.name).alias("alertname"),
            self.labels().alias("labels"),
            "starts_at",
            "ends_at",
            F.lit(self.summary).alias("summary_template"),
            F.lit(self.description).alias("description_template"),
        )


def broker_down_rule(targets: DataFrame, step: timedelta = FINE_STEP) -> AlertRule:
    """Build a rule that fires when scrapes of a broker in ``targets`` have been failing for one minute."""

    def evaluate(samples: DataFrame, start: Column, end: Column) -> DataFrame:
        up = select_series(samples, UP).join(
            brokers(targets), ["instance", "job"], "left_semi"
        )
        down = compute_instant_values(up, step, series=["job", "instance"]).filter(
            F.col("value") == 0
        )
        # Healthy periods need no rows, except for the evaluation that ends a breach.
        ts = F.col("ts")
        current_and_next_ts = F.posexplode(F.array(ts, shift(ts, step))).alias(
            "steps_later", "ts"
        )
        evaluations = down.select("job", "instance", current_and_next_ts).filter(
            ts.between(start, end)
        )
        return evaluations.groupBy("job", "instance", "ts").agg(
            (F.min("steps_later") == 0).alias("breached")
        )

    # Templates for on-call notifications.
    summary = "Kafka broker down (instance {{ $labels.instance }})"
    description = "Kafka broker {{ $labels.instance }} is down for more than 1 minute."
    group_cols = ("job", "instance")
    lookback = LOOKBACK + step
    return AlertRule(
        "KafkaBrokerDown",
        "critical",
        summary,
        group_cols,
        evaluate,
        lookback,
        description=description,
    )


def low_broker_count_rule(min_brokers: int = 3, step: timedelta = MINUTE) -> AlertRule:
    """Build a rule for clusters whose latest live broker count in the past 30 minutes is below ``min_brokers``."""

    def evaluate(samples: DataFrame, start: Column, end: Column) -> DataFrame:
        counts = live_brokers(samples).withColumnRenamed("live_brokers", "value")
        latest_counts = compute_instant_values(counts, step, DASHBOARD_SPAN, ["job"])
        clusters = select_series(samples, LEADER_COUNT).select("job").distinct()
        evaluations = _expand_time_steps(clusters, start, end, step).join(
            latest_counts, ["job", "ts"], "left"
        )
        return evaluations.withColumn("breached", F.col("value") < min_brokers)

    summary = f"Fewer than {min_brokers} live brokers in {{{{ $labels.job }}}}"
    lookback = LOOKBACK + DASHBOARD_SPAN + step
    description = (
        "Too few brokers of {{ $labels.job }} have reported for more than 1 minute."
    )
    return AlertRule(
        "LowBrokerCount",
        "critical",
        summary,
        ("job",),
        evaluate,
        lookback,
        MINUTE,
        MINUTE,
        description,
    )


def _expand_time_steps(
    df: DataFrame, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Repeat each row for every ``ts`` in ``[start, end]`` that is a multiple of ``step``, exploding by day first."""
    end_exclusive = shift(end, MICROSECOND)
    day = F.timestamp_micros("day")
    days = df.withColumn(
        "day", F.explode(time_steps_micros(floor_time(start, DAY), end_exclusive, DAY))
    )
    steps = days.withColumn(
        "tick",
        F.explode(
            time_steps_micros(
                F.greatest(day, start), F.least(shift(day, DAY), end_exclusive), step
            )
        ),
    )
    return steps.select(*df.columns, F.timestamp_micros("tick").alias("ts"))
