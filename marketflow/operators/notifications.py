"""Group alerts, schedule their notifications and render the messages.

Alerts are grouped by name. An alert that starts while no group is open opens a new one. The group
is flushed after an initial wait and then at a fixed interval, and closes at the first flush with
no firing alerts. Times are represented internally as Unix epoch microseconds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.labels import (
    render_label_template,
    build_label_set,
    format_labels,
)
from marketflow.functions.times import MINUTE, to_micros
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import (
    as_of_join,
    preceding_max,
    preceding_sum,
    preceding_value,
    with_preceding_aggregates,
)
from marketflow.operators.series import get_time_bounds
from marketflow.workspace import materialize

_MAX_TIME_SENTINEL = 2**62

# Maximum number of inactivity gaps collected into one row for sequential processing.
GAPS_PER_PASS = 10_000


@dataclass(frozen=True)
class NotificationTiming:
    """An alert group's initial wait, flush interval, and repeat interval while it is unchanged."""

    wait: timedelta = timedelta(seconds=15)
    interval: timedelta = 6 * MINUTE
    repeat: timedelta = 10 * MINUTE

    def next_flush(self, opened_at: Column, time: Column) -> Column:
        """Return the first flush at or after ``time`` for a group opened at ``opened_at``."""
        first_flush = opened_at + to_micros(self.wait)
        return F.greatest(
            first_flush,
            time + F.pmod(first_flush - time, F.lit(to_micros(self.interval))),
        )

    def reminder_spacing(self) -> int:
        """Return ``repeat`` rounded up to whole flush intervals, since reminders are only sent on a flush."""
        return to_micros(self.interval) * max(1, math.ceil(self.repeat / self.interval))


def render_messages(alerts: DataFrame, resolved: Column | None = None) -> DataFrame:
    """Add each alert's ``status``, rendered ``summary`` and ``message``. By default, ended alerts are resolved."""
    resolved = F.col("ends_at").isNotNull() if resolved is None else resolved
    message = F.concat(
        F.lit("["), F.upper("status"), F.lit("] "), "alertname", F.lit("\n"), "summary"
    )
    return (
        alerts.withColumn("status", F.when(resolved, "resolved").otherwise("firing"))
        .withColumn(
            "summary", render_label_template(F.col("summary_template"), F.col("labels"))
        )
        .withColumn("message", message)
    )


def get_latest_event_time(alerts: DataFrame) -> Column:
    """Return the latest start or end time of any alert. Alert state is unknown after this time."""
    return get_time_bounds(
        alerts.select(F.greatest("starts_at", "ends_at").alias("ts"))
    )[1]


def assign_groups(
    alerts: DataFrame,
    timing: NotificationTiming = NotificationTiming(),
    gaps_per_pass: int = GAPS_PER_PASS,
) -> DataFrame:
    """Add the time each alert's group ``opened``, and the flush times at which the alert ``enters`` and ``leaves``.

    Alerts that end at or before their start are ignored.
    """
    start = F.col("start")
    end = F.col("end")
    opened_at = F.col("opened")
    spans = alerts.withColumns(
        {
            "start": F.unix_micros("starts_at"),
            "end": F.coalesce(F.unix_micros("ends_at"), F.lit(_MAX_TIME_SENTINEL)),
        }
    ).filter(end > start)
    open_times = _find_group_open_times(
        _find_inactive_gaps(spans, timing), timing, gaps_per_pass
    )
    grouped_alerts = as_of_join(
        spans,
        open_times.withColumn("starts_at", F.timestamp_micros(opened_at)),
        ["alertname"],
        "starts_at",
        "opened",
    )
    flush_cols = {
        "enters": timing.next_flush(opened_at, start),
        "leaves": timing.next_flush(opened_at, end),
    }
    return grouped_alerts.withColumns(flush_cols).drop("start", "end")


def _find_inactive_gaps(spans: DataFrame, timing: NotificationTiming) -> DataFrame:
    """Find the intervals ``[quiet_from, start)`` with no firing alerts, per alert name.

    A group can only close during such a gap. A gap long enough to guarantee a flush always closes
    the group, so it starts an ``episode`` that can be processed independently. ``gap_no`` is 0 for
    that gap and increments for each short gap after it.
    """
    start = F.col("start")
    gap_start = F.col("quiet_from")
    is_gap = gap_start.isNull() | (start > gap_start)
    is_long_gap = gap_start.isNull() | (
        start - gap_start >= to_micros(max(timing.wait, timing.interval))
    )
    gaps_before = F.coalesce("gaps_before", F.lit(0))
    new_episode = F.when(is_long_gap, F.struct(start, gaps_before.alias("gaps_before")))
    annotated_spans = with_preceding_aggregates(
        spans.groupBy("alertname", "start").agg(F.max("end").alias("end")),
        ["alertname"],
        ["start"],
        {"quiet_from": preceding_max(F.col("end"))},
        {"gaps_before": preceding_sum(is_gap.cast("long"))},
        {"episode": preceding_value(new_episode)},
    )
    episode = F.coalesce(new_episode, F.col("episode"))
    gap_no = gaps_before - episode["gaps_before"]
    return annotated_spans.filter(is_gap).select(
        "alertname",
        episode["start"].alias("episode"),
        gap_no.alias("gap_no"),
        "quiet_from",
        "start",
    )


def _find_group_open_times(
    gaps: DataFrame, timing: NotificationTiming, gaps_per_pass: int
) -> DataFrame:
    """Return the time at which each group is ``opened``.

    Whether a short gap contains a flush depends on when the current group opened, so an episode's
    gaps are processed sequentially. Episodes run in parallel, one bounded batch of gaps per pass.
    """
    episode_keys = ["alertname", "episode"]
    short_gap = F.when(F.col("gap_no") > 0, F.struct("quiet_from", "start"))
    batches = materialize(
        gaps.groupBy(
            *episode_keys, F.floor(F.col("gap_no") / gaps_per_pass).alias("pass_no")
        ).agg(F.sort_array(F.collect_list(short_gap)).alias("gaps"))
    )

    def update_open_times(acc: Column, gap: Column) -> Column:
        closes_group = (
            timing.next_flush(F.element_at(acc, -1), gap["quiet_from"]) < gap["start"]
        )
        return F.when(closes_group, F.concat(acc, F.array(gap["start"]))).otherwise(acc)

    def process_batch(batch: DataFrame) -> DataFrame:
        open_times = F.aggregate(
            "gaps", F.array("opened").cast("array<bigint>"), update_open_times
        )
        return batch.select(*episode_keys, F.explode(open_times).alias("opened"))

    results = [
        process_batch(
            batches.filter(F.col("pass_no") == 0).withColumn("opened", F.col("episode"))
        )
    ]
    for pass_no in range(1, (batches.agg(F.max("pass_no")).first()[0] or 0) + 1):
        open_groups = (
            results[-1].groupBy(*episode_keys).agg(F.max("opened").alias("opened"))
        )
        results.append(
            materialize(
                process_batch(
                    batches.filter(F.col("pass_no") == pass_no).join(
                        open_groups, episode_keys
                    )
                )
            )
        )
    return (
        reduce(DataFrame.unionByName, results).distinct().select("alertname", "opened")
    )


def notifications(
    grouped_alerts: DataFrame,
    until: Column,
    timing: NotificationTiming = NotificationTiming(),
) -> DataFrame:
    """Return the notifications sent up to ``until``, each with its ``reason``: first, changed or repeat."""
    transitions = grouped_alerts.unpivot(
        ["alertname", "opened"], ["enters", "leaves"], "move", "flush"
    )
    changes = (
        transitions.filter(F.col("flush") <= F.unix_micros(until))
        .groupBy("alertname", "opened", "flush")
        .agg(
            *(
                F.count_if(F.col("move") == transition).alias(transition)
                for transition in ("enters", "leaves")
            )
        )
    )
    # Each window partition has at most one row per flush, regardless of the number of alerts in the group.
    flush_window = Window.partitionBy("alertname", "opened").orderBy("flush")
    flush, sent_at = F.col("flush"), F.col("sent")
    group_states = changes.withColumns(
        {
            "firing": F.sum(F.col("enters") - F.col("leaves")).over(flush_window),
            "unchanged_until": F.coalesce(
                F.lead(flush).over(flush_window) - 1, F.unix_micros(until)
            ),
        }
    )
    reminder_cutoff = F.when(F.col("firing") > 0, F.col("unchanged_until")).otherwise(
        flush
    )
    send_times = F.sequence(
        flush, reminder_cutoff, F.lit(timing.reminder_spacing()).cast("long")
    )
    reason = F.when(sent_at == F.col("opened") + to_micros(timing.wait), "first").when(
        sent_at == flush, "changed"
    )
    return group_states.withColumn("sent", F.explode(send_times)).select(
        "alertname",
        F.timestamp_micros(sent_at).alias("sent_at"),
        F.timestamp_micros("opened").alias("opened_at"),
        reason.otherwise("repeat").alias("reason"),
        "firing",
        F.when(sent_at == flush, F.col("leaves")).otherwise(0).alias("resolved"),
    )


def build_notification_messages(
    alerts: DataFrame, until: Column, timing: NotificationTiming = NotificationTiming()
) -> DataFrame:
    """Return one row per notification and alert, with the alert's rendered message.

    Group size is unbounded, so messages are kept as separate rows instead of being concatenated.
    If ``alerts`` has a ``description_template`` column, a rendered ``description`` is also included.
    """
    grouped_alerts = materialize(assign_groups(alerts, timing))
    flush_cutoff = F.least(F.col("leaves"), F.unix_micros(until))
    flush_times = F.sequence(
        "enters", flush_cutoff, F.lit(to_micros(timing.interval)).cast("long")
    )
    alert_flushes = grouped_alerts.filter(F.col("enters") <= flush_cutoff).withColumn(
        "flush", F.explode(flush_times)
    )
    has_description = "description_template" in alerts.columns
    extra_cols = (
        {
            "description": render_label_template(
                F.col("description_template"), F.col("labels")
            )
        }
        if has_description
        else {}
    )
    rendered = render_messages(
        alert_flushes.withColumns(extra_cols),
        resolved=F.col("flush") == F.col("leaves"),
    ).select(
        "alertname",
        F.timestamp_micros("flush").alias("sent_at"),
        format_labels(build_label_set(F.col("labels"))).alias("labels"),
        "starts_at",
        "status",
        "message",
        *extra_cols,
    )
    sent_notifications = notifications(grouped_alerts, until, timing)
    joined = join_lookup(rendered, sent_notifications, ["alertname", "sent_at"])
    return joined.select(
        *sent_notifications.columns,
        "labels",
        "starts_at",
        "status",
        "message",
        *extra_cols,
    )
