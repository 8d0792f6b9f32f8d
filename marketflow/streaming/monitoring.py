"""Streaming jobs that maintain rates, alerts and notifications from late and duplicate measurements.

A late measurement triggers recomputation only for its series, instance or cluster, starting at its timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import (
    MINUTE,
    timestamp_literal,
    shift,
    time_steps_micros,
)
from marketflow.jobs.concurrency import run_concurrently
from marketflow.operators.alerts import (
    AlertRule,
    compute_alert_states,
    get_latest_alert_change_points,
)
from marketflow.operators.notifications import (
    NotificationTiming,
    build_notification_messages,
)
from marketflow.operators.scrapes import scrape_failed
from marketflow.operators.series import (
    SERIES_KEY,
    compute_counter_rates,
    is_counter,
    drop_stale_samples,
)
from marketflow.sources.layouts import by_day, by_hour
from marketflow.sources.reductions import latest_revision_by_key
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.sources.timelines import TimePartitionedTable
from marketflow.streaming.base import StreamJob
from marketflow.workspace import materialize

# Maximum number of 8-byte hashes to broadcast. Above this, the join shuffles the stored samples.
_MAX_BROADCAST_POINTS = 1_000_000


class CounterRates(StreamJob):
    """Stores rates for all counters. A late sample appends corrections only for rates whose window contains it."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: timedelta = MINUTE,
        step: timedelta = MINUTE,
    ) -> None:
        super().__init__(spark, output)
        self._window = window
        self._step = step
        self.samples = TimePartitionedTable(spark, f"{output}/samples", by_hour("ts"))
        self.rates = TimePartitionedTable(
            spark,
            f"{output}/rates",
            by_hour("ts"),
            latest_revision_by_key(*SERIES_KEY, "ts"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_stale_samples(stream).filter(is_counter())

    def apply(self, batch: DataFrame, load: LoadId) -> None:
        self.samples.append(self.prepare(batch), load)
        new_samples = self.samples.read_latest()
        rates = (
            self._touched_by(new_samples)
            if self.rates.exists()
            else compute_counter_rates(new_samples, self._window, self._step)
        )
        self.rates.append(rates, load)

    def _touched_by(self, new_samples: DataFrame) -> DataFrame:
        """Recompute each rate whose window contains a new sample, using all stored samples in that window."""
        ts = F.col("ts")
        affected_tick = F.explode(
            time_steps_micros(ts, shift(ts, self._window), self._step)
        )
        affected_points = materialize(
            _with_point_hash(new_samples, affected_tick)
            .select("point", "tick")
            .distinct()
        )
        point_count, min_tick, max_tick = affected_points.agg(
            F.count("*"), F.min("tick"), F.max("tick")
        ).first()
        point_hashes = (
            F.broadcast(affected_points.drop("tick"))
            if point_count <= _MAX_BROADCAST_POINTS
            else affected_points.drop("tick")
        )

        def filter_affected(df: DataFrame, tick: Column) -> DataFrame:
            return (
                _with_point_hash(df, tick)
                .join(point_hashes, "point", "left_semi")
                .drop("tick", "point")
            )

        timestamps = affected_points.select(F.timestamp_micros("tick").alias("ts"))
        candidates = self.samples.around(timestamps, "ts", self._window, timedelta(0))
        candidates = candidates.filter(
            ts.between(
                shift(timestamp_literal(min_tick), -self._window),
                timestamp_literal(max_tick),
            )
        )
        return filter_affected(
            compute_counter_rates(
                filter_affected(candidates, affected_tick), self._window, self._step
            ),
            F.unix_micros(ts),
        )


def _with_point_hash(df: DataFrame, tick: Column) -> DataFrame:
    """Add ``tick`` and a hash of the series key and tick. A collision only recomputes one extra rate."""
    return df.withColumn("tick", tick).withColumn(
        "point", F.xxhash64(*SERIES_KEY, "tick")
    )


@dataclass(frozen=True)
class RestartTimes:
    """The time from which each group is re-evaluated, in epoch microseconds.

    ``own`` holds the group columns and a per-group ``restart`` time. Other groups default to ``common``,
    if set. ``earliest`` is the minimum of all these times.
    """

    own: DataFrame
    common: int | None
    earliest: int | None

    @classmethod
    def of(
        cls,
        new_rows: DataFrame,
        group: Sequence[str],
        default_restart: int | None = None,
    ) -> RestartTimes:
        """Restart each group at its earliest new row, or at ``default_restart`` if that is earlier."""
        candidates = (
            new_rows
            if default_restart is None
            else new_rows.filter(F.col("ts") < timestamp_literal(default_restart))
        )
        group_restarts = materialize(
            candidates.groupBy(*group).agg(F.min("ts").alias("restart"))
        )
        return cls(
            group_restarts,
            default_restart,
            _min_time(
                default_restart,
                group_restarts.agg(F.unix_micros(F.min("restart"))).first()[0],
            ),
        )

    @property
    def groups(self) -> DataFrame:
        """The keys of groups with a group-specific restart time."""
        return self.own.drop("restart")

    def since(self, df: DataFrame, lead: timedelta = timedelta(0)) -> DataFrame:
        """Return rows at or after their group's restart time minus ``lead``."""
        return (
            self._marked(df)
            .filter(F.col("ts") >= shift(F.col("restart"), -lead))
            .select(df.columns)
        )

    def before(self, df: DataFrame) -> DataFrame:
        """Return rows before their group's restart time."""
        return (
            self._marked(df).filter(F.col("ts") < F.col("restart")).select(df.columns)
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        if self.earliest == self.common:
            return df.withColumn("restart", timestamp_literal(self.common))
        joined = df.join(self.own, self.groups.columns, "left")
        return joined.withColumn(
            "restart", F.coalesce("restart", timestamp_literal(self.common))
        )


def _min_time(*times: int | None) -> int | None:
    return min((time for time in times if time is not None), default=None)


class AlertHistory:
    """Stores one rule's alert change points, plus those of each group's ``latest`` alert for resuming evaluation.

    The full history is read only for groups that restart at or before their last change point.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: Sequence[str],
        hold: timedelta,
        keep_firing: timedelta,
    ) -> None:
        self._group = list(group)
        self._hold = hold
        self._keep_firing = keep_firing
        self.turning_points = TimePartitionedTable(
            spark,
            path,
            by_day("ts", sort_by=group),
            latest_revision_by_key(*group, "ts"),
        )
        self.latest = StoredTable(
            spark, f"{path}-latest", reduction=latest_revision_by_key(*group, "ts")
        )

    def revise(
        self, evaluations: DataFrame, restarts: RestartTimes, load: LoadId
    ) -> None:
        """Rewrite each group's history from its restart time. ``evaluations`` must be complete from that time on."""
        if self.latest.has(load):
            return
        evaluations = restarts.since(evaluations.select(*self._group, "ts", "breached"))
        if not self.latest.exists():
            self.turning_points.append(self._turning_points(evaluations), load)
            self.latest.append(
                get_latest_alert_change_points(self.turning_points.read(), self._group),
                load,
            )
            return

        existing_points = latest_points = materialize(self.latest.read())
        late_groups = restarts.since(latest_points).select(*self._group)
        if not late_groups.isEmpty():
            other_points = latest_points.join(late_groups, self._group, "left_anti")
            existing_points = materialize(
                other_points.unionByName(self.turning_points.read(keys=late_groups))
            )
        stale_points = restarts.since(existing_points)
        seed_evaluations = get_latest_alert_change_points(
            restarts.before(existing_points), self._group
        ).select(evaluations.columns)
        new_points = materialize(
            restarts.since(
                self._turning_points(evaluations.unionByName(seed_evaluations))
            )
        )
        self.turning_points.revise(stale_points, new_points, load)
        merged_points = existing_points.join(
            stale_points, [*self._group, "ts"], "left_anti"
        ).unionByName(new_points)
        self.latest.revise(
            latest_points,
            get_latest_alert_change_points(merged_points, self._group),
            load,
        )

    def _turning_points(self, evaluations: DataFrame) -> DataFrame:
        states = compute_alert_states(
            evaluations, self._group, self._hold, self._keep_firing
        )
        return states.filter("turning_point").drop("turning_point")

    def transitions(self) -> DataFrame:
        """Return the evaluations that changed an alert's state."""
        changes = self.turning_points.read().filter(
            F.col("state") != F.col("previous_state")
        )
        return changes.select(
            *self._group, "ts", "previous_state", "state", "active_since"
        ).withColumnsRenamed({"previous_state": "from_state", "state": "to_state"})


class ScrapeAlerts(StreamJob):
    """Tracks scrape failure alerts per instance in event-time order, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        hold: timedelta = MINUTE,
        keep_firing: timedelta = MINUTE,
    ) -> None:
        super().__init__(spark, output)
        self.scrapes = TimePartitionedTable(
            spark, f"{output}/scrapes", by_hour("ts", sort_by="instance")
        )
        self.history = AlertHistory(
            spark, f"{output}/transitions", ["instance"], hold, keep_firing
        )

    def apply(self, batch: DataFrame, load: LoadId) -> None:
        self.scrapes.append(
            batch.select("instance", "ts", scrape_failed().alias("breached")), load
        )
        restarts = RestartTimes.of(self.scrapes.read_latest(), ["instance"])
        scrapes = self.scrapes.since(
            timestamp_literal(restarts.earliest), keys=restarts.groups
        )
        self.history.revise(restarts.since(scrapes).distinct(), restarts, load)


class Alerting(StreamJob):
    """Stores samples, evaluates alert rules on them and maintains the table of rendered notifications.

    Each batch resumes where the previous one ended; groups with late samples restart at their earliest
    late sample. Notifications are derived from the alert change points. Notification groups that
    closed before the earliest change are not recomputed or rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Sequence[AlertRule],
        timing: NotificationTiming = NotificationTiming(),
    ) -> None:
        super().__init__(spark, output)
        self._timing = timing
        self.samples = TimePartitionedTable(
            spark, f"{output}/samples", by_hour("ts", sort_by="metric")
        )
        self.histories = {
            rule: AlertHistory(
                spark,
                f"{output}/alerts/{rule.name}",
                rule.group,
                rule.hold,
                rule.keep_firing,
            )
            for rule in rules
        }
        reduction = latest_revision_by_key(
            "alertname", "sent_at", "labels", "starts_at"
        )
        self.notifications = TimePartitionedTable(
            spark, f"{output}/notifications", by_day("sent_at"), reduction
        )

    def apply(self, batch: DataFrame, load: LoadId) -> None:
        if self.notifications.has(load):
            return
        self.samples.append(batch, load)
        new_samples = self.samples.read_latest()
        min_ts, max_ts = new_samples.agg(
            F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
        ).first()
        high_watermark = self.notifications.notes.get("until")
        resume_ts = min_ts if high_watermark is None else high_watermark
        end_ts = resume_ts if max_ts is None else max(max_ts, resume_ts)
        tasks = (
            partial(self._revise_alerts, rule, new_samples, resume_ts, end_ts, load)
            for rule in self.histories
        )
        self._notify(
            dict(zip(self.histories, run_concurrently(self.spark, *tasks))),
            end_ts,
            load,
        )

    def _revise_alerts(
        self,
        rule: AlertRule,
        new_samples: DataFrame,
        resume_ts: int | None,
        end_ts: int | None,
        load: LoadId,
    ) -> int | None:
        """Evaluate a rule and return the time up to which its notifications are unchanged, or None."""
        history = self.histories[rule]
        restarts = RestartTimes.of(new_samples, rule.group, resume_ts)
        start = timestamp_literal(restarts.earliest)
        samples = restarts.since(
            self.samples.since(shift(start, -rule.reach)), lead=rule.reach
        )
        history.revise(
            rule.evaluate(samples, start, timestamp_literal(end_ts)), restarts, load
        )

        last_close_ts = self.notifications.notes.get("closed", {}).get(rule.name)
        if last_close_ts is None:
            return None
        first_change_ts = (
            DataFrame.union(*history.turning_points.latest_change())
            .agg(F.unix_micros(F.min("ts")))
            .first()[0]
        )
        if first_change_ts is None or first_change_ts > last_close_ts:
            return last_close_ts
        return _get_last_close_times(
            self.notifications.read().filter(
                F.col("sent_at") < timestamp_literal(first_change_ts)
            )
        ).get(rule.name)

    def _notify(
        self, cutoffs: Mapping[AlertRule, int | None], end_ts: int | None, load: LoadId
    ) -> None:
        def read_after(table: TimePartitionedTable, cutoff: int | None) -> DataFrame:
            return (
                table.read()
                if cutoff is None
                else table.since(timestamp_literal(cutoff + 1))
            )

        alert_dfs = (
            rule.raised_alerts(read_after(history.turning_points, cutoffs[rule]))
            for rule, history in self.histories.items()
        )
        messages = materialize(
            build_notification_messages(
                reduce(DataFrame.union, alert_dfs),
                timestamp_literal(end_ts),
                self._timing,
            )
        )
        stale_messages = None
        if self.notifications.exists():
            stale_dfs = (
                read_after(self.notifications, cutoffs[rule]).filter(
                    F.col("alertname") == rule.name
                )
                for rule in cutoffs
            )
            stale_messages = reduce(DataFrame.union, stale_dfs)
        close_times = {
            rule.name: cutoff for rule, cutoff in cutoffs.items()
        } | _get_last_close_times(messages)
        self.notifications.revise(
            stale_messages,
            messages,
            load,
            notes={"until": end_ts, "closed": close_times},
        )


def _get_last_close_times(messages: DataFrame) -> dict[str, int]:
    """Return each rule's last group close time, i.e. its latest flush with no firing alerts."""
    return dict(
        messages.filter("firing = 0")
        .groupBy("alertname")
        .agg(F.unix_micros(F.max("sent_at")))
        .collect()
    )
