"""Tests that compare alert states and notifications with sequential reference implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from marketflow.functions.times import MINUTE
from marketflow.jobs import alerting
from marketflow.operators import notifications
from marketflow.operators.alerts import compute_alert_states
from marketflow.operators.panels import LEADER_COUNT
from marketflow.operators.scrapes import find_broker_outages
from marketflow.sources.stored import LoadId
from marketflow.streaming.monitoring import ScrapeAlerts
from tests.builders import (
    ALERT_SCHEMA,
    SCRAPE_SCHEMA,
    at,
    rows,
    make_sample_rows,
    make_samples_df,
    table,
)


def make_flapping_scrapes(seed):
    """Generate (instance, second, failed) scrapes for two flapping instances, spanning midnight."""
    rng, scrapes = random.Random(seed), []
    for instance in "ab":
        second, failed = -2000, False
        for _ in range(120):
            second = second + rng.choice([15, 15, 30, 60, 400])
            failed = failed ^ (rng.random() < 0.35)
            scrapes.append((instance, second, failed))
    return scrapes


def simulate_alert_transitions(scrapes):
    transitions, state_by_instance = [], {}
    for instance, second, failed in sorted(scrapes):
        state, active_since, healthy_since = state_by_instance.get(
            instance, ("inactive", None, None)
        )
        healthy_since = (
            None if failed else second if healthy_since is None else healthy_since
        )
        next_state = state
        if state == "inactive" and failed:
            next_state, active_since = "pending", second
        elif state == "pending" and failed and second - active_since >= 60:
            next_state = "firing"
        elif not failed and (state == "pending" or second - healthy_since >= 60):
            next_state = "inactive"
        if next_state != state:
            transitions.append((instance, second, state, next_state, active_since))
        state_by_instance[instance] = next_state, active_since, healthy_since
    return transitions


def test_alert_states(spark, any_group_size):
    scrapes = make_flapping_scrapes(5)
    evaluation_rows = [
        (instance, at(second), failed) for instance, second, failed in scrapes
    ]
    evaluations_df = table(
        spark, "instance string, ts timestamp, breached boolean", evaluation_rows
    )
    transitions_df = compute_alert_states(
        evaluations_df, ["instance"], MINUTE, MINUTE
    ).filter("state != previous_state")
    assert rows(
        transitions_df, "instance", "ts", "previous_state", "state", "active_since"
    ) == simulate_alert_transitions(scrapes)


@pytest.mark.parametrize("lateness", [0, 300, 100_000])
def test_streaming_transitions_are_independent_of_arrival_order(
    spark, output, lateness
):
    rng = random.Random(lateness)
    arrivals = sorted(
        make_flapping_scrapes(6) * 2,
        key=lambda scrape: scrape[1] + rng.uniform(0, lateness),
    )
    for offset in range(0, len(arrivals), 70):
        batch = [
            (instance, at(second), None if failed else 200)
            for instance, second, failed in arrivals[offset : offset + 70]
        ]
        ScrapeAlerts(spark, output).apply(
            table(spark, SCRAPE_SCHEMA, batch), LoadId("feed", offset)
        )
    assert rows(
        ScrapeAlerts(spark, output).history.transitions()
    ) == simulate_alert_transitions(make_flapping_scrapes(6))


def test_broker_down_alert_fires_after_one_minute_and_resolves_when_stale(
    spark, targets, output
):
    status_by_second = {14: 500, 46: 200, 100: None, 1000: 503}
    scrapes_df = table(
        spark,
        SCRAPE_SCHEMA,
        [
            (instance, at(second), status)
            for instance in ("b1", "c1")
            for second, status in status_by_second.items()
        ],
    )
    alerts_df = alerting.broker_down_alerts(scrapes_df, targets, output)
    assert rows(alerts_df, "ts", "state", "active_since") == [
        *((second, "pending", 15) for second in (15, 30, 45)),
        *(
            (second, "pending" if second < 165 else "firing", 105)
            for second in range(105, 400, 15)
        ),
    ]
    assert set(rows(alerts_df, "summary")) == {("Kafka broker down (instance b1)",)}
    assert rows(find_broker_outages(scrapes_df, targets)) == [
        ("b1", 14, "main", 1, 46, 32),
        ("b1", 100, "main", 2, None, None),
    ]


def test_low_broker_count_alert_keeps_firing_for_one_minute_and_clears_on_no_data(
    spark, output
):
    broker_counts = [3, 2, 3, 2, 2, 3, 2, 3, 3, 1, 0]
    sample_rows = make_sample_rows("other", {42 * 60: 1})
    for broker in range(3):
        values = {
            60 * minute: 1 if broker < count else None
            for minute, count in enumerate(broker_counts)
        }
        sample_rows += make_sample_rows(LEADER_COUNT, values, str(broker))
    alerts_df = alerting.low_broker_count_alerts(
        make_samples_df(spark, sample_rows), output
    )
    assert [
        row[1:]
        for row in rows(alerts_df, "ts", "live_brokers", "state", "active_since")
    ] == [
        *[
            (3, "inactive", None),
            (2, "pending", 60),
            (3, "inactive", None),
            (2, "pending", 180),
        ],
        *[(count, "firing", 180) for count in (2, 3, 2, 3)],
        *[(3, "inactive", None), (1, "pending", 540)],
        *[(1, "firing", 540)] * 30,
        *[(None, "nodata", None)] * 3,
    ]


def make_alerts_df(spark, intervals):
    template = "No. {{ $labels.n }}"
    alert_rows = [
        (name, [("n", str(n))], at(start), at(end), template)
        for n, (name, start, end) in enumerate(intervals)
    ]
    return table(spark, ALERT_SCHEMA, alert_rows)


def simulate_notification_flushes(name, intervals, until):
    upcoming = sorted(
        (start, end or math.inf)
        for start, end in intervals
        if (end or math.inf) > start
    )
    sent_notifications, firing_ends = [], []
    while upcoming or firing_ends:
        if not firing_ends:
            group_start, flush_at, last_notified_at = (
                upcoming[0][0],
                upcoming[0][0] + 15,
                None,
            )
        if flush_at > until:
            break
        new_ends = [end for start, end in upcoming if start <= flush_at]
        upcoming, group_ends = upcoming[len(new_ends) :], firing_ends + new_ends
        firing_ends = [end for end in group_ends if end > flush_at]
        changed = new_ends or len(firing_ends) < len(group_ends)
        if changed or flush_at - last_notified_at >= 600:
            reason = (
                "first"
                if last_notified_at is None
                else "changed" if changed else "repeat"
            )
            sent_notifications.append(
                (
                    name,
                    flush_at,
                    group_start,
                    reason,
                    len(firing_ends),
                    len(group_ends) - len(firing_ends),
                )
            )
            last_notified_at = flush_at
        flush_at += 360
    return sent_notifications


@pytest.mark.parametrize("gaps_per_pass", [10, notifications.GAPS_PER_PASS])
def test_notifications(spark, any_group_size, gaps_per_pass):
    rng = random.Random(7)
    intervals = [("rare", 15_000, None)]
    for name in ["busy"] * 150 + ["rare"] * 25:
        start = 15 * rng.randrange(2, 1200)
        intervals.append(
            (
                name,
                start,
                start
                + rng.choice(
                    [-15, 0, 5, 15, 15, 30, 45, 90, 375, 900 * (name == "rare")]
                ),
            )
        )
    grouped_df = notifications.assign_groups(
        make_alerts_df(spark, intervals), gaps_per_pass=gaps_per_pass
    )
    assert rows(notifications.notifications(grouped_df, F.lit(at(17_700)))) == [
        notification
        for name in ("busy", "rare")
        for notification in simulate_notification_flushes(
            name,
            [interval[1:] for interval in intervals if interval[0] == name],
            17_700,
        )
    ]


def test_notifications_repeat_every_twelve_minutes_with_per_alert_messages(spark):
    messages_df = notifications.build_notification_messages(
        make_alerts_df(spark, [("Disk", 0, None), ("Disk", 1, 15)]), F.lit(at(1455))
    )
    assert rows(messages_df, "sent_at", "reason", "firing", "resolved", "message") == [
        (15, "first", 1, 1, "[FIRING] Disk\nNo. 0"),
        (15, "first", 1, 1, "[RESOLVED] Disk\nNo. 1"),
        (735, "repeat", 1, 0, "[FIRING] Disk\nNo. 0"),
        (1455, "repeat", 1, 0, "[FIRING] Disk\nNo. 0"),
    ]
