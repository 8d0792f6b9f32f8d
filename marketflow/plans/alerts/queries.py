"""Queries for broker health alerts and the notifications they trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.jobs import alerting, flows
from marketflow.operators import notifications, scrapes
from marketflow.plans.dataset import Dataset
from marketflow.streaming.monitoring import ScrapeAlerts


def broker_down_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every evaluation at which a broker is down: pending for the first minute, then firing."""
    dataset = Dataset(spark, data_dir)
    return alerting.broker_down_alerts(
        dataset.table("scrape_log"),
        dataset.table("scrape_targets"),
        dataset.output("alerts"),
    )


def low_broker_count_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute state of each cluster's alert for fewer than three live brokers."""
    dataset = Dataset(spark, data_dir)
    return alerting.low_broker_count_alerts(dataset.samples(), dataset.output("alerts"))


def broker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every broker outage with its start time, end time and duration."""
    dataset = Dataset(spark, data_dir)
    return scrapes.find_broker_outages(
        dataset.table("scrape_log"), dataset.table("scrape_targets")
    )


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scrape log and return each instance's alert state transitions."""
    dataset = Dataset(spark, data_dir)
    job = ScrapeAlerts(spark, dataset.output("scrape-alerts"))
    job.run(dataset.replay("scrape_log", batches=3))
    return job.history.transitions()


def render_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each raised alert's message template with its label values."""
    rendered = notifications.render_messages(
        Dataset(spark, data_dir).table("raised_alerts")
    )
    return rendered.select("alert_id", "status", "summary", "message")


def group_alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification times and reasons for each group of raised alerts."""
    dataset = Dataset(spark, data_dir)
    return alerting.notify(
        dataset.table("raised_alerts"), dataset.output("notifications")
    )


def render_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the firing or resolved message for every alert in each notification."""
    alerts = Dataset(spark, data_dir).table("raised_alerts")
    return notifications.build_notification_messages(
        alerts, notifications.get_latest_event_time(alerts)
    )


def readings_to_notifications_end_to_end(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run the full monitoring pipeline and return one row per alert in each notification."""
    dataset = Dataset(spark, data_dir)
    return flows.run_alerting_pipeline(
        readings=dataset.stream("raw_readings"),
        scrapes=dataset.stream("scrape_log"),
        stored_samples=dataset.stream("metric_samples"),
        rules=dataset.table("metric_rules"),
        targets=dataset.table("scrape_targets"),
        output=dataset.output("monitoring-flow"),
    )
