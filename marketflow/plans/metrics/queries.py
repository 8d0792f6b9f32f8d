"""Queries for broker metric ingestion, dashboards and aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import MINUTE
from marketflow.operators import panels, scrapes, series
from marketflow.operators.readings import normalize_readings
from marketflow.operators.series import label, label_matches, with_label_text
from marketflow.plans.dataset import Dataset
from marketflow.sources.layouts import by_day, by_hour
from marketflow.sources.stored import save_table
from marketflow.streaming.monitoring import CounterRates


def normalize_metric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw readings to named, typed and labelled samples and return the saved table."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.table("raw_readings").distinct()
    samples = normalize_readings(
        readings, dataset.table("metric_rules"), dataset.table("scrape_targets")
    )
    return with_label_text(
        save_table(samples, dataset.output("samples"), by_hour("ts", sort_by="metric"))
    )


def label_scrape_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``up`` series for every scrape target and return the saved table."""
    dataset = Dataset(spark, data_dir)
    samples = scrapes.build_up_samples(
        dataset.table("scrape_log").drop("duration_s").distinct(),
        dataset.table("scrape_targets"),
    )
    return with_label_text(
        save_table(samples, dataset.output("samples"), by_hour("ts"))
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the series matched by five operations team selectors that filter on metric, labels and value."""
    value, topic = F.col("value"), label("topic")
    selectors = {
        "main_topics": (
            panels.MESSAGES_IN,
            label_matches("job", "kafka-main.*") & (topic != ""),
        ),
        "shop_topics": (panels.BYTES_IN, label_matches("topic", "orders|items")),
        "broker_totals": (panels.BYTES_IN, topic == ""),
        "idle": (panels.BYTES_OUT, value == 0),
        "few_leaders": (panels.LEADER_COUNT, value < 3),
    }
    return with_label_text(
        series.build_selector_report(Dataset(spark, data_dir).samples(), selectors)
    ).drop("metric")


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's five-minute rate at one-minute intervals."""
    counters = Dataset(spark, data_dir).samples().filter(series.is_counter())
    rates = series.compute_counter_rates(counters, panels.RATE_WINDOW, MINUTE)
    return with_label_text(rates).withColumnRenamed("value", "rate")


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric samples and return each counter's recorded one-minute rates."""
    dataset = Dataset(spark, data_dir)
    job = CounterRates(spark, dataset.output("rates"))
    job.run(series.parse_samples(dataset.replay("metric_samples", batches=3)))
    return with_label_text(job.rates.read()).select(
        *series.SERIES_KEY, "ts", F.col("value").alias("rate")
    )


def sum_series_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metric across instances and versions to get per-minute cluster totals."""
    instant_values = series.compute_instant_values(
        Dataset(spark, data_dir).samples(), MINUTE
    )
    return with_label_text(series.sum_without(instant_values, "instance", "version"))


def last_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest value, latest non-stale value and colour band for the last thirty minutes of data."""
    samples = Dataset(spark, data_dir).samples()
    recent_samples = series.filter_trailing_window(
        samples, series.get_time_bounds(samples)[1], panels.DASHBOARD_SPAN
    )
    band = series.band(F.col("last_good_value"), panels.DEFAULT_THRESHOLDS)
    return with_label_text(series.get_last_values(recent_samples)).withColumn(
        "band", band
    )


def downsample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every series to five-minute buckets and return the saved table."""
    dataset = Dataset(spark, data_dir)
    summaries = series.downsample(dataset.samples())
    return with_label_text(
        save_table(summaries, dataset.output("summaries"), by_day("bucket_start"))
    )


def live_broker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's live broker count and its colour band at 15-second intervals."""
    counts = panels.live_brokers(Dataset(spark, data_dir).samples())
    return counts.withColumn(
        "band", series.band(F.col("live_brokers"), panels.BROKER_COUNT_THRESHOLDS)
    )


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's CPU usage at 15-second intervals."""
    return with_label_text(panels.cpu_usage(Dataset(spark, data_dir).samples()))


def memory_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's memory usage at 15-second intervals."""
    return with_label_text(panels.memory_used(Dataset(spark, data_dir).samples()))


def gc_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's share of time spent in garbage collection at one-minute intervals."""
    return with_label_text(panels.gc_time_share(Dataset(spark, data_dir).samples()))


def topic_messages_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's incoming messages per second at one-minute intervals."""
    return panels.topic_messages_in(Dataset(spark, data_dir).samples())


def topic_byte_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's incoming and outgoing bytes per second at one-minute intervals."""
    return panels.topic_byte_rates(Dataset(spark, data_dir).samples())


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard panels for every cluster over the thirty minutes ending at the latest sample."""
    samples = Dataset(spark, data_dir).samples()
    return panels.dashboard(samples, end=series.get_time_bounds(samples)[1])


def mirror_traffic_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many messages each site's mirror cluster lags behind its main cluster, per topic."""
    dataset = Dataset(spark, data_dir)
    return panels.mirror_traffic_gap(dataset.samples(), dataset.table("scrape_targets"))


def approx_scrape_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of scrape duration per target type at ten-minute intervals."""
    dataset = Dataset(spark, data_dir)
    return scrapes.compute_duration_quantiles(
        dataset.table("scrape_log"), dataset.table("scrape_targets")
    )
