"""Availability, outage and duration reports from the metrics scrape log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.labels import LABELS_TYPE
from marketflow.functions.times import MINUTE, floor_time, seconds_between
from marketflow.operators.ordering import runs

UP = "up"
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def scrape_failed() -> Column:
    """Return whether a scrape got no response or a non-200 status."""
    return ~F.col("http_status").eqNullSafe(200)


def brokers(targets: DataFrame) -> DataFrame:
    """Return the ``instance`` and ``job`` of each broker target."""
    return targets.filter(F.col("rule_set") == "broker").select("instance", "job")


def build_up_samples(scrapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Build each target's ``up`` series: 1 for a successful scrape, 0 for a failed one."""
    labels = F.array(
        *(
            F.struct(F.lit(name), F.col(name).alias("value"))
            for name in ("instance", "job")
        )
    )
    return scrapes.join(targets.select("instance", "job"), "instance").select(
        "instance",
        "ts",
        "job",
        F.lit(UP).alias("metric"),
        labels.cast(LABELS_TYPE).alias("labels"),
        (~scrape_failed()).cast("double").alias("value"),
    )


def find_broker_outages(scrapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per run of a broker's consecutive failed scrapes. Only a successful scrape ends an outage."""
    results_df = scrapes.select(
        "instance", "ts", scrape_failed().alias("failed")
    ).distinct()
    outages_df = runs(results_df, ["instance"], ["ts"], ["failed"]).filter("failed")
    return outages_df.join(brokers(targets), "instance").select(
        "instance",
        F.col("run_start").alias("started_at"),
        "job",
        F.col("run_rows").alias("failed_scrapes"),
        F.col("next_start").alias("recovered_at"),
        seconds_between(F.col("run_start"), F.col("next_start")).alias("seconds"),
    )


def compute_duration_quantiles(
    scrapes: DataFrame,
    targets: DataFrame,
    window: timedelta = 10 * MINUTE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate median and tail scrape durations per target kind and time window, using mergeable sketches.

    Each quantile has a relative rank error of at most ``1 / accuracy``.
    """
    durations_df = (
        scrapes.filter(F.col("duration_s").isNotNull())
        .select("instance", "ts", "duration_s")
        .distinct()
    )
    quantiles = F.percentile_approx("duration_s", list(QUANTILES.values()), accuracy)
    return (
        durations_df.join(targets.select("instance", "kind"), "instance")
        .groupBy("kind", floor_time(F.col("ts"), window).alias("window_start"))
        .agg(
            F.count("*").alias("scrapes"),
            F.max("duration_s").alias("max_s"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
