"""Time series selection, evaluation at fixed steps, and aggregation.

Samples have the ``SERIES_KEY`` columns, a ``ts``, and a ``value`` that is null when the sample is
stale. A series has one value per timestamp, but the input may contain duplicate samples.

Evaluation first aggregates each series to one row per step, regardless of the number of samples or
duplicates. Window partitions therefore have a bounded size: one block of steps.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.expressions import evaluate_once
from marketflow.functions.labels import (
    get_label_value,
    labels_from_json,
    format_labels,
    drop_labels,
)
from marketflow.functions.text import finite_or_null
from marketflow.functions.times import (
    MINUTE,
    ceil_time,
    floor_time,
    timestamp_literal,
    to_micros,
    shift,
    time_steps_micros,
)
from marketflow.operators.ordering import preceding_value, with_preceding_aggregates
from marketflow.operators.partitioning import repartition_by_row_count

SERIES_KEY = ("metric", "job", "instance", "labels")
COUNTER_SUFFIXES = ("_total", "_sum", "_count")

# How long a gauge's latest sample counts as its current value.
LOOKBACK = 5 * MINUTE

# Each time block spans this many lookback ranges, so about one sample in six is replicated to a second block.
_RANGES_PER_BLOCK = 6

# Including its series key, a sample takes hundreds of bytes in memory but only a few in a shuffle.
SAMPLES_PER_TASK = 250_000


def parse_samples(raw_samples: DataFrame) -> DataFrame:
    """Parse stored rows into samples, decoding JSON string labels and nulling stale (NaN or infinite) values."""
    labels = (
        labels_from_json(F.col("labels"))
        if dict(raw_samples.dtypes)["labels"] == "string"
        else F.col("labels")
    )
    return raw_samples.withColumns(
        {"labels": labels, "value": finite_or_null(F.col("value"))}
    ).select(*SERIES_KEY, "ts", "value")


def with_label_text(df: DataFrame) -> DataFrame:
    """Format the ``labels`` column as a string for display."""
    return df.withColumn("labels", format_labels(F.col("labels")))


def get_time_bounds(df: DataFrame, column: str = "ts") -> tuple[Column, Column]:
    """Return the min and max timestamps as literals, allowing predicate pushdown. Both are null for empty input."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return timestamp_literal(min_micros), timestamp_literal(max_micros)


def filter_trailing_window(
    df: DataFrame, end: Column, duration: timedelta
) -> DataFrame:
    """Return the rows whose ``ts`` is in ``(end - duration, end]``."""
    return df.filter((F.col("ts") > shift(end, -duration)) & (F.col("ts") <= end))


def label(name: str) -> Column:
    """Return a label's value for use in series filters, or an empty string if absent. Supports ``job`` and ``instance``."""
    return (
        F.col(name)
        if name in ("job", "instance")
        else get_label_value(F.col("labels"), name)
    )


def label_matches(name: str, pattern: str) -> Column:
    """Check whether a label's value fully matches a regular expression."""
    return label(name).rlike(rf"\A(?s:{pattern})\z")


def is_counter() -> Column:
    """Check whether the metric name ends with a counter suffix."""
    return reduce(
        or_, (F.col("metric").endswith(suffix) for suffix in COUNTER_SUFFIXES)
    )


def select_series(
    samples: DataFrame, metrics: str | Sequence[str], *conditions: Column
) -> DataFrame:
    """Return the samples of the given metrics that satisfy all conditions."""
    filtered = samples.filter(F.col("metric").isin(metrics))
    return (
        filtered.withColumn("labels", evaluate_once(F.col("labels"))).filter(
            reduce(and_, conditions)
        )
        if conditions
        else filtered
    )


def drop_stale_samples(samples: DataFrame) -> DataFrame:
    """Drop stale samples, which have a null ``value``."""
    return samples.filter(F.col("value").isNotNull())


def build_selector_report(
    samples: DataFrame, selectors: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Summarise the non-stale samples matching each named ``(metric, condition)`` selector by series, in one pass."""
    predicates = {
        name: (F.col("metric") == metric) & condition
        for name, (metric, condition) in selectors.items()
    }
    selector_names = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    matched = select_series(
        drop_stale_samples(samples),
        [metric for metric, _ in selectors.values()],
        reduce(or_, predicates.values()),
    )
    return (
        matched.select(F.explode(selector_names).alias("selector"), *SERIES_KEY, "ts")
        .distinct()
        .groupBy("selector", *SERIES_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _assign_time_blocks(
    panes: DataFrame, lookback: timedelta, series: Sequence[str], sample_count: int
) -> DataFrame:
    """Replicate each pane to the one or two time blocks whose lookback ranges can include it.

    Blocks can then be evaluated independently, and are repartitioned based on the underlying sample count.
    """
    block_size = lookback * _RANGES_PER_BLOCK
    ts = F.col("ts")
    blocks = panes.withColumn(
        "block",
        F.explode(
            time_steps_micros(
                floor_time(ts, block_size), shift(ts, lookback), block_size
            )
        ),
    )
    return repartition_by_row_count(
        blocks, [*series, "block"], sample_count, SAMPLES_PER_TASK
    )


def _evaluation_times_in_block(
    lookback: timedelta, step: timedelta, *upper_bounds: Column
) -> Column:
    """Return the block's evaluation times whose lookback includes the sample, strictly before any ``upper_bounds``."""
    block_start = F.timestamp_micros("block")
    ts = F.col("ts")
    block_end = shift(block_start, lookback * _RANGES_PER_BLOCK)
    return time_steps_micros(
        F.greatest(ts, block_start),
        F.least(shift(ts, lookback), block_end, *upper_bounds),
        step,
    )


def compute_instant_values(
    samples: DataFrame,
    step: timedelta,
    lookback: timedelta = LOOKBACK,
    series: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return each series' latest value in ``(ts - lookback, ts]`` at every multiple ``ts`` of ``step``.

    A stale sample ends the series immediately: no rows are emitted until the next non-stale sample.
    """
    latest = samples.groupBy(*series, ceil_time(F.col("ts"), step).alias("pane")).agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")
    )
    next_ts = F.lead("ts").over(Window.partitionBy(*series, "block").orderBy("ts"))
    intervals = drop_stale_samples(
        _assign_time_blocks(latest, lookback, series, samples.count()).withColumn(
            "replaced_at", next_ts
        )
    )
    evaluated = intervals.withColumn(
        "tick",
        F.explode(_evaluation_times_in_block(lookback, step, F.col("replaced_at"))),
    )
    return evaluated.select(*series, F.timestamp_micros("tick").alias("ts"), "value")


def compute_counter_rates(
    samples: DataFrame, window: timedelta, step: timedelta
) -> DataFrame:
    """Compute each counter's per-second rate over ``(ts - window, ts]`` at every multiple ``ts`` of ``step``.

    ``value`` holds the rate, and ``resets`` counts decreases, each treated as a counter reset to zero.
    At least two non-stale samples are required. The increase is extrapolated to the window boundaries,
    or by only half the mean sample interval where the series appears to start or end inside the window.
    Backward extrapolation never takes the counter below zero.
    """
    window_spec = Window.partitionBy(*SERIES_KEY, "block").orderBy("ts")
    pane_size = timedelta(microseconds=math.gcd(to_micros(window), to_micros(step)))
    panes = _aggregate_panes(samples, pane_size, window).withColumns(
        {
            "previous_at": F.lag("last_at").over(window_spec),
            "previous": F.lag("last").over(window_spec),
        }
    )
    is_reset = (F.col("first") < F.col("previous")) & (
        F.col("previous_at") > F.col("tick") - to_micros(window)
    )
    # Including block in the grouping key lets the aggregation reuse the window function's shuffle.
    range_stats = (
        panes.withColumn("tick", F.explode(_evaluation_times_in_block(window, step)))
        .groupBy(*SERIES_KEY, "block", "tick")
        .agg(
            (F.sum("samples") - 1).alias("spacings"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min_by("first", "first_at").alias("first"),
            F.max_by("last", "last_at").alias("last"),
            F.sum(
                F.col("lost") + F.when(is_reset, F.col("previous")).otherwise(0.0)
            ).alias("lost"),
            (F.sum("resets") + F.count_if(is_reset)).cast("int").alias("resets"),
        )
        .filter(F.col("spacings") > 0)
    )
    rate = _extrapolated_rate(window).alias("value")
    return range_stats.select(
        *SERIES_KEY, F.timestamp_micros("tick").alias("ts"), rate, "resets"
    )


def _aggregate_panes(
    samples: DataFrame, pane_size: timedelta, lookback: timedelta
) -> DataFrame:
    """Aggregate each counter's samples in ``(ts - pane_size, ts]`` per block; ``lost`` sums the pre-reset values.

    Collecting samples sorts a task's entire input, so large inputs are first repartitioned by series and block.
    """
    point = F.struct(F.unix_micros("ts").alias("at"), "value")
    bucketed = drop_stale_samples(samples).select(
        *SERIES_KEY, ceil_time(F.col("ts"), pane_size).alias("ts"), point.alias("point")
    )
    panes = (
        _assign_time_blocks(bucketed, lookback, SERIES_KEY, samples.count())
        .groupBy(*SERIES_KEY, "block", "ts")
        .agg(F.sort_array(F.collect_set("point")).alias("points"))
    )
    points = F.col("points")
    pre_reset_points = F.filter(
        points, lambda x, i: F.get(points, i + 1)["value"] < x["value"]
    )
    first_point = F.element_at(points, 1)
    last_point = F.element_at(points, -1)
    return panes.select(
        *SERIES_KEY,
        "block",
        "ts",
        F.size(points).alias("samples"),
        first_point["at"].alias("first_at"),
        first_point["value"].alias("first"),
        last_point["at"].alias("last_at"),
        last_point["value"].alias("last"),
        F.aggregate(
            pre_reset_points, F.lit(0.0), lambda acc, x: acc + x["value"]
        ).alias("lost"),
        F.size(pre_reset_points).alias("resets"),
    )


def _extrapolated_rate(window: timedelta) -> Column:
    first_value = F.col("first")
    num_intervals = F.col("spacings")
    elapsed = F.col("last_at") - F.col("first_at")
    increase = F.col("last") - first_value + F.col("lost")

    def limit_extrapolation(gap: Column) -> Column:
        # Check for a gap of at least 1.1 mean sample intervals, using integer microseconds for an exact comparison.
        return F.when(
            gap * num_intervals * 10 >= elapsed * 11, elapsed / num_intervals / 2
        ).otherwise(gap)

    time_to_zero = F.when(
        (increase > 0) & (first_value >= 0), elapsed * first_value / increase
    )
    time_to_start = F.least(
        limit_extrapolation(F.col("first_at") - F.col("tick") + to_micros(window)),
        time_to_zero,
    )
    return (
        increase
        * (
            elapsed
            + time_to_start
            + limit_extrapolation(F.col("tick") - F.col("last_at"))
        )
        / elapsed
        / window.total_seconds()
    )


def compute_counter_growth(samples: DataFrame) -> DataFrame:
    """Compute each counter's total ``growth`` from its first sample to its last, adjusting for resets."""
    deduplicated = (
        drop_stale_samples(samples).select(*SERIES_KEY, "ts", "value").distinct()
    )
    with_previous = with_preceding_aggregates(
        deduplicated, SERIES_KEY, ["ts"], {"previous": preceding_value(F.col("value"))}
    )
    value = F.col("value")
    previous = F.coalesce("previous", "value")
    increase = F.when(value < previous, value).otherwise(value - previous)
    return with_previous.groupBy(*SERIES_KEY).agg(F.sum(increase).alias("growth"))


def sum_without(points: DataFrame, *label_names: str) -> DataFrame:
    """Sum the series that differ only in the given labels at each timestamp; ``series`` holds their count."""
    group_keys = [
        column for column in ("metric", "job", "instance") if column not in label_names
    ]
    return points.groupBy(
        *group_keys, drop_labels(F.col("labels"), label_names).alias("labels"), "ts"
    ).agg(F.sum("value").alias("value"), F.count("*").alias("series"))


def get_last_values(samples: DataFrame) -> DataFrame:
    """Return the latest sample and the latest non-stale sample for each series."""
    non_stale_ts = F.when(F.col("value").isNotNull(), F.col("ts"))
    return samples.groupBy(*SERIES_KEY).agg(
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
        F.max(non_stale_ts).alias("last_good_ts"),
        F.max_by("value", non_stale_ts).alias("last_good_value"),
    )


def band(value: Column, thresholds: Mapping[float, str]) -> Column:
    """Return the name of the highest threshold that ``value`` meets or exceeds, or null if there is none."""
    return F.coalesce(
        *(
            F.when(value >= bound, thresholds[bound])
            for bound in sorted(thresholds, reverse=True)
        )
    )


def downsample(samples: DataFrame, bucket_size: timedelta = 5 * MINUTE) -> DataFrame:
    """Aggregate each series' non-stale samples per time bucket.

    Duplicate samples fall in the same bucket, so deduplication and aggregation share one shuffle.
    """
    bucketed = drop_stale_samples(samples).select(
        *SERIES_KEY,
        "ts",
        "value",
        floor_time(F.col("ts"), bucket_size).alias("bucket_start"),
    )
    return (
        repartition_by_row_count(
            bucketed, [*SERIES_KEY, "bucket_start"], samples.count(), SAMPLES_PER_TASK
        )
        .distinct()
        .groupBy(*SERIES_KEY, "bucket_start")
        .agg(
            F.count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "ts").alias("last_value"),
        )
    )
