"""Order-dependent operators that stay parallel under data skew.

A window function sends each group to a single task. These operators give the same results but
range-partition large groups, process the partitions in parallel and carry only a partial aggregate
from each one to the next. Sort order is ascending with nulls first; negate a number to reverse it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.expressions import long_array
from marketflow.operators.joins import join_null_safe
from marketflow.workspace import materialize

# A group is hot if its row count exceeds both the average per shuffle partition and this threshold.
# The Spark config setting overrides the threshold.
HOT_GROUP_ROW_THRESHOLD = 50_000
HOT_GROUP_SETTING = "spark.marketflow.hotGroupRows"

_RANGE_COLUMN = "_range"

_RunningAggregateFn = Callable[..., DataFrame]


def top_k_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. ``order`` may include descending columns.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles ``k`` rows per task.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number using one parallel sort. ``order`` may include descending columns."""
    return number_and_count_rows(rows, order, output_col, F.lit(0))[0]


def number_and_count_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, count_by: Column
) -> tuple[DataFrame, Counter]:
    """Like ``with_row_number``, but also count rows by the low-cardinality ``count_by`` in the same pass."""
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a partition, so one offset per partition converts them to row numbers.
    stats_df = partitioned_df.groupBy(_RANGE_COLUMN, count_by.alias("kind")).agg(
        F.max(output_col).alias("last_id"), F.count("*").alias("rows")
    )
    stats = sorted(stats_df.select("last_id", _RANGE_COLUMN, "kind", "rows").collect())
    offsets = [0] * (stats[-1][1] + 1 if stats else 1)
    counts = Counter()
    for last_id, partition_id, value, count in stats:
        counts[value] += count
        offsets[partition_id] = counts.total() - last_id
    return (
        partitioned_df.withColumn(
            output_col, F.col(output_col) + long_array(offsets)[F.col(_RANGE_COLUMN)]
        ).drop(_RANGE_COLUMN),
        counts,
    )


def with_group_rank(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_group_ranks(rows, group, {output_col: order})


def with_group_ranks(
    rows: DataFrame,
    group: Sequence[str],
    sort_orders: Mapping[str, Sequence[Column | str]],
) -> DataFrame:
    """Add a 1-based row number within each group per named sort order, computing group sizes only once."""

    def add_ranks(df: DataFrame, aggregate_fn: _RunningAggregateFn) -> DataFrame:
        for name, order in sort_orders.items():
            df = aggregate_fn(df, group, order, [{name: preceding_sum(F.lit(1))}])
        return df.withColumns(
            {name: (F.coalesce(name, F.lit(0)) + 1).cast("int") for name in sort_orders}
        )

    return _apply_with_skew_handling(rows, group, add_ranks)


class PrecedingAggregate(NamedTuple):
    """An aggregate over preceding rows: the window, partial and merge functions for ``with_preceding_aggregates``."""

    value: Column
    over_frame: Callable[[Column], Column]
    of_range: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> PrecedingAggregate:
    """Build an aggregate for the sum of ``value`` over the preceding rows."""
    return PrecedingAggregate(
        value, F.sum, lambda v, _: F.sum(v), lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def preceding_max(value: Column) -> PrecedingAggregate:
    """Build an aggregate for the maximum ``value`` over the preceding rows."""
    return PrecedingAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def preceding_value(value: Column) -> PrecedingAggregate:
    """Build an aggregate for the last non-null ``value`` in the preceding rows."""
    return PrecedingAggregate(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        lambda acc, x: F.coalesce(x, acc),
    )


def with_preceding_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    *passes: Mapping[str, PrecedingAggregate],
) -> DataFrame:
    """Add columns that aggregate the preceding rows of each row's group, or null if there are none.

    Each pass defines new columns and may reference those of earlier passes. ``order`` should be
    unique within a group.
    """
    return _apply_with_skew_handling(
        rows, group, lambda df, aggregate_fn: aggregate_fn(df, group, order, passes)
    )


def _apply_with_skew_handling(
    rows: DataFrame,
    group: Sequence[str],
    transform: Callable[[DataFrame, _RunningAggregateFn], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to regular and hot groups separately, each with its own aggregation strategy."""
    rows = materialize(rows)
    get_conf = rows.sparkSession.conf.get
    group_sizes_df = rows.groupBy(*group).agg(F.count("*").alias("_rows"))
    total_rows, max_group_size = (
        size or 0 for size in group_sizes_df.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    rows_per_partition = total_rows // int(get_conf("spark.sql.shuffle.partitions"))
    threshold = max(
        rows_per_partition,
        int(get_conf(HOT_GROUP_SETTING, str(HOT_GROUP_ROW_THRESHOLD))),
    )
    if max_group_size <= threshold:
        return transform(rows, _aggregate_preceding_by_group)
    # Safe to broadcast: each hot group exceeds the average partition size, so there are fewer of them than partitions.
    hot_groups_df = F.broadcast(
        materialize(group_sizes_df.filter(F.col("_rows") > threshold).select(*group))
    )
    hot_result_df = transform(
        join_null_safe(rows, hot_groups_df, group, "left_semi"),
        _aggregate_preceding_by_range,
    )
    return transform(
        join_null_safe(rows, hot_groups_df, group, "left_anti"),
        _aggregate_preceding_by_group,
    ).unionByName(hot_result_df)


def _preceding_window(group: Sequence[str], order: Sequence[Column | str]):
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_by_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    passes: Sequence[Mapping[str, PrecedingAggregate]],
) -> DataFrame:
    window = _preceding_window(group, order)
    for aggregates in passes:
        rows = rows.withColumns(
            {
                name: agg.over_frame(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
    return rows


def _aggregate_preceding_by_range(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    passes: Sequence[Mapping[str, PrecedingAggregate]],
) -> DataFrame:
    rows = rows.repartitionByRange(*group, *order).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    for aggregates in passes:
        # Range bounds are sampled; checkpoint so that both uses below, and any retry, see the same bounds.
        rows = materialize(rows)
        partial_aggs_df = rows.groupBy(*group, _RANGE_COLUMN).agg(
            *(
                agg.of_range(agg.value, F.struct(*order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        preceding_ranges = _preceding_window(group, [_RANGE_COLUMN])
        prefix_aggs_df = partial_aggs_df.select(
            *group,
            _RANGE_COLUMN,
            F.struct(
                *(
                    agg.over_frame(F.col(name)).over(preceding_ranges).alias(name)
                    for name, agg in aggregates.items()
                )
            ).alias("_carried"),
        )
        # Safe to broadcast: at most one row per range, plus one per hot group.
        rows = join_null_safe(
            _aggregate_preceding_by_group(
                rows, [*group, _RANGE_COLUMN], order, [aggregates]
            ),
            F.broadcast(prefix_aggs_df),
            [*group, _RANGE_COLUMN],
            "left",
        )
        rows = rows.withColumns(
            {
                name: agg.combine(F.col("_carried")[name], F.col(name))
                for name, agg in aggregates.items()
            }
        ).drop("_carried")
    return rows.drop(_RANGE_COLUMN)


def runs(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each group's consecutive rows with equal ``value_cols`` into one row per run (gaps and islands).

    Adds ``run_no`` (1-based), ``run_rows``, ``run_start`` (the first ``order`` column of the run's
    first row) and ``next_start`` (the start of the next run, null for the last).
    """
    current_values = F.struct(*value_cols)
    is_run_start = ~current_values.eqNullSafe(F.col("_previous"))
    lagged_df = with_preceding_aggregates(
        rows.select(*group, *order, *value_cols),
        group,
        order,
        {"_previous": preceding_value(current_values)},
        {"_opened": preceding_sum(is_run_start.cast("long"))},
    )
    run_no = F.coalesce("_opened", F.lit(0)) + is_run_start.cast("long")

    def build_run_entry(run_number: Column, value: Column, is_member: bool) -> Column:
        return F.struct(
            run_number.alias("run_no"),
            value.alias("value"),
            F.lit(is_member).alias("inside"),
        )

    # The first row of a run also marks the end of the previous run, which avoids a self-join.
    previous_run_end = F.when(
        is_run_start & (run_no > 1),
        build_run_entry(run_no - 1, F.col("_previous"), False),
    )
    entries_df = lagged_df.select(
        *group,
        F.col(order[0]).alias("at"),
        F.inline(
            F.array(build_run_entry(run_no, current_values, True), previous_run_end)
        ),
    )
    return (
        entries_df.filter(F.col("run_no").isNotNull())
        .groupBy(
            *group, "run_no", *(F.col("value")[name].alias(name) for name in value_cols)
        )
        .agg(
            F.count_if("inside").alias("run_rows"),
            F.min("at").alias("run_start"),
            F.max(F.when(~F.col("inside"), F.col("at"))).alias("next_start"),
        )
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    time: str,
    value: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the ``value`` of its group's latest right row at or before its ``time``.

    With ``forward``, use the first right row strictly after it. ``right`` must have one row per
    group and time. Both sides are unioned and sorted, so no candidate pairs are generated.
    """
    timeline_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.select(
            *group, time, F.col(value).alias("_offered"), F.lit(False).alias("_is_left")
        ),
        allowMissingColumns=True,
    )
    order = (
        [-F.unix_micros(time), ~F.col("_is_left")]
        if forward
        else [F.col(time), F.col("_is_left")]
    )
    # The row ID breaks ties, so many left rows with the same timestamp can still be range-partitioned.
    indexed_df = timeline_df.withColumn("_row", F.monotonically_increasing_id())
    matched_df = with_preceding_aggregates(
        indexed_df, group, [*order, "_row"], {value: preceding_value(F.col("_offered"))}
    )
    return matched_df.filter("_is_left").select(*left.columns, value)
