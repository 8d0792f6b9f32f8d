"""Partition similar documents into size-balanced shards with a k-d tree, using only built-in Spark functions.

Each leaf is a shard. All nodes in a level are split together, each along its widest dimension.
The weighted median is found by radix selection instead of sorting: each pass builds a histogram of a
node's bytes over the next digits of the sort key, then narrows the search to the bin containing the
median. Only the tree, one entry per shard, is collected to the driver.

Coordinate ties are broken by group, then by row id and copy number. A group is split only if keeping
it together would unbalance the shards, so even a heavily skewed group of duplicates is distributed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketflow.functions.expressions import let_bind, evaluate_once
from marketflow.llm.documents import (
    COPIES_PER_BLOCK,
    get_shuffle_partitions,
    unique_column_name,
)
from marketflow.workspace import store

# A sort key is a hex string: the coordinate, the group hash, then the hash of the row id and copy number.
_COORDINATE_DIGITS = 6
_HASH_DIGITS = 9
_DIGITS_PER_PASS = 3
_GROUP_END = _COORDINATE_DIGITS + _HASH_DIGITS
# Appended to a prefix, this sorts after every key with that prefix.
_MAX_KEY_SENTINEL = "~"

# Allowed deviation of a split from the median, as a fraction of shard size: by default, and to keep a group intact.
_TOLERANCE, _GROUP_TOLERANCE = 0.002, 0.025
_BUCKETS_PER_TASK = 8


@dataclass
class _Split:
    """A node's split axis, its split key (or the prefix found so far), and the bytes remaining to the median."""

    axis: int
    to_pass: float
    key: str = ""


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column | str,
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Column | str = "doc_id",
    row_id: Column | str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's contiguous zero-based index within its shard.

    Nodes are split until ``size`` sums to about ``target_bytes`` per leaf. Alternatively, pass ``shards``
    to divide the total evenly. A node with an odd leaf count is split in proportion to the leaves on
    each side. The numeric ``dimensions`` are min-max scaled before they are compared.

    Null and infinite coordinates are treated as the minimum, and null and negative sizes as zero. Null ids
    and groups are ordinary values. Duplicate rows each get a slot and are distributed like any other group.
    Rows are never split, so a row larger than the target produces an oversized shard, and some shards are
    empty if there are fewer rows than shards. Other columns pass through; empty input gives empty output.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive target_bytes or a number of shards."
        )
    point = F.struct(
        F.array(*map(_finite_or_null, dimensions)).alias("values"),
        F.concat(_hash_digits(group), _hash_digits(row_id)).alias("tie"),
        F.greatest(_to_column(size).cast("long"), F.lit(0)).alias("size"),
    )
    copy_no_col = unique_column_name(df, "copy_no")
    df = _number_duplicates(df, F.xxhash64(point), copy_no_col)
    duplicate_tiebreaker = F.concat(
        _hash_digits(group), _hash_digits(F.struct(row_id, copy_no_col))
    )
    point = point.withField(
        "tie",
        F.when(F.col(copy_no_col) > 1, duplicate_tiebreaker).otherwise(point["tie"]),
    )
    points_df = store(df.select(point.alias("point")), "shard-points")
    coordinates = [F.col("point.values")[axis] for axis in range(len(dimensions))]
    total_bytes, *ranges = points_df.agg(
        F.sum("point.size"), *(F.array(F.min(c), F.max(c)) for c in coordinates)
    ).first()
    shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
    quantized_df = points_df.select(
        evaluate_once(_quantize_point(F.col("point"), ranges)).alias("point")
    )
    splits, first_shard_by_node = _build_kd_tree(
        quantized_df, len(dimensions), shards, total_bytes or 0
    )
    buckets_per_shard = math.ceil(
        _BUCKETS_PER_TASK * get_shuffle_partitions(df) / shards
    )

    def get_bucket(raw_point: Column) -> Column:
        shard = _node_lookup_array(first_shard_by_node, "bigint")[
            let_bind(
                _quantize_point(raw_point, ranges), lambda p: _find_leaf_node(p, splits)
            )
        ]
        return shard * buckets_per_shard + F.pmod(
            F.xxhash64(raw_point["tie"]), F.lit(buckets_per_shard)
        )

    buckets_df = points_df.select(get_bucket(F.col("point")).alias("lane"))
    return _assign_slots(
        df, let_bind(point, get_bucket), point["tie"], buckets_df, buckets_per_shard
    ).drop(copy_no_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _finite_or_null(dimension: Column | str) -> Column:
    value = _to_column(dimension).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _hash_digits(value: Column | str) -> Column:
    return F.lpad(
        F.hex(F.shiftrightunsigned(F.xxhash64(value), 64 - 4 * _HASH_DIGITS)),
        _HASH_DIGITS,
        "0",
    )


def _number_duplicates(df: DataFrame, key: Column, output_col: str) -> DataFrame:
    """Add a one-based row number per ``key``, computed in blocks so that a skewed key cannot overload one task."""
    key_col, row_id_col, block_col, offset_col = (
        unique_column_name(df, prefix)
        for prefix in ("same", "row", "block", "block_start")
    )
    # Materialise the generated ids so that row numbers are stable across reads.
    indexed_df = store(
        df.withColumns({key_col: key, row_id_col: F.monotonically_increasing_id()}),
        "shard-rows",
    )
    blocked_df = indexed_df.withColumn(
        block_col, F.floor(F.col(row_id_col) / COPIES_PER_BLOCK)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(key_col).orderBy(block_col)
    ) - F.col("count")
    offsets_df = (
        blocked_df.groupBy(key_col, block_col)
        .count()
        .select(key_col, block_col, preceding_count.alias(offset_col))
        .filter(F.col(offset_col) > 0)
    )
    row_number = F.coalesce(offset_col, F.lit(0)) + F.row_number().over(
        Window.partitionBy(key_col, block_col).orderBy(row_id_col)
    )
    joined_df = blocked_df.join(offsets_df.hint("merge"), [key_col, block_col], "left")
    return joined_df.withColumn(output_col, row_number).drop(
        key_col, row_id_col, block_col, offset_col
    )


def _quantize_point(point: Column, ranges: Sequence[Sequence[float | None]]) -> Column:
    """Min-max scale each coordinate of the point to a common integer range."""
    scaled = [
        F.try_divide(point["values"][axis] - F.lit(low), F.lit(high) - F.lit(low))
        * (16**_COORDINATE_DIGITS - 1)
        for axis, (low, high) in enumerate(ranges)
    ]
    return point.withField(
        "values",
        F.array(*(F.coalesce(value.try_cast("int"), F.lit(0)) for value in scaled)),
    )


def _sort_key(point: Column, axis: Column) -> Column:
    return F.concat(
        F.lpad(F.hex(point["values"][axis]), _COORDINATE_DIGITS, "0"), point["tie"]
    )


def _node_lookup_array(values: Mapping[int, object], element_type: str) -> Column:
    """Build a literal array indexed by node id. The root is 1; the children of node n are 2n and 2n + 1."""
    entries = [values.get(node) for node in range(max(values, default=0) + 1)]
    return F.from_json(F.lit(json.dumps(entries)), f"array<{element_type}>")


def _lookup_split(node: Column, splits: Mapping[int, _Split]) -> Column:
    split_structs = {
        node_id: {"axis": split.axis, "key": split.key}
        for node_id, split in splits.items()
    }
    return F.get(_node_lookup_array(split_structs, "struct<axis:int,key:string>"), node)


def _find_leaf_node(point: Column, splits: Mapping[int, _Split]) -> Column:
    """Traverse the tree and return the id of the leaf that contains the point."""

    def descend(node: Column, _: Column) -> Column:
        split = _lookup_split(node, splits)
        return F.coalesce(
            2 * node + (_sort_key(point, split["axis"]) >= split["key"]).cast("int"),
            node,
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), max(splits, default=0).bit_length()), F.lit(1), descend
    )


def _build_kd_tree(
    points_df: DataFrame, n_dimensions: int, shards: int, total_bytes: int
) -> tuple[dict[int, _Split], dict[int, int]]:
    """Return the split for each internal node and the first shard id in each node's subtree."""
    splits: dict[int, _Split] = {}
    shard_ranges = {1: range(shards)}
    coordinates = [F.col("point.values")[axis] for axis in range(n_dimensions)]
    widths = F.array(*(F.max(value) - F.min(value) for value in coordinates))
    for _ in range((shards - 1).bit_length()):
        assigned_df = points_df.withColumn(
            "node", evaluate_once(_find_leaf_node(F.col("point"), splits))
        )
        level_splits = {}
        for node, node_bytes, node_widths in (
            assigned_df.groupBy("node").agg(F.sum("point.size"), widths).collect()
        ):
            if n_left := len(shard_ranges[node]) // 2:
                level_splits[node] = _Split(
                    node_widths.index(max(node_widths)),
                    node_bytes * n_left / len(shard_ranges[node]),
                )
                shard_ranges[2 * node], shard_ranges[2 * node + 1] = (
                    shard_ranges[node][:n_left],
                    shard_ranges[node][n_left:],
                )
        pending_splits = level_splits
        while pending_splits:
            median_bins = _find_median_bins(assigned_df, pending_splits)
            pending_splits = {
                row.node: level_splits[row.node]
                for row in median_bins
                if not _refine_split(level_splits[row.node], row, total_bytes / shards)
            }
        splits |= level_splits
    return splits, {
        node: shard_range.start for node, shard_range in shard_ranges.items()
    }


def _find_median_bins(
    assigned_df: DataFrame, pending_splits: Mapping[int, _Split]
) -> list[Row]:
    """Bin rows by their next key digits and return each node's median bin with its own and cumulative bytes."""
    split = F.col("cut")
    keyed_df = assigned_df.withColumn(
        "cut", _lookup_split(F.col("node"), pending_splits)
    ).select(
        "node",
        "point.size",
        split["key"].alias("known"),
        _sort_key(F.col("point"), split["axis"]).alias("key"),
    )
    key_prefix = F.left("key", F.length("known") + _DIGITS_PER_PASS).alias("digits")
    bins_df = (
        keyed_df.filter(F.startswith("key", "known"))
        .groupBy("node", key_prefix)
        .agg(
            F.sum("size").alias("inside"),
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
        )
    )
    cumulative_df = bins_df.withColumn(
        "through", F.sum("inside").over(Window.partitionBy("node").orderBy("digits"))
    )
    remaining_bytes = _node_lookup_array(
        {node: pending.to_pass for node, pending in pending_splits.items()}, "double"
    )[F.col("node")]
    first_bin = F.min(
        F.struct("digits", "inside", "through", "least", "greatest")
    ).alias("bin")
    return (
        cumulative_df.filter(F.col("through") >= remaining_bytes)
        .groupBy("node")
        .agg(first_bin)
        .select("node", "bin.*")
        .collect()
    )


def _refine_split(split: _Split, median_bin: Row, shard_bytes: float) -> bool:
    """Update ``split`` in place and return whether it is final.

    Use the nearer bin edge if it is within tolerance or the bin has a single key; otherwise narrow to the bin.
    """
    undershoot = split.to_pass - (median_bin.through - median_bin.inside)
    overshoot = median_bin.through - split.to_pass
    is_single_group = median_bin.least[:_GROUP_END] == median_bin.greatest[:_GROUP_END]
    tolerance = shard_bytes * (_GROUP_TOLERANCE if is_single_group else _TOLERANCE)
    if (
        min(undershoot, overshoot) <= tolerance
        or median_bin.least == median_bin.greatest
    ):
        split.key = median_bin.digits + (
            "" if undershoot <= overshoot else _MAX_KEY_SENTINEL
        )
        return True
    common_prefix_len = next(
        i
        for i, pair in enumerate(zip(median_bin.least, median_bin.greatest))
        if len(set(pair)) > 1
    )
    # Align the prefix to a pass boundary so that groups are always separated before the rows within them.
    split.key = median_bin.least[
        : common_prefix_len - common_prefix_len % _DIGITS_PER_PASS
    ]
    split.to_pass = undershoot
    return False


def _assign_slots(
    df: DataFrame,
    bucket: Column,
    order_by: Column,
    buckets_df: DataFrame,
    buckets_per_shard: int,
) -> DataFrame:
    """Number each shard's rows in parallel hash buckets, offsetting each bucket so that slots are contiguous."""
    bucket_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "lane_start")
    shard_window = Window.partitionBy(
        F.floor(F.col("lane") / buckets_per_shard)
    ).orderBy("lane")
    offsets_df = (
        buckets_df.groupBy("lane")
        .count()
        .select("lane", F.sum("count").over(shard_window) - F.col("count"))
    )
    # Small enough to broadcast: at most one row per shard plus a few per shuffle partition.
    joined_df = df.withColumn(bucket_col, evaluate_once(bucket)).join(
        F.broadcast(offsets_df.toDF(bucket_col, offset_col)), bucket_col
    )
    row_number = F.row_number().over(Window.partitionBy(bucket_col).orderBy(order_by))
    columns = {
        "shard": F.floor(F.col(bucket_col) / buckets_per_shard).cast("int"),
        "slot": F.col(offset_col) + row_number - 1,
    }
    return joined_df.withColumns(columns).drop(bucket_col, offset_col)
