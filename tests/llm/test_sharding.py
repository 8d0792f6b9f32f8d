"""Tests for k-d tree sharding: size balance, spatial locality and contiguous slot numbers."""

import random
from collections import Counter, defaultdict

import pytest

from marketflow.llm.sharding import assign_shards, write_shards
from tests.builders import get_final_plan, rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, x double, y double, bytes bigint, copy_of int"


def get_shard_sizes(sharded_df):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, size in rows(sharded_df, "shard", "slot", "bytes"):
        shard_sizes[shard] += size or 0
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return shard_sizes


def test_shards_match_target_size_and_have_disjoint_bounding_boxes(spark):
    rng = random.Random(1)
    points = [
        (n, rng.random(), rng.expovariate(0.01), rng.randint(1, 99))
        for n in range(3000)
    ]
    total_bytes = sum(point[3] for point in points)
    sharded_df = assign_shards(
        table(spark, SCHEMA, points),
        ["x", "y"],
        "bytes",
        target_bytes=total_bytes // 7 + 1,
    )
    assert get_shard_sizes(sharded_df) == pytest.approx(
        dict.fromkeys(range(7), total_bytes / 7), rel=0.01
    )
    assert "Python" not in get_final_plan(sharded_df)

    points_by_shard = defaultdict(list)
    for shard, *coordinates in rows(sharded_df, "shard", "x", "y"):
        points_by_shard[shard].append(coordinates)
    boxes = [
        [(min(axis), max(axis)) for axis in zip(*shard_points)]
        for shard_points in points_by_shard.values()
    ]
    for i, box in enumerate(boxes):
        for other_box in boxes[:i]:
            assert any(
                range_a[1] < range_b[0] or range_b[1] < range_a[0]
                for range_a, range_b in zip(box, other_box)
            )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # The left half is widest along y, the right half along x.
    points = [
        (0, 0, 0, 4),
        (1, 1, 100, 3),
        (2, 2, 90, 1),
        (3, 10, 51, 2),
        (4, 50, 49, 2),
        (5, 100, 50, 4),
    ]
    sharded_df = assign_shards(
        table(spark, SCHEMA, points), ["x", "y"], "bytes", shards=4
    )
    assert rows(sharded_df, "doc_id", "shard") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 3),
    ]


def test_colocates_small_groups_and_splits_skewed_group(spark):
    points = [(n, 0.5, 0.0, 10, -1) for n in range(1500)]
    points += [(n, n % 500 / 500, 0.0, 10, n % 500) for n in range(1500, 3000)]
    sharded_df = assign_shards(
        table(spark, SCHEMA, points), ["x", "y"], "bytes", shards=8, group="copy_of"
    )
    assert get_shard_sizes(sharded_df) == pytest.approx(
        dict.fromkeys(range(8), 3750), rel=0.05
    )
    shards_per_group = Counter(
        group for group, _ in set(rows(sharded_df, "copy_of", "shard"))
    )
    assert shards_per_group.pop(-1) >= 4 and set(shards_per_group.values()) == {1}


def test_assigns_shards_to_duplicate_null_and_non_finite_rows(spark, output):
    points = [(1, 1.0, 1.0, 5)] * 3 + [(None, None, None, None)]
    points += [(2, float("nan"), float("inf"), 10**9), (3, 2.0, 0.0, -1)]
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, SCHEMA, points), "shard", "slot"),
        ["x", "y"],
        "bytes",
        shards=16,
    )
    assert set(get_shard_sizes(sharded_df)) <= set(range(16))
    assert len(set(rows(sharded_df.filter("doc_id = 1"), "shard"))) == 1
    assert_conflicting_columns_preserved(sharded_df)
    write_shards(sharded_df, output)
    assert rows(spark.read.parquet(output), "doc_id", "shard", "slot") == rows(
        sharded_df, "doc_id", "shard", "slot"
    )


def test_empty_input_yields_no_shards_and_sizing_argument_is_required(spark):
    assert rows(assign_shards(table(spark, SCHEMA, []), ["x"], "bytes", shards=4)) == []
    with pytest.raises(ValueError, match="target_bytes"):
        assign_shards(table(spark, SCHEMA, []), ["x"], "bytes")


@pytest.mark.parametrize(("doc_id", "notes"), [(7, 1), (None, 1000)])
def test_splits_heavily_duplicated_row_across_shards(spark, doc_id, notes):
    points = [(doc_id, 0.5, 0.0, 10, -1, n % notes) for n in range(1000)]
    points += [(n, n / 3000, 0.0, 10, n, 0) for n in range(1000, 3000)]
    input_df = table(spark, f"{SCHEMA}, note int", points).repartition(3)
    sharded_df = assign_shards(input_df, ["x", "y"], "bytes", shards=8, group="copy_of")
    assert get_shard_sizes(sharded_df) == pytest.approx(
        dict.fromkeys(range(8), 3750), rel=0.05
    )
    assert rows(sharded_df.drop("shard", "slot")) == rows(input_df)
