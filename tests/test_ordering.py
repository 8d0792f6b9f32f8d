"""Check the skew-resistant ordering operators against plain Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from marketflow.operators import ordering
from tests.builders import at, sort_rows, rows, table


def make_skewed_rows():
    rng = random.Random(1)
    keys = ["hot", "hot", None, "warm", *"abcdefghij"]
    return [
        (rng.choice(keys[: 4 if n > 20 else 14]), n, rng.choice([None, None, 1, 2]))
        for n in range(150)
    ]


def group_by_key(records):
    return [
        (key, list(group))
        for key, group in groupby(sort_rows(records), lambda row: row[0])
    ]


def test_preceding_aggregates(spark, any_group_size):
    records = make_skewed_rows()
    value_col = F.col("value")
    result_df = ordering.with_preceding_aggregates(
        table(spark, "key string, n int, value int", records),
        ["key"],
        ["n"],
        {
            "sum": ordering.preceding_sum(value_col),
            "max": ordering.preceding_max(value_col),
            "last": ordering.preceding_value(value_col),
        },
        {"sum_of_last": ordering.preceding_sum(F.col("last"))},
    )
    expected = []
    for _, group in group_by_key(records):
        preceding_values, last_values = [], []
        for row in group:
            last_value = preceding_values[-1] if preceding_values else None
            expected.append(
                (
                    *row,
                    sum(preceding_values) or None,
                    max(preceding_values, default=None),
                    last_value,
                    sum(last_values) or None,
                )
            )
            last_values += preceding_values[-1:]
            preceding_values += [row[2]] if row[2] else []
    assert rows(result_df) == expected


def test_group_rank_and_global_row_number(spark, any_group_size):
    records = make_skewed_rows()
    df = table(spark, "key string, n int, value int", records)
    assert rows(ordering.with_group_rank(df, ["key"], ["n"], "place")) == [
        (*row, rank)
        for _, group in group_by_key(records)
        for rank, row in enumerate(group, 1)
    ]
    descending_df = ordering.with_row_number(df, [F.desc("n")], "place")
    assert rows(descending_df, "n", "place") == [(n, 150 - n) for n in range(150)]


def test_runs_treat_nulls_as_equal(spark, any_group_size):
    records, expected = make_skewed_rows(), []
    for key, group in group_by_key(records):
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        for run_number, run in enumerate(runs, 1):
            next_start = runs[run_number][0][1] if run_number < len(runs) else None
            expected.append(
                (key, run_number, run[0][2], len(run), run[0][1], next_start)
            )
    result_df = ordering.runs(
        table(spark, "key string, n int, value int", records), ["key"], ["n"], ["value"]
    )
    assert rows(result_df) == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, any_group_size, forward):
    rng = random.Random(2)
    left_rows = [(rng.choice("aab?"), rng.randrange(30)) for _ in range(60)]
    right_rows = sorted({(rng.choice("ab"), rng.randrange(5, 25)) for _ in range(15)})
    joined_df = ordering.as_of_join(
        table(
            spark,
            "key string, ts timestamp",
            [(key, at(second)) for key, second in left_rows],
        ),
        table(
            spark,
            "key string, ts timestamp, found int",
            [(key, at(second), second) for key, second in right_rows],
        ),
        ["key"],
        "ts",
        "found",
        forward,
    )

    def find_as_of_match(key, second):
        candidates = [
            right_second
            for right_key, right_second in right_rows
            if right_key == key and (right_second > second) == forward
        ]
        return (min if forward else max)(candidates, default=None)

    assert rows(joined_df) == sort_rows(
        (key, second, find_as_of_match(key, second)) for key, second in left_rows
    )
