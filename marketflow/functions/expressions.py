"""Expression helpers for avoiding repeated evaluation and building literals of any size."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines a column's expression into every filter that references it. It never inlines
    through a generator, so a single-element ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(value))


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it multiple times."""
    return F.transform(F.array(value), func)[0]


def string_map(mapping: dict[str, str]) -> Column:
    """Build a ``map<string,string>`` literal."""
    return F.from_json(F.lit(json.dumps(mapping)), "map<string,string>")


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
