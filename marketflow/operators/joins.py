"""Joins between a large table with potentially skewed keys and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of distinct keys to inline as an IN filter; larger key sets use a join.
MAX_FILTER_KEYS = 200
# Maximum number of 64-bit words in the Bloom filter, which also caps the number of broadcast rows.
FILTER_WORDS = 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table aggregated by the join key, letting Spark choose the join strategy.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions. Skew handling requires both sides to come directly from a shuffle,
    which an aggregate's output does not, so the lookup is rebalanced first.
    """
    return df.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all key columns.

    A small single-column key set becomes an IN filter, enabling row group skipping in files sorted by that column.
    """
    distinct_keys = keys.distinct()
    if (
        len(keys.columns) == 1
        and len(key_rows := distinct_keys.take(MAX_FILTER_KEYS + 1)) <= MAX_FILTER_KEYS
    ):
        return df.filter(F.col(keys.columns[0]).isin([value for (value,) in key_rows]))
    return join_lookup(df, distinct_keys, keys.columns, "left_semi").select(df.columns)


def bloom_filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Approximate ``filter_by_keys`` with a Bloom filter to avoid shuffling ``df``. May return false positives."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom_filter,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the join keys from ``left``."""
    key_aliases = {name: f"_other_{name}" for name in on}
    condition = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
