"""Pigeonhole blocking: choose which blocks of two 64-bit codes must match to form a candidate pair."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64


def split_evenly(units: int, num_blocks: int) -> list[range]:
    """Split ``range(units)`` into contiguous blocks whose lengths differ by at most one."""
    return [
        range(units * block // num_blocks, units * (block + 1) // num_blocks)
        for block in range(num_blocks)
    ]


def choose_block_combinations(
    units: int, radius: int, num_rows: int, match_prob: float, bucket_size: int
) -> list[tuple[range, ...]]:
    """Return block combinations such that codes differing in at most ``radius`` units match on at least one.

    More blocks give more combinations but smaller buckets. This uses the fewest blocks for which a
    random code is expected to collide with at most ``bucket_size`` of ``num_rows`` codes, given that one
    unit matches by chance with probability ``match_prob``. The choice affects performance only.
    """
    if not 0 <= radius < units:
        raise ValueError(f"The distance must be from 0 to {units - 1}.")
    blocks = radius + 1
    while (
        radius
        and blocks < units
        and num_rows * match_prob ** (units * (blocks - radius) / blocks) > bucket_size
    ):
        blocks += 1
    return list(combinations(split_evenly(units, blocks), blocks - radius))


def to_signed_int64(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as signed, which is how Spark stores it."""
    return value - (value >> (BITS - 1) << BITS)


def to_hex(code: Column | str) -> Column:
    """Format a 64-bit code as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(code), BITS // 4, "0"))
