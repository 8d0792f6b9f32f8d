"""Split texts into segments so that identical windows get the same anchor, regardless of position.

A window is a fixed-length byte string. Its anchor is the minimum hash among the substrings that start
in its first ``choices`` bytes (winnowing: Schleimer, Wilkerson and Aiken, 2003), so it depends only on
the window's content. A segment is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from marketflow.llm.batches import run_starts

# Anchors are computed in blocks of this many windows, which also caps segment length for periodic text.
_BLOCK_BITS = 13
BLOCK_WINDOWS = 1 << _BLOCK_BITS
# Blocks that start within this many bytes are hashed together to amortise array operations over short texts.
_GROUP_BYTES = 4 * BLOCK_WINDOWS

_POSITION_MASK = np.uint64((8 << _BLOCK_BITS) - 1)
_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_MULTIPLIERS = np.random.default_rng(1).integers(0, 2**64, 32, np.uint64) | np.uint64(1)


class Segments(NamedTuple):
    """Per-segment arrays: anchor hash, start offset, window count, and whether the anchor repeats in the segment."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: bytes, window: int, choices: int, offsets: Sequence[int] = (0,)
) -> Segments:
    """Segment the texts that start at ``offsets``. Each text must be at least ``window`` bytes long.

    Every window fully contained in a single text belongs to exactly one segment.
    """
    blocks = [
        (block_start, min(block_start + BLOCK_WINDOWS, end - window + 1))
        for start, end in pairwise([*offsets, len(data)])
        for block_start in range(start, end - window + 1, BLOCK_WINDOWS)
    ]
    symbols = np.frombuffer(data, np.uint8)
    bounds = np.array(blocks)
    groups = np.split(bounds, run_starts(bounds[:, 0] // _GROUP_BYTES)[1:])
    group_segments = [
        _segment_blocks(symbols, group.ravel(), window, choices) for group in groups
    ]
    return Segments(*map(np.concatenate, zip(*group_segments)))


def _segment_blocks(
    symbols: np.ndarray, bounds: np.ndarray, window: int, choices: int
) -> Segments:
    """Segment a group of blocks. ``bounds`` holds the alternating start and end offsets of their windows."""
    base_offset = bounds[0]
    edges = bounds[:-1] - bounds[0]
    hashes = _BYTE_HASHES.take(symbols[base_offset : bounds[-1] + window - 1])
    for step, multiplier in zip(_doubling_steps(window - choices + 1), _MULTIPLIERS):
        extended_hashes = hashes[:-step] * multiplier
        hashes = np.add(extended_hashes, hashes[step:], out=extended_hashes)

    # Pack each hash's position into its low bits so that the sliding minimum also yields the argmin.
    window_min = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(choices):
        window_min = np.minimum(window_min[:-step], window_min[step:])

    min_changes = _run_starts_with_breaks(window_min, edges)
    anchors = hashes[window_min[min_changes] & _POSITION_MASK].view(np.int64)
    anchor_changes = _run_starts_with_breaks(
        anchors, np.searchsorted(min_changes, edges)
    )
    starts = min_changes[anchor_changes]
    window_counts = np.concatenate([starts[1:], [len(window_min)]]) - starts
    anchor_counts = (
        np.concatenate([anchor_changes[1:], [len(min_changes)]]) - anchor_changes
    )
    in_block = np.searchsorted(edges, starts, "right") % 2 == 1
    return Segments(
        anchors[anchor_changes][in_block],
        base_offset + starts[in_block],
        window_counts[in_block],
        anchor_counts[in_block] > 1,
    )


def _run_starts_with_breaks(values: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, forcing a new run at each index in ``breaks``."""
    is_run_start = np.concatenate([[True], values[1:] != values[:-1]])
    is_run_start[breaks] = True
    return np.flatnonzero(is_run_start)


def _doubling_steps(length: int) -> list[int]:
    """Return the increments that grow a range from 1 to ``length`` elements, at most doubling it each time."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]
