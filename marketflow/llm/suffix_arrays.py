"""Suffix, longest-common-prefix (LCP) and longest-previous-factor arrays for one task's batch of byte strings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SuffixArray(NamedTuple):
    """The start position of each suffix in sorted order, and its LCP length with the preceding suffix.

    Positions index into the concatenated strings, each followed by one separator.
    """

    positions: np.ndarray
    common: np.ndarray


def build_suffix_array(
    strings: Sequence[bytes], min_length: int = 1, depth: int | None = None
) -> SuffixArray:
    """Sort the suffixes of at least ``min_length`` bytes by prefix doubling (Manber and Myers, 1993).

    Each string ends with a unique separator, so common prefixes never cross string boundaries.
    If ``depth`` is set, only that many bytes of each suffix are compared and LCP lengths are capped at it.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    separators = np.cumsum(sizes) - 1
    rank = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int32)
    rank[separators] = 256 + np.arange(len(strings))
    valid_positions = np.flatnonzero(
        np.repeat(separators, sizes) - np.arange(len(rank)) >= min_length
    )
    depth = depth or int(sizes.max())

    # ranks[length] ranks the suffixes by their first ``length`` symbols.
    ranks, all_distinct = {1: rank}, False
    keys, length = _extend_prefix_keys(rank, 1, depth)
    while length < depth and not all_distinct:
        order, keys = _sorted_with_order(keys)
        ranks[length] = rank = np.zeros_like(rank)
        rank[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        all_distinct = rank[order[-1]] == len(rank) - 1
        keys, length = _extend_prefix_keys(rank, length, depth)

    order, keys = _sorted_with_order(keys[valid_positions])
    positions = valid_positions[order]
    lcp = np.full(len(positions), depth)
    lcp[:1] = 0
    mismatches = np.flatnonzero(keys[1:] != keys[:-1])
    lcp[mismatches + 1] = _common_prefix_lengths(
        ranks, positions[mismatches], positions[mismatches + 1]
    )
    return SuffixArray(positions, lcp)


def _extend_prefix_keys(
    rank: np.ndarray, length: int, depth: int
) -> tuple[np.ndarray, int]:
    """Return sort keys for a longer prefix than ``rank`` covers, and that prefix's length, capped at ``depth``.

    Each key packs two ranks, or more if they fit in a 64-bit word alongside a position, to reduce sort passes.
    """
    base = int(rank.max()) + 1
    key_limit = 1 << (63 - len(rank).bit_length())
    keys = rank.astype(np.int64)
    n_packed = 1
    new_length = length
    while new_length < depth and (n_packed == 1 or base ** (n_packed + 1) <= key_limit):
        step = min(new_length, depth - length)
        keys *= base
        keys[:-step] += rank[step:]
        n_packed, new_length = n_packed + 1, step + length
    return keys, new_length


def _common_prefix_lengths(
    ranks: dict[int, np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes. The two positions in a pair must differ."""
    lcp = np.zeros(len(left), np.int64)
    for length, rank in reversed(ranks.items()):
        matching = np.flatnonzero(rank.take(left + lcp) == rank.take(right + lcp))
        while len(matching):
            lcp[matching] += length
            matching = matching[
                rank.take(left[matching] + lcp[matching])
                == rank.take(right[matching] + lcp[matching])
            ]
    return lcp


def _sorted_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Packing both into one word is several times faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def longest_previous_factors(
    suffix_array: SuffixArray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, or 0 if below ``min_length``.

    The longest earlier match is the nearest suffix on either side in sorted order that has a smaller
    position (Crochemore and Ilie, 2008).
    """
    positions, lcp = suffix_array
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def longest_next_factors(suffix_array: SuffixArray, min_length: int = 1) -> np.ndarray:
    """Like ``longest_previous_factors``, but for the longest match at a later position."""
    return longest_previous_factors(
        SuffixArray(-suffix_array.positions, suffix_array.common), min_length
    )


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    neighbour = np.arange(len(positions)) - 1
    match_lengths = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[neighbour[active]] > positions[active]]):
        skipped = neighbour[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        neighbour[active] = neighbour[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths
