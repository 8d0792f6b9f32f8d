"""Vectorised extraction of hashed term features for the text classifiers."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SPACE, SYMBOL, WORD = range(3)
# Language-agnostic stemming: truncate words to this many characters so that inflections share a stem.
STEM_CHARS = 5
HASH_BITS = 48

# Approximate number of characters scanned per block, regardless of text length.
_BLOCK_CHARS = 64 * 1024
_HASH_BASE = 0x9E3779B97F4A7C15


class Terms(NamedTuple):
    """The terms of a block in text order. A term is a run of alphanumeric characters or a run of symbols."""

    text_no: np.ndarray
    hash: np.ndarray
    stem_hash: np.ndarray
    kind: np.ndarray
    length: np.ndarray
    starts_upper: np.ndarray
    ends_upper: np.ndarray


class TermScanner:
    """Splits texts into terms and hashes them case-insensitively. Create one instance per task."""

    def __init__(self) -> None:
        chars = [chr(code) for code in range(2**16)]
        self._kind = np.array([_classify_char(char) for char in chars], np.uint8)
        self._lower = np.array([ord(char.lower()[0]) for char in chars], np.uint64)
        # A block can reach about 2 * _BLOCK_CHARS characters, each taking one or two UTF-16 code units.
        max_code_units = 4 * _BLOCK_CHARS + 8
        self._powers = np.cumprod(np.full(max_code_units, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(max_code_units, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def scan(self, texts: Sequence[str]) -> Iterator[Terms]:
        """Yield the terms of all texts, one block at a time."""
        text_indices, chunks, buffered_chars = [], [], 0
        for text_no, text in enumerate(texts):
            for chunk in _split_text(text):
                text_indices.append(text_no)
                chunks.append(f"{chunk} ".encode("utf-16-le"))
                buffered_chars += len(chunk) + 1
                if buffered_chars >= _BLOCK_CHARS:
                    yield self._scan_block(text_indices, chunks)
                    text_indices, chunks, buffered_chars = [], [], 0
        if chunks:
            yield self._scan_block(text_indices, chunks)

    def _scan_block(self, text_indices: list[int], chunks: list[bytes]) -> Terms:
        code_units = np.frombuffer(b"".join([b" \0", *chunks]), "<u2")
        kinds = self._kind.take(code_units)
        boundaries = np.flatnonzero(kinds[1:] != kinds[:-1])
        is_term = kinds[boundaries[:-1] + 1] != SPACE
        prev_idx = boundaries[:-1][is_term]
        last_idx = boundaries[1:][is_term]

        # Term hashes are differences of polynomial prefix hashes; the inverse power makes them position-independent.
        prefix_hashes = np.cumsum(
            self._lower.take(code_units) * self._powers[: len(code_units)]
        )
        start_hashes = prefix_hashes[prev_idx]
        inverse_powers = self._inverse_powers[prev_idx]

        def compute_hashes(end_idx: np.ndarray) -> np.ndarray:
            value = (prefix_hashes[end_idx] - start_hashes) * inverse_powers
            return (
                (value ^ value >> np.uint64(32)) * np.uint64(_HASH_BASE)
                >> np.uint64(64 - HASH_BITS)
            ).view(np.int64)

        chunk_ends = np.searchsorted(
            last_idx, np.cumsum([len(chunk) // 2 for chunk in chunks])
        )
        first_units = code_units[prev_idx + 1]
        last_units = code_units[last_idx]
        return Terms(
            np.repeat(text_indices, np.diff(chunk_ends, prepend=0)),
            compute_hashes(last_idx),
            compute_hashes(np.minimum(last_idx, prev_idx + STEM_CHARS)),
            kinds[last_idx],
            last_idx - prev_idx,
            self._lower[first_units] != first_units,
            self._lower[last_units] != last_units,
        )


def add_counts(counts: np.ndarray, text_no: np.ndarray, feature: np.ndarray) -> None:
    """Increment ``counts[text_no, feature]`` in place for each pair. ``text_no`` must be sorted ascending."""
    if len(text_no):
        rows = counts[text_no[0] : text_no[-1] + 1]
        flat_indices = (text_no - text_no[0]) * counts.shape[1] + feature
        rows += np.bincount(flat_indices, minlength=rows.size).reshape(rows.shape)


def _classify_char(char: str) -> int:
    return (
        SPACE
        if char.isspace()
        else WORD if unicodedata.category(char)[0] in "LMN" else SYMBOL
    )


def _split_text(text: str) -> Iterator[str]:
    """Yield chunks of at most ``_BLOCK_CHARS`` characters, splitting at a space where possible."""
    start = 0
    while len(text) - start > _BLOCK_CHARS:
        end = text.rfind(" ", start, start + _BLOCK_CHARS) + 1 or start + _BLOCK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
