"""Encode text as one fixed-width hash code per word, so that a search for repeated bytes finds repeated words.

Words are split on whitespace and compared without leading or trailing punctuation. Tokenization is vectorized
over the raw bytes of many texts, which avoids per-word Python objects and preserves offsets in invalid UTF-8.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from marketflow.llm.batches import run_starts

CODE_BYTES = 4

# Texts are processed in groups of about this many bytes, sized to fit in the CPU cache.
_GROUP_BYTES = 128 * 1024

_LETTER, _SPACE, _PUNCTUATION, _LEAD = range(4)
# The ideographic space (U+3000) is the highest whitespace code point in Unicode.
_CHAR_KINDS = {
    space.encode(): _SPACE
    for space in map(chr, range(ord("\u3000") + 1))
    if space.isspace()
}
_CHAR_KINDS |= {
    mark.encode(): _PUNCTUATION for mark in string.punctuation + "«»‹›„“”‚‘’…–—¿¡"
}
# Multibyte characters are only checked at positions where their lead byte occurs.
_MULTIBYTE_CHARS = [character for character in _CHAR_KINDS if len(character) > 1]
_FIRST_BYTE_KINDS = {
    character[0]: _LEAD if character in _MULTIBYTE_CHARS else kind
    for character, kind in _CHAR_KINDS.items()
}
_BYTE_KINDS = bytes(_FIRST_BYTE_KINDS.get(byte, _LETTER) for byte in range(256))

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def word_codes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the concatenated word codes of each UTF-8 text."""
    for data, offsets in _iter_text_groups(texts):
        kinds = _classify_bytes(data)
        starts, ends = _find_true_runs(kinds != _SPACE)
        codes = _hash_byte_ranges(data, *_strip_punctuation(kinds, starts, ends))
        for first_word, end_word in pairwise(np.searchsorted(starts, offsets).tolist()):
            yield codes[first_word:end_word].tobytes()


def word_spans_to_byte_spans(
    texts: pa.Array, word_spans: list[list[dict]]
) -> Iterator[list[dict]]:
    """Convert each text's word index spans to ``[start, end)`` byte ranges."""
    spans_iter = iter(word_spans)
    for data, offsets in _iter_text_groups(texts):
        starts, ends = _find_true_runs(_classify_bytes(data) != _SPACE)
        for offset, first_word, spans in zip(
            offsets[:-1], np.searchsorted(starts, offsets), spans_iter
        ):
            bounds = (
                (starts[first_word + span["start"]], ends[first_word + span["end"] - 1])
                for span in spans
            )
            yield [
                {"start": int(start - offset), "end": int(end - offset)}
                for start, end in bounds
            ]


def _iter_text_groups(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield buffers of whole texts surrounded by spaces, with each text's start offset plus a final sentinel offset."""
    group, group_bytes = [], 0
    for count, text in enumerate(texts, 1):
        group.append(text.as_py())
        group_bytes += len(group[-1])
        if group_bytes >= _GROUP_BYTES or count == len(texts):
            # Pad the buffer so that an eight-byte read from any position in a text stays in bounds.
            yield b" ".join([b"", *group, b" " * 8]), np.cumsum(
                [1, *(len(data) + 1 for data in group)]
            )
            group, group_bytes = [], 0


def _read_uint64(data: bytes, offsets: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)[offsets]


def _classify_bytes(data: bytes) -> np.ndarray:
    """Classify each byte as letter, space or punctuation, according to the character it belongs to."""
    kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8).copy()
    lead_offsets = np.flatnonzero(kinds == _LEAD)
    kinds[lead_offsets], candidates = _LETTER, _read_uint64(data, lead_offsets)
    for character in _MULTIBYTE_CHARS:
        match_offsets = lead_offsets[
            candidates & _BYTE_MASKS[len(character)]
            == int.from_bytes(character, "little")
        ]
        if len(match_offsets):
            kinds[match_offsets[:, None] + np.arange(len(character))] = _CHAR_KINDS[
                character
            ]
    return kinds


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values. The first and last values must be false."""
    boundaries = run_starts(mask)
    return boundaries[1::2], boundaries[2::2]


def _strip_punctuation(
    kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each word's bounds to its first and last letter. Words without letters are left unchanged."""
    to_trim = np.flatnonzero(
        (kinds.take(starts) == _PUNCTUATION) | (kinds.take(ends - 1) == _PUNCTUATION)
    )
    letter_starts, letter_ends = _find_true_runs(kinds == _LETTER)
    lo = np.searchsorted(letter_starts, starts[to_trim])
    hi = np.searchsorted(letter_starts, ends[to_trim])
    starts = starts.copy()
    ends = ends.copy()
    has_letter = lo < hi
    starts[to_trim[has_letter]], ends[to_trim[has_letter]] = (
        letter_starts[lo[has_letter]],
        letter_ends[hi[has_letter] - 1],
    )
    return starts, ends


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range to 32 bits by summing its eight-byte blocks, each mixed with its distance from the end."""
    block_counts = (ends - starts + 7) >> 3
    block_ends = np.cumsum(block_counts)
    range_ids = np.repeat(np.arange(len(block_counts)), block_counts)
    offsets = (starts - ((block_ends - block_counts) << 3)).take(range_ids) + np.arange(
        0, 8 * len(range_ids), 8
    )
    remaining_bytes = ends.take(range_ids) - offsets
    blocks = _read_uint64(data, offsets) & _BYTE_MASKS.take(
        remaining_bytes, mode="clip"
    )
    prefix_sums = np.cumsum(
        _splitmix64_finalize(
            blocks ^ _splitmix64_finalize(remaining_bytes.view(np.uint64))
        )
    )
    return np.diff(prefix_sums.take(block_ends - 1), prepend=np.uint64(0)).astype("<u4")


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
