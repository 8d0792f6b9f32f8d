"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketflow.llm.documents import sanitize_text

TOKEN_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "piece int, start long, length long, ids binary"
_PIECES_ARROW_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_CHUNK_CHARS = 256 * 1024
_MINIBATCH_CHARS = 4 * 1024 * 1024
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256
_PUNCTUATION = "!#$%&)*,.:;?"
# Normalisation can decompose a letter, leaving an accent that merges with the trailing punctuation.
# Only match final letters that it leaves unchanged.
_WORD_PUNCTUATION_PATTERN = rf"^(\pL*[a-zß-öø-ÿα-ωа-я])([{_PUNCTUATION}]+)$"
# A text before and after the word encoder's preprocessing. A compatible tokenizer gives both the same ids.
_PROBE_TEXTS = f"Some\n Words{_PUNCTUATION}", f"some words {_PUNCTUATION}"
_ASCII_SPACE = re.compile(r"[\x20\x09-\x0D]")


def tokenize_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded without added special tokens and terminated with ``end_id``. Only documents
    longer than ``max_tokens`` are split, into full-length pieces plus a remainder.

    ``by_word`` encodes each distinct word once, giving the same result at a fraction of the cost. It
    requires a tokenizer that ignores case and whitespace, splits off punctuation and uses an end-of-word suffix.

    Null or empty text produces one piece containing only ``end_id``; long texts are not truncated.
    Duplicate rows and null ids are processed like any other row. Other columns are ignored, and empty
    input gives empty output.
    """
    if max_tokens < 1:
        raise ValueError("A piece holds at least one token.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _supports_word_encoding(Tokenizer.from_str(definition)):
        raise ValueError(
            f"{tokenizer_path} keeps case or spaces, or does not mark word ends. Leave by_word off."
        )
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(definition)
    tokenize = partial(
        _tokenize_batches,
        definition=broadcast_definition,
        end_id=end_id,
        max_tokens=max_tokens,
        by_word=by_word,
    )
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize, f"doc_id {dict(texts_df.dtypes)['doc_id']}, {_PIECES_SCHEMA}"
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast[str],
    end_id: int,
    max_tokens: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _CachedWordEncoder(tokenizer).encode
        if by_word
        else partial(_encode_texts, tokenizer)
    )
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()
    itemsize = TOKEN_DTYPE.itemsize
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for batch_slice in _iter_minibatch_slices(sizes):
            minibatch = batch[batch_slice]
            row_indices, pieces = [], []
            for row, ids in enumerate(encode(minibatch["text"].to_pylist())):
                ids += end_token
                for piece_no, start in enumerate(
                    range(0, len(ids) // itemsize, max_tokens)
                ):
                    piece = ids[start * itemsize : (start + max_tokens) * itemsize]
                    row_indices.append(row)
                    pieces.append((piece_no, start, len(piece) // itemsize, piece))
            pieces_batch = pa.record_batch(list(zip(*pieces)), _PIECES_ARROW_SCHEMA)
            yield pieces_batch.add_column(
                0, "doc_id", minibatch["doc_id"].take(row_indices)
            )


def _iter_minibatch_slices(sizes: Iterable[int]) -> Iterator[slice]:
    """Yield consecutive slices, ending each once its total size reaches ``_MINIBATCH_CHARS``."""
    start = end = total_size = 0
    for end, size in enumerate(sizes, 1):
        total_size += int(size)
        if total_size >= _MINIBATCH_CHARS:
            yield slice(start, end)
            start, total_size = end, 0
    if start < end:
        yield slice(start, end)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    return bool(suffix) and np.array_equal(
        *(_encode_text(tokenizer, text) for text in _PROBE_TEXTS)
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [_encode_text(tokenizer, text).tobytes() for text in texts]


class _CachedWordEncoder:
    """Encodes texts word by word, using a bounded cache of token ids per word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the token ids of each text."""
        row_indices, chunks = zip(
            *(
                (row, chunk)
                for row, text in enumerate(texts)
                for chunk in _iter_text_chunks(text)
            )
        )
        encoded_chunks: list[list[bytes]] = [[] for _ in texts]
        for batch_slice in _iter_minibatch_slices(map(len, chunks)):
            ids = _encode_by_word(
                pa.array(chunks[batch_slice], pa.string()), self._simplified
            )
            for row, chunk_ids in zip(row_indices[batch_slice], ids.to_pylist()):
                encoded_chunks[row].append(chunk_ids)
        return [b"".join(row_chunks) for row_chunks in encoded_chunks]

    def _simplified(self, words: pa.Array) -> pa.Array:
        """Lowercase alphabetic words and split off trailing punctuation to reduce cardinality, then encode them."""
        lowercased = pc.if_else(
            pc.utf8_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION)),
            pc.ascii_lower(words),
            words,
        )
        normalised = pc.replace_substring_regex(
            lowercased, _WORD_PUNCTUATION_PATTERN, r"\1 \2"
        )
        return _encode_by_word(normalised, self._remembering)

    def _remembering(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words)
        new_words = words.filter(cache_indices.is_null())
        is_alpha = pc.utf8_is_alpha(new_words)
        new_ids = pc.replace_with_mask(
            pa.nulls(len(new_words), pa.binary()),
            is_alpha,
            self._together(new_words.filter(is_alpha)),
        )
        new_ids = pc.replace_with_mask(
            new_ids,
            pc.invert(is_alpha),
            self._singly(new_words.filter(pc.invert(is_alpha))),
        )
        ids = pc.replace_with_mask(
            self._word_ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        # Frequent words tend to appear early, so the cache needs no eviction once it is full.
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._word_ids = map(
                pa.concat_arrays, ([self._words, new_words], [self._word_ids, new_ids])
            )
        return ids

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in batches, then split the ids at the end-of-word tokens."""
        results = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = _encode_text(
                self._tokenizer, " ".join(batch.to_numpy(zero_copy_only=False))
            )
            offsets = (
                np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(np.int32)
                * TOKEN_DTYPE.itemsize
            )
            if len(offsets) == len(batch) + 1:
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                results.append(pa.Array.from_buffers(pa.binary(), len(batch), buffers))
            else:
                results.append(self._singly(batch))
        return pa.concat_arrays(results)

    def _singly(self, words: pa.Array) -> pa.Array:
        return pa.array(_encode_texts(self._tokenizer, words.to_pylist()), pa.binary())


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode`` to the distinct words across all texts, then concatenate the ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            word_lists.offsets,
            encode(dict_encoded.dictionary).take(dict_encoded.indices),
        ),
        b"",
    )


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield one or more chunks of the text, splitting only at whitespace."""
    start = 0
    while match := _ASCII_SPACE.search(text, start + _CHUNK_CHARS):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]
