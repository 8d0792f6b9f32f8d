"""Tests for tokenization against direct tokenizer output, and for sequence packing invariants."""

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketflow.llm.packing import assemble_sequences, pack_lengths, pack_pieces
from marketflow.llm.tokenizing import TOKEN_DTYPE, tokenize_pieces
from tests.builders import sort_rows, rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_contiguous(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@cache
def fewest_bins_for_large(lengths):
    if not lengths:
        return 0
    first, *rest = lengths
    subproblems = [
        rest,
        *(
            rest[:n] + rest[n + 1 :]
            for n, other in enumerate(rest)
            if first + other <= 30
        ),
    ]
    return 1 + min(fewest_bins_for_large(tuple(remaining)) for remaining in subproblems)


@given(st.lists(st.integers(11, 30), max_size=9))
def test_large_items_are_packed_optimally(lengths):
    assert assert_contiguous(
        zip(*pack_lengths(lengths, 30), lengths), 30
    ) == fewest_bins_for_large(tuple(lengths))


@given(st.lists(st.integers(0, 30), max_size=60))
def test_packing_is_contiguous_with_bounded_bin_count(lengths):
    assert (
        assert_contiguous(zip(*pack_lengths(lengths, 30), lengths), 30)
        <= 2 * sum(lengths) / 30 + 1
    )


def test_small_items_are_packed_by_best_fit():
    assert pack_lengths([9, 7, 5, 8, 3, 4, 1], 12) == (
        [0, 2, 2, 1, 0, 1, 3],
        [0, 0, 7, 0, 9, 8, 0],
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_encoding(spark, name, by_word):
    edge_case_text = " It's ΟΔΟΣ é ́x\x1c\x85y\t'll 12,5 <|endoftext|> <|EndOfText|> İz, x's! (a). É?! 🙂\x00 \n"
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, edge_case_text),
        (4, "a " * 99),
        (4, "a " * 99),
        (5, "a " * 100),
    ]
    docs += [(6, prose(1, 50_000))]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        pieces = np.split(ids, range(100, len(ids), 100))
        expected += [
            (doc_id, n, 100 * n, len(piece), piece.tobytes())
            for n, piece in enumerate(pieces)
        ]
    input_df = with_conflicting_columns(make_documents_df(spark, docs), "ids", "length")
    assert rows(
        tokenize_pieces(input_df, get_tokenizer_path(name), 1, 100, by_word)
    ) == sort_rows(expected)


def test_by_word_tokenization_matches_full_text_on_edge_cases(spark):
    rng, alphabet = random.Random(3), [
        *"aAsStT'!.,;#)(1 \n=éİΣßǅ\xa0\x85\u0301\u0338\u0958\u1100\u1161",
        "<|endoftext|>",
    ]
    docs_df = make_documents_df(
        spark, [(n, "".join(rng.choices(alphabet, k=n % 30))) for n in range(5000)]
    )
    by_word_rows, full_text_rows = (
        rows(tokenize_pieces(docs_df, get_tokenizer_path(), 1, 100, by_word))
        for by_word in (True, False)
    )
    assert by_word_rows == full_text_rows


def test_by_word_tokenization_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        tokenize_pieces(
            make_documents_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            100,
            by_word=True,
        )


def test_batched_packing_is_near_optimal(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 512) for _ in range(6000)]
    pieces_df = with_conflicting_columns(
        table(spark, "length int", [(length,) for length in [*lengths, None]]),
        "offset",
        "lot",
        "room",
    )
    packed_df = pack_pieces(pieces_df, capacity=512, lot_pieces=2000)
    placements = rows(packed_df.fillna(0, "length"), "sequence_id", "offset", "length")
    assert len(placements) == 6001
    assert assert_contiguous(placements, 512) <= sum(lengths) / 512 + 4
    assert_conflicting_columns_preserved(packed_df)


def test_pieces_round_trip_through_assembled_sequences(spark):
    docs_df = make_documents_df(spark, [(n, prose(n, 5 * n)) for n in range(12)])
    pieces_df = tokenize_pieces(docs_df, get_tokenizer_path(), 1, 64)
    restored = [
        (
            span.doc_id,
            span.piece,
            ids[4 * span.offset : 4 * (span.offset + span.length)],
        )
        for ids, spans in rows(
            assemble_sequences(pack_pieces(pieces_df, 64)), "ids", "pieces"
        )
        for span in spans
    ]
    assert sorted(restored) == rows(pieces_df, "doc_id", "piece", "ids")


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        rows(
            pack_pieces(
                tokenize_pieces(
                    make_documents_df(spark, []), get_tokenizer_path(), 1, 8
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="from 0 to 8"):
        pack_pieces(table(spark, "length int", [(9,)]), capacity=8)
