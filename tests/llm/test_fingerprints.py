"""Tests for weighted SimHash and Hamming radius search against per-term and all-pairs reference implementations."""

import pytest
import regex
import xxhash

from marketflow.llm.fingerprints import (
    count_neighbours,
    fingerprint_texts,
    hamming_similarity,
    find_neighbour_pairs,
)
from marketflow.llm.pigeonhole import to_signed_int64
from tests.builders import get_final_plan, sort_rows, rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_clustered_codes,
    distance,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]{1,32}", (text or "").lower())
    terms = [" ".join(words[start : start + 2]).encode() for start in range(len(words))]
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term, 42), min(len(term), 24)) for term in terms
    ]
    bit_sums = [
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_for_every_row(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Word"),
        (4, "word, again"),
        (4, "word, again"),
        (None, "x" * 100),
    ]
    docs += [(5, prose(1, 50)), (6, prose(2, 20_000))]
    fingerprints_df = fingerprint_texts(
        with_conflicting_columns(
            make_documents_df(spark, docs), "fingerprint", "term", "hash"
        )
    )
    assert rows(fingerprints_df) == sort_rows(
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in docs
    )
    assert "Python" not in get_final_plan(fingerprints_df)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    words = prose(3, 2000).split()
    texts = [
        " ".join(words[:prefix_len] + prose(4, 2000 - prefix_len).split())
        for prefix_len in (2000, 1950, 1400, 0)
    ]
    codes = [
        code
        for _, code in rows(
            fingerprint_texts(make_documents_df(spark, enumerate(texts)))
        )
    ]
    pairs_df = table(
        spark,
        "n int, a bigint, b bigint",
        [(n, codes[0], code) for n, code in enumerate(codes)],
    )
    identical, near_duplicate, related, unrelated = (
        value for _, value in rows(pairs_df, "n", hamming_similarity("a", "b"))
    )
    assert 1 == identical > near_duplicate > related > 0.65 > unrelated


@pytest.mark.parametrize(("radius", "page_size"), [(3, 512), (5, 4), (0, 512)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, page_size):
    codes = make_clustered_codes(5)
    fingerprints_df = table(
        spark, "fingerprint bigint", [(code,) for code in [*codes, *codes[:9], None]]
    )
    expected = [
        (a, b, distance(a, b))
        for a in codes
        for b in codes
        if a < b and distance(a, b) <= radius
    ]
    assert rows(find_neighbour_pairs(fingerprints_df, radius, page_size)) == expected


def test_neighbour_counts_include_duplicates(spark):
    codes = make_clustered_codes(6, 150) + [0] * 70
    fingerprints_df = with_conflicting_columns(
        table(spark, "fingerprint bigint", [(code,) for code in [*codes, None]]),
        "n_neighbours",
    )
    counts_df = count_neighbours(fingerprints_df, page_size=8)
    expected = [(a, sum(distance(a, b) <= 3 for b in codes) - 1) for a in codes]
    assert rows(counts_df, "fingerprint", "n_neighbours") == sort_rows(
        [*expected, (None, None)]
    )
    assert_conflicting_columns_preserved(counts_df)


def test_empty_input_returns_no_fingerprints(spark):
    assert rows(count_neighbours(fingerprint_texts(make_documents_df(spark, [])))) == []
