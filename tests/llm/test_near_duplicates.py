"""Tests for SimHash near-duplicate grouping against an all-pairs fingerprint comparison."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from marketflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    popcount_embedding,
    shingle_simhash,
    find_spanning_edges,
)
from marketflow.llm.pigeonhole import choose_block_combinations, to_signed_int64
from tests.builders import sort_rows, rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_clustered_codes,
    distance,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "ÉA b", "a b c\x0bd\x1ce", "a b c a b c", prose(1, 200)],
)
def test_simhash_matches_reference(text):
    assert shingle_simhash(text.encode()) == compute_reference_simhash(text)


def test_simhash_does_not_truncate_long_text():
    text = prose(2, 45_000)
    assert shingle_simhash(text.encode()) == compute_reference_simhash(text)


@pytest.mark.parametrize("count", [10, 10**6, 10**10])
def test_block_combinations_tolerate_three_differing_segments(count):
    segment_sets = [
        {segment for block in blocks for segment in block}
        for blocks in choose_block_combinations(32, 3, count, 0.375, 256)
    ]
    rng = random.Random(3)
    for differing in (rng.sample(range(32), 3) for _ in range(500)):
        assert any(segments.isdisjoint(differing) for segments in segment_sets)


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    codes_df = table(
        spark, "code bigint", [(code,) for code in make_clustered_codes(4, 30)]
    )
    embeddings = rows(codes_df, "code", popcount_embedding(F.col("code"), 8))
    for (a, embedding_a), (b, embedding_b) in zip(embeddings, embeddings[1:]):
        manhattan = sum(
            abs((a >> shift & 255).bit_count() - (b >> shift & 255).bit_count())
            for shift in range(0, 64, 8)
        )
        assert distance(embedding_a, embedding_b) == manhattan <= distance(a, b)


@pytest.mark.parametrize(
    ("radius", "segment_bits", "tile_points"),
    [(3, 2, 1024), (3, 2, 5), (4, 8, 20), (0, 4, 9)],
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, radius, segment_bits, tile_points
):
    codes = make_clustered_codes(5)
    fingerprints_df = table(spark, "fingerprint bigint", [(code,) for code in codes])
    spanning_edges = rows(
        find_spanning_edges(fingerprints_df, radius, segment_bits, tile_points)
    )
    all_edges = [(a, b) for a in codes for b in codes if distance(a, b) <= radius]
    assert find_connected_components(
        codes, spanning_edges
    ) == find_connected_components(codes, all_edges)


@pytest.fixture(scope="module")
def docs():
    base_text = prose(6, 600)
    variants = [(10 + n, f"{base_text} {prose(n, n)}") for n in range(12)]
    edge_cases = [
        (1, None),
        (2, ""),
        (None, prose(7, 30)),
        (None, base_text),
        (3, prose(8, 30)),
        (3, prose(8, 30)),
        (3, "other"),
    ]
    return [*variants, *edge_cases, *((100 + n, prose(9, 40)) for n in range(50))]


def test_component_id_is_min_doc_id_in_group(spark, docs):
    fingerprints = [compute_reference_simhash(text or "") for _, text in docs]
    components = find_connected_components(
        fingerprints,
        [(a, b) for a in fingerprints for b in fingerprints if distance(a, b) <= 3],
    )

    def get_min_doc_id(code):
        return min(
            (
                doc_id
                for (doc_id, _), doc_code in zip(docs, fingerprints)
                if doc_id and components[doc_code] == components[code]
            ),
            default=None,
        )

    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, docs), "fingerprint", "group")
    )
    expected = [
        (doc_id, code, get_min_doc_id(code))
        for (doc_id, _), code in zip(docs, fingerprints)
    ]
    assert rows(groups_df, "doc_id", "fingerprint", "component_id") == sort_rows(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark, docs):
    input_df = with_conflicting_columns(
        make_documents_df(spark, [docs[0], docs[1], *docs[12:]])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (3,), (10,), (100,)]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_deduplication_handles_empty_input(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []
