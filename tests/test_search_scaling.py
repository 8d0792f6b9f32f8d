"""Search cost scales with the sum of catalog size and query count, not their product."""

import math

import pytest

from marketflow.jobs.client_requests import answer_searches, search_catalog
from tests.builders import make_catalog_df, get_max_output_rows, make_searches_df, table

# Each query term occurs in about 100 documents, but only the last document contains both terms of a query.
TEXTS = [
    f"{prefix}{i % 10} only{prefix}{i}" for prefix in "ab" for i in range(1000)
] + ["a0 b0"]
QUERIES = [f"a{i} b{j}" for i in range(10) for j in range(10)]
BOTH_TERMS_ENTRY_NO = len(TEXTS) - 1


def make_catalog_with_field(spark, field):
    return make_catalog_df(
        spark,
        [{"entry_no": entry_no, field: text} for entry_no, text in enumerate(TEXTS)],
    )


def assert_found_without_listing_all_matches(hits_df):
    assert get_max_output_rows(hits_df) < 2 * len(TEXTS)
    hits = hits_df.collect()
    assert len(hits) == 10 * len(QUERIES)
    assert [hit.entry_no for hit in hits if (hit.request_id, hit.rank) == (0, 1)] == [
        BOTH_TERMS_ENTRY_NO
    ]


def test_name_search_prunes_single_term_matches(spark):
    assert_found_without_listing_all_matches(
        search_catalog(
            make_catalog_with_field(spark, "name"), make_searches_df(spark, QUERIES)
        )
    )


def test_description_search_prunes_single_term_matches(spark, output):
    hits_df = answer_searches(
        make_catalog_with_field(spark, "description"),
        make_searches_df(spark, QUERIES),
        output,
    )
    assert_found_without_listing_all_matches(hits_df)
