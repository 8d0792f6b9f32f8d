"""Tests for answering a batch of requests that contains duplicate queries."""

from marketflow.jobs.client_requests import search_catalog
from marketflow.sources.stored import LoadId
from marketflow.streaming.documents import SearchableItems, SearchableOffers
from marketflow.streaming.requests import RequestAnswers
from tests.builders import make_catalog_df, rows, make_searches_df


def test_requests_with_same_terms_are_deduplicated_before_search(
    spark, output, monkeypatch
):
    catalog_df = make_catalog_df(spark, [{"product_id": "a", "name": "red lamp"}])
    request_counts = []

    def fake_search(index, requests_df, **kwargs):
        request_counts.append(requests_df.count())
        queries_df = (
            requests_df
            if "query" in requests_df.columns
            else requests_df.withColumnRenamed("user_id", "query")
        )
        return search_catalog(catalog_df, queries_df, **kwargs)

    monkeypatch.setattr(SearchableItems, "search", fake_search)
    monkeypatch.setattr(SearchableOffers, "match", fake_search)
    job = RequestAnswers(spark, output, f"{output}/items", f"{output}/offers")
    job.apply(
        make_searches_df(spark, ["lamp", " LAMP!", None, "?"] * 5), LoadId("client")
    )
    assert sorted(request_counts) == [0, 2, 2]
    assert rows(job.answers.read(), "request_id", "kind", "product_ids") == [
        (request_id, kind, ["a"] if request_id % 4 < 2 else [])
        for request_id in range(20)
        for kind in ("name", "search")
    ]
