"""Ranked batch search over a table of requests, with exact BM25 scores and exact hit counts.

Joining every request to every document that shares a term with it would scale as requests times
documents. Queries are therefore deduplicated, then evaluated by ``search_ranking`` and ``search_counts``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.text import term_counts, tokens
from marketflow.operators.search_counts import count_matches
from marketflow.operators.search_index import (
    PRODUCT_FIELDS,
    build_postings,
    field_sizes,
)
from marketflow.operators.search_ranking import (
    best_by_name_boost,
    best_matches,
    weigh_terms,
)
from marketflow.workspace import materialize

PAGE_SIZE = 10


def filter_search_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose command is ``search``."""
    return requests.filter(F.col("command") == "search")


def format_hit() -> Column:
    """Format a product hit for display as ``category -> name``."""
    return F.concat(
        F.coalesce("category", F.lit("")), F.lit(" -> "), F.coalesce("name", F.lit(""))
    )


class SearchIndex:
    """An inverted index for batches of requests (request_id, query), with documents identified by ``key``.

    A document's score is the maximum of its field scores, each multiplied by the field's boost. Pass the
    corpus's ``field_sizes`` as ``field_stats`` if the postings cover only some of its terms.
    """

    def __init__(
        self,
        postings: DataFrame,
        key: str,
        boosts: Mapping[str, float] = PRODUCT_FIELDS,
        field_stats: DataFrame | None = None,
    ) -> None:
        self.postings = postings.filter(F.col("field").isin(list(boosts)))
        self.key = key
        self.boosts = boosts
        self.sizes = (
            field_sizes(self.postings, key) if field_stats is None else field_stats
        )

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        key: str,
        boosts: Mapping[str, float] = PRODUCT_FIELDS,
    ) -> SearchIndex:
        """Build an index over the document fields listed in ``boosts``."""
        return cls(materialize(build_postings(documents, key, boosts)), key, boosts)

    def search(
        self,
        requests: DataFrame,
        documents: DataFrame,
        size: int = PAGE_SIZE,
        name_boosts: Collection[float] = (),
    ) -> DataFrame:
        """Return each request's top ``documents`` with ``request_id``, ``rank`` and ``score``. Ties go to the lower key.

        If given, ``name_boosts`` override the index's name boost, producing one page per ``name_boost``.
        """
        normalized_requests_df, queries_df, terms_df = _deduplicate_queries(requests)
        top_hits_df = (
            self._best_by_name_boost(terms_df, size, name_boosts)
            if name_boosts
            else self._best(terms_df, size)
        )
        # Use sort-merge joins: requests and documents look small compressed, but a broadcast would expand them for every task.
        results_df = top_hits_df.join(queries_df.hint("merge"), "query_id").join(
            documents.hint("merge"), self.key
        )
        return normalized_requests_df.join(results_df.hint("merge"), "words").drop(
            "words", "query_id"
        )

    def summarize(self, requests: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
        """Return the total hit count, returned hit count and maximum score for every request."""
        normalized_requests_df, queries_df, terms_df = _deduplicate_queries(requests)
        hit_counts_df = count_matches(self.postings, terms_df, self.key)
        query_stats_df = hit_counts_df.join(
            self._best(terms_df, size=1), "query_id"
        ).join(queries_df, "query_id")
        total_hits = F.coalesce("total_hits", F.lit(0))
        return normalized_requests_df.join(query_stats_df, "words", "left").select(
            "request_id",
            total_hits.alias("total_hits"),
            F.least(total_hits, F.lit(size)).cast("int").alias("returned"),
            F.col("score").alias("max_score"),
        )

    def _best(self, terms: DataFrame, size: int) -> DataFrame:
        term_weights = weigh_terms(
            self.postings, self.key, terms, self.sizes, self.boosts, size
        )
        return best_matches(term_weights, terms, self.key, size)

    def _best_by_name_boost(
        self, terms: DataFrame, size: int, name_boosts: Collection[float]
    ) -> DataFrame:
        min_boosts = {**self.boosts, "name": min(name_boosts)}
        term_weights = weigh_terms(
            self.postings, self.key, terms, self.sizes, min_boosts, size
        )
        return best_by_name_boost(term_weights, terms, self.key, size, name_boosts)


def _deduplicate_queries(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return requests normalized to sorted ``words``, distinct queries with a ``query_id``, and each query's terms."""
    normalized_query = F.array_join(F.sort_array(tokens(F.col("query"))), " ")
    normalized_requests_df = requests.select(
        "request_id", normalized_query.alias("words")
    )
    queries_df = materialize(
        normalized_requests_df.groupBy("words").agg(
            F.min("request_id").alias("query_id")
        )
    )
    terms = F.inline(term_counts(F.split("words", " "))).alias("term", "repeats")
    return (
        normalized_requests_df,
        queries_df,
        queries_df.filter(F.col("words") != "").select("query_id", terms),
    )
