"""A persistent inverted index kept in sync with a document table, so no indexing happens at query time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.search import PAGE_SIZE, SearchIndex
from marketflow.operators.search_index import (
    PRODUCT_FIELDS,
    Boosts,
    build_postings,
    distinct_words,
    document_sizes,
)
from marketflow.sources.layouts import by_key
from marketflow.sources.reductions import latest_revision_by_key, sum_by_key
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.workspace import materialize


class StoredIndex:
    """Stores postings and field sizes for ``documents``. ``key`` identifies a document and breaks score ties.

    Postings are bucketed by term, so a search reads only its terms' buckets. Call ``catch_up`` before
    and after each change to the documents; the first call completes any interrupted update.
    """

    def __init__(
        self,
        documents: StoredTable,
        output: str,
        key: str,
        fields: Boosts = PRODUCT_FIELDS,
    ) -> None:
        self._documents = documents
        self._key = key
        self._fields = fields
        spark = documents.spark
        size_reduction = sum_by_key(["field"], "doc_count", "token_count")
        self.postings = StoredTable(
            spark,
            f"{output}/postings",
            by_key("term"),
            latest_revision_by_key("field", "term", key),
        )
        self.sizes = StoredTable(
            spark, f"{output}/field-sizes", reduction=size_reduction
        )

    def catch_up(self) -> None:
        """Apply the latest load's removed and added documents to the index, unless already applied."""
        load = LoadId("documents", self._documents.latest_load())
        if not self._documents.exists() or self.sizes.has(load):
            return
        removed_docs, added_docs = (
            self._documents.latest_change()
            if self.sizes.exists()
            else (None, self._documents.read())
        )
        stale_postings = None
        size_deltas = document_sizes(added_docs, self._fields)
        if removed_docs is not None and not removed_docs.isEmpty():
            stale_postings = build_postings(removed_docs, self._key, self._fields)
            decrements = document_sizes(removed_docs, self._fields).select(
                "field", -F.col("doc_count"), -F.col("token_count")
            )
            size_deltas = size_deltas.union(decrements)
        self.postings.revise(
            stale_postings, build_postings(added_docs, self._key, self._fields), load
        )
        self.sizes.merge(size_deltas, load)

    def withdraw(self, keys: DataFrame) -> None:
        """Delete documents matching ``keys`` from their ``latest_revision_by_key`` table and from the index."""
        self.catch_up()
        if (
            self._documents.exists()
            and not (
                docs_to_delete := materialize(self._documents.read(keys=keys))
            ).isEmpty()
        ):
            self._documents.revise(docs_to_delete, docs_to_delete.limit(0))
            self.catch_up()

    def search(
        self,
        requests: DataFrame,
        page_size: int = PAGE_SIZE,
        boosts: Boosts | None = None,
    ) -> DataFrame:
        """Return the top documents for each ``query``, searching the fields in ``boosts`` (all by default)."""
        buckets = self.postings.parts_of(
            requests.select(F.explode(distinct_words(["query"])).alias("term"))
        )
        sizes = self.sizes.read().filter(F.col("doc_count") > 0)
        index = SearchIndex(
            self.postings.read(buckets), self._key, boosts or self._fields, sizes
        )
        return index.search(requests, self._documents.read(), page_size)
