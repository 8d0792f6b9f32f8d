"""Consumers of the items topic that keep only the latest version of each product.

Selecting the latest version is idempotent and order-independent, so these jobs need no ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.catalog import get_product_versions
from marketflow.operators.moderation import filter_allowed
from marketflow.operators.records import (
    RECORD_ORDER,
    filter_malformed,
    validate_records,
    parse_valid_bodies,
)
from marketflow.operators.search import PAGE_SIZE, filter_search_requests
from marketflow.operators.search_index import PRODUCT_FIELDS, Boosts
from marketflow.schemas import ITEMS
from marketflow.sources.layouts import by_key, by_record_day
from marketflow.sources.ledgers import Ledger
from marketflow.sources.reductions import MergeSpec, latest_revision_by_key
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.streaming.base import StreamJob
from marketflow.streaming.postings import StoredIndex
from marketflow.workspace import materialize

# Keep each product's latest version in full, with the earliest ``first_seen`` across all its versions.
LATEST_VERSION = MergeSpec(["product_id"], {"first_seen": "min"}, order=RECORD_ORDER)


class CurrentCatalog(StreamJob):
    """Maintains the products table. A late-arriving older record never overwrites a newer one."""

    reduction = LATEST_VERSION

    def __init__(
        self, spark: SparkSession, output: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, output, [ITEMS.topic])
        self.products = StoredTable(
            spark, f"{output}/products", by_key("product_id", buckets), self.reduction
        )
        self.quarantine = Ledger(spark, f"{output}/quarantine", by_record_day())

    def apply(self, batch_df: DataFrame, load_id: LoadId | None = None) -> None:
        records_df = materialize(validate_records(batch_df, ITEMS))
        self.quarantine.append(
            self.quarantine.unseen(filter_malformed(records_df)), load_id
        )
        self.merge(get_product_versions(parse_valid_bodies(records_df, ITEMS)), load_id)

    def merge(self, versions_df: DataFrame, load_id: LoadId | None) -> None:
        """Upsert product versions into the stored table."""
        self.products.merge(versions_df, load_id)


class CurrentSearchIndex(CurrentCatalog):
    """Maintains a search index over the latest version of each unblocked product.

    Only products whose version changed are re-tokenised. Every load also applies the stop list to
    the stored products, so the index always matches a full rebuild from all records so far.
    """

    reduction = latest_revision_by_key("product_id")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_list: Callable[[], DataFrame],
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, output, buckets)
        self._stop_list = stop_list
        self._index = StoredIndex(self.products, output, "product_id")
        self.postings = self._index.postings

    def merge(self, versions_df: DataFrame, load_id: LoadId | None) -> None:
        self._index.catch_up()
        if self.products.has(load_id):
            return
        stop_list_df = self._stop_list().select("product_id")
        existing_df = None
        if self.products.exists():
            versions_df = materialize(LATEST_VERSION.apply(versions_df))
            existing_df = materialize(
                self.products.read(
                    keys=versions_df.select("product_id").union(stop_list_df)
                )
            )
            versions_df = versions_df.unionByName(existing_df)
        self.products.revise(
            existing_df,
            filter_allowed(LATEST_VERSION.apply(versions_df), stop_list_df),
            load_id,
        )
        self._index.catch_up()

    def search(
        self,
        requests_df: DataFrame,
        page_size: int = PAGE_SIZE,
        boosts: Boosts = PRODUCT_FIELDS,
    ) -> DataFrame:
        """Return the top-ranked current products for each search request, without duplicates."""
        return self._index.search(
            filter_search_requests(requests_df), page_size, boosts
        )

    def purge(self) -> None:
        """Remove the products that were blocked since the last load, without waiting for the next."""
        self._index.withdraw(self._stop_list().select("product_id"))
