"""Jobs that load topics into document tables, one document per offset.

A document's id is its record's position, so the same id always has the same content. An upsert
by id therefore only has to insert the missing ids, and replaying a topic is idempotent.
Tombstones do not delete documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.offers import lookup_offers, filter_offer_requests
from marketflow.operators.records import (
    POSITION_COLUMNS,
    RECORD_ORDER,
    document_id,
    filter_malformed,
    parse_offer_documents,
    origin,
    validate_records,
    parse_valid_bodies,
)
from marketflow.operators.search import PAGE_SIZE, filter_search_requests
from marketflow.operators.search_index import PRODUCT_FIELDS, Boosts
from marketflow.schemas import FILTERED_ITEMS, OFFERS_TOPIC, TopicSchema
from marketflow.sources.layouts import by_record_day
from marketflow.sources.ledgers import Ledger
from marketflow.sources.reductions import MergeSpec, latest_revision_by_key
from marketflow.sources.stored import LoadId
from marketflow.streaming.base import StreamJob
from marketflow.streaming.postings import StoredIndex
from marketflow.workspace import materialize


class DocumentIndex(StreamJob):
    """Indexes a framed topic. ``record_time`` is the record's timestamp and ``source`` is its full body."""

    reduction: MergeSpec | None = None

    def __init__(self, spark: SparkSession, output: str, schema: TopicSchema) -> None:
        super().__init__(spark, output, [schema.topic])
        self.schema = schema
        self.documents = Ledger(
            spark, f"{output}/documents", by_record_day("record_time"), self.reduction
        )
        self.quarantine = Ledger(spark, f"{output}/quarantine", by_record_day())

    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        records_df = materialize(validate_records(batch_df, self.schema))
        self.quarantine.append(
            self.quarantine.unseen(filter_malformed(records_df)), load_id
        )
        source = F.col("body").alias("source")
        parsed_df = parse_valid_bodies(
            records_df,
            self.schema,
            document_id().alias("doc_id"),
            source,
            origin(batch_df).alias("origin"),
        )
        self.documents.append(
            self.documents.unseen(
                parsed_df.withColumnRenamed("record_ts", "record_time")
            ),
            load_id,
        )


class SearchableItems(DocumentIndex):
    """Indexes the filtered topic and maintains postings of its documents to serve searches.

    A document's ``origin`` in the items topic is its key in the postings and the tiebreaker for equal scores.
    """

    reduction = latest_revision_by_key(*POSITION_COLUMNS)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, FILTERED_ITEMS)
        self._index = StoredIndex(self.documents, output, "origin")
        self.postings = self._index.postings

    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        self._index.catch_up()
        super().apply(batch_df, load_id)
        self._index.catch_up()

    def search(
        self,
        requests_df: DataFrame,
        page_size: int = PAGE_SIZE,
        boosts: Boosts = PRODUCT_FIELDS,
    ) -> DataFrame:
        """Return the top-ranked stored documents for each search request."""
        return self._index.search(
            filter_search_requests(requests_df), page_size, boosts
        )

    def purge(self, stop_list_df: DataFrame) -> None:
        """Remove the products that were blocked after they were indexed. Rerun if interrupted."""
        self._index.withdraw(stop_list_df.select("product_id"))


class OfferIndex(StreamJob):
    """Indexes the unframed JSON offers topic without a schema; any JSON object is a document."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, [OFFERS_TOPIC])
        self.documents = Ledger(spark, f"{output}/documents", by_record_day())

    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        offers_df = parse_offer_documents(self.documents.unseen(batch_df))
        self.documents.append(
            offers_df.withColumn("stored_at", F.struct(*RECORD_ORDER)), load_id
        )

    def lookup(self, requests_df: DataFrame) -> DataFrame:
        """Return the earliest stored offers for each offer request, matching the user id case-insensitively."""
        return lookup_offers(self.documents.read(), requests_df, RECORD_ORDER)


class SearchableOffers(OfferIndex):
    """Indexes the offers topic and maintains postings of the user ids for full-text matching."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._index = StoredIndex(self.documents, output, "stored_at", {"user_id": 1.0})

    def apply(self, batch_df: DataFrame, load_id: LoadId) -> None:
        super().apply(batch_df, load_id)
        self._index.catch_up()

    def match(self, requests_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
        """Return the stored offers that best match each offer request's user id, ignoring padding and punctuation."""
        return self._index.search(
            filter_offer_requests(requests_df).select(
                "request_id", F.col("user_id").alias("query")
            ),
            page_size,
        )
