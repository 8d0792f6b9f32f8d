"""A combined moderation and indexing job, so blocking a product also removes it from the live search index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import ceil_time, seconds_between
from marketflow.operators.joins import join_lookup
from marketflow.operators.moderation import BLOCKED, FORWARDED, STOP_LIST_REFRESH
from marketflow.sources.stored import LoadId
from marketflow.streaming.documents import SearchableItems
from marketflow.streaming.moderation import Moderation, StopListIngestion


class ProductTakedown(Moderation):
    """Moderates the items topic, indexes forwarded items and purges products as soon as they are blocked.

    ``stop_files`` returns the current stop-list files. Its result may be empty.
    """

    def __init__(
        self, spark: SparkSession, output: str, stop_files: Callable[[], DataFrame]
    ) -> None:
        self.stop_list = StopListIngestion(spark, f"{output}/stop-list")
        super().__init__(
            spark, output, lambda: self.stop_list.poll(stop_files()), STOP_LIST_REFRESH
        )
        self.index = SearchableItems(spark, f"{output}/item-index")

    def apply(self, batch: DataFrame, load: LoadId) -> None:
        super().apply(batch, load)
        self.index.apply(self.filtered.read_latest(), load)
        self.index.purge(self.stop_list.read())

    def upkeep(self) -> None:
        self.index.purge(self._stop_list())

    def report(self) -> DataFrame:
        """Report each product's effective block time, record counts before and after it, and remaining index entries.

        Records are classified by event time against the current stop list, even if the record or block arrived late.
        """
        blocked_since = F.col("blocked_since")
        effective_time = ceil_time(F.col("blocked_at"), STOP_LIST_REFRESH).alias(
            "blocked_since"
        )
        records = (
            self.ledger.read()
            .filter(F.col("verdict").isin(FORWARDED, BLOCKED))
            .select("product_id", "record_ts")
        )
        is_blocked = (F.col("record_ts") >= blocked_since).eqNullSafe(True)
        moderation_stats = (
            join_lookup(
                records,
                self.stop_list.read().select("product_id", effective_time),
                "product_id",
                "left",
            )
            .groupBy("product_id", "blocked_since")
            .agg(
                F.count_if(~is_blocked).alias("forwarded"),
                F.count_if(is_blocked).alias("held"),
                seconds_between(
                    F.min(F.when(~is_blocked, F.col("record_ts"))), blocked_since
                ).alias("exposed_seconds"),
            )
        )
        documents = self.index.documents.read().select("product_id", "origin")
        postings_by_product = documents.join(
            self.index.postings.read(), "origin"
        ).groupBy("product_id")
        return (
            moderation_stats.join(
                documents.groupBy("product_id").agg(
                    F.count("*").alias("documents_left")
                ),
                "product_id",
                "left",
            )
            .join(
                postings_by_product.agg(F.count_distinct("term").alias("terms_left")),
                "product_id",
                "left",
            )
            .fillna(0, ["documents_left", "terms_left"])
        )
