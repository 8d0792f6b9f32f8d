"""Answer streaming client requests using indexes persisted by other jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.text import normalize_query
from marketflow.jobs.concurrency import run_concurrently
from marketflow.jobs.publishing import log_searches
from marketflow.operators.joins import join_lookup
from marketflow.operators.offers import filter_offer_requests
from marketflow.operators.search import filter_search_requests
from marketflow.operators.search_index import NAME_ONLY
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.streaming.base import StreamJob
from marketflow.streaming.documents import SearchableItems, SearchableOffers
from marketflow.workspace import materialize


class RequestAnswers(StreamJob):
    """Logs each search and writes ranked product ids to ``answers``, one row per request and ``kind``.

    Each search runs twice: against all fields (``search``) and against names only (``name``). An offer
    request (``recommend``) is matched to the stored offers by user id.
    """

    def __init__(
        self, spark: SparkSession, output: str, item_index: str, offer_index: str
    ) -> None:
        super().__init__(spark, output)
        self._items = SearchableItems(spark, item_index)
        self._offers = SearchableOffers(spark, offer_index)
        self.answers = StoredTable(spark, f"{output}/answers")

    def apply(self, batch: DataFrame, load: LoadId) -> None:
        if self.answers.has(load):
            return
        searches = filter_search_requests(batch)
        _, *answers = run_concurrently(
            self.spark,
            partial(log_searches, batch, self.output, load),
            partial(_build_answers, "search", searches, "query", self._items.search),
            partial(
                _build_answers,
                "name",
                searches,
                "query",
                partial(self._items.search, boosts=NAME_ONLY),
            ),
            partial(
                _build_answers,
                "recommend",
                filter_offer_requests(batch),
                "user_id",
                self._offers.match,
            ),
        )
        self.answers.append(reduce(DataFrame.union, answers), load)


def _build_answers(
    kind: str, requests: DataFrame, text: str, find: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build one result page per distinct normalised ``text`` value, then join the pages back to the requests."""
    normalized_requests = requests.withColumn("wording", normalize_query(F.col(text)))
    grouped_requests = normalized_requests.groupBy("wording", "command")
    unique_requests = materialize(
        grouped_requests.agg(
            F.min("request_id").alias("request_id"), F.min(text).alias(text)
        )
    )
    ranked_hits = F.sort_array(
        F.collect_list(F.struct("rank", F.col("product_id").cast("string").alias("id")))
    )
    pages = (
        find(unique_requests)
        .groupBy("request_id")
        .agg(ranked_hits["id"].alias("ids"), F.max("score").alias("max_score"))
    )
    pages_by_query = pages.join(unique_requests, "request_id").select(
        "wording", "ids", "max_score"
    )
    return join_lookup(normalized_requests, pages_by_query, "wording", "left").select(
        "request_id",
        F.lit(kind).alias("kind"),
        F.coalesce("ids", F.array()).alias("product_ids"),
        "max_score",
    )
