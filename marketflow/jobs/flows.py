"""End-to-end marketplace pipelines for offers, search and alerting.

Every stage checkpoints its progress under ``output``. Rerunning a pipeline, after an interruption
at any point or after new input has arrived, processes only the remaining work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketflow.jobs.order_analytics import publish_results
from marketflow.jobs.publishing import log_searches
from marketflow.operators.alerts import broker_down_rule, low_broker_count_rule
from marketflow.operators.offers import lookup_offers
from marketflow.operators.readings import normalize_readings
from marketflow.operators.scrapes import build_up_samples
from marketflow.operators.series import SERIES_KEY, parse_samples
from marketflow.schemas import ORDERS, SEARCHES
from marketflow.sources.stored import LoadId
from marketflow.sources.tables import read_table, stream_table
from marketflow.sources.topics import Topic
from marketflow.streaming.base import StreamJob
from marketflow.streaming.documents import DocumentIndex, OfferIndex, SearchableItems
from marketflow.streaming.mirror import TopicMirror
from marketflow.streaming.moderation import Moderation
from marketflow.streaming.monitoring import Alerting
from marketflow.streaming.orders import OrderArchive


def run_offers_pipeline(
    topic_log: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Mirror and archive the order stream, publish and index updated offers, and serve ``requests``."""
    spark = topic_log.sparkSession
    mirror = TopicMirror(spark, f"{output}/mirror", [ORDERS.topic])
    mirror.run(topic_log)
    archive = OrderArchive(spark, f"{output}/archive")
    archive.run(mirror.stream())

    # Use the archive's row count as the load number, so unchanged results are not published twice.
    orders = archive.orders.read()
    _, offers_topic = publish_results(orders, output, LoadId("archive", orders.count()))
    index = OfferIndex(spark, f"{output}/offer-index")
    index.run(offers_topic.stream())

    current_offers = index.documents.read().filter(offers_topic.in_latest_append())
    matched_offers = lookup_offers(current_offers, requests, ["user_id", "product_id"])
    return matched_offers.select(
        "request_id", "user_id", matched_offers.product_id.cast("int")
    )


class _SearchLogger(StreamJob):
    def apply(self, batch: DataFrame, load: LoadId) -> None:
        log_searches(batch, self.output, load)

    def topic(self) -> Topic:
        return Topic(self.spark, f"{self.output}/topics", SEARCHES.topic)


def run_search_pipeline(
    topic_log: DataFrame,
    load_stop_list: Callable[[], DataFrame],
    requests_path: str,
    output: str,
) -> DataFrame:
    """Moderate and index the product stream, log and index the search requests, and return their hits."""
    spark = topic_log.sparkSession
    moderation = Moderation(spark, f"{output}/moderation", load_stop_list)
    moderation.run(topic_log)
    index = SearchableItems(spark, f"{output}/item-index")
    index.run(moderation.filtered.stream())

    search_logger = _SearchLogger(spark, f"{output}/search-log")
    search_logger.run(stream_table(spark, requests_path))
    DocumentIndex(spark, f"{output}/search-index", SEARCHES).run(
        search_logger.topic().stream()
    )

    hits = index.search(read_table(spark, requests_path))
    return hits.select("request_id", "rank", "origin.*", "product_id", "score")


def run_alerting_pipeline(
    readings: DataFrame,
    scrapes: DataFrame,
    stored_samples: DataFrame,
    rules: DataFrame,
    targets: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Evaluate alerts over streams of readings, scrapes and stored samples, and return rendered notifications.

    The pipeline is a single streaming query. If ``trigger_interval`` is set, it blocks until the query is stopped.
    """
    columns = [*SERIES_KEY, "ts", "value"]
    samples = (
        parse_samples(stored_samples)
        .unionByName(normalize_readings(readings, rules, targets).select(columns))
        .unionByName(build_up_samples(scrapes, targets).select(columns))
    )
    alerting = Alerting(
        samples.sparkSession,
        output,
        [broker_down_rule(targets), low_broker_count_rule()],
    )
    alerting.run(samples, trigger_interval).awaitTermination()
    return alerting.notifications.read()
