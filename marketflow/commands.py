"""Job entry points that take input and output locations. Each one is exposed as a CLI subcommand.

Streaming commands process the available data and stop, or keep running if ``every`` sets a trigger
interval such as ``10 seconds``. Rerunning with the same ``output`` resumes from the checkpoint.
``log`` is either a Parquet location with the topic log schema or ``kafka://host:port``. Kafka client
options are read from the session's ``spark.marketflow.kafka.*`` settings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import parse_time
from marketflow.jobs import (
    alerting,
    client_requests,
    flows,
    order_analytics,
    publishing,
    upkeep,
)
from marketflow.jobs.order_history import OrderHistory
from marketflow.operators import (
    catalog,
    moderation,
    panels,
    readings,
    records,
    scrapes,
    series,
)
from marketflow.operators.search import format_hit
from marketflow.operators.search_index import PRODUCT_FIELDS
from marketflow.plans.registry import discover_queries
from marketflow.schemas import (
    FILTERED_ITEMS,
    ITEMS,
    MARKETPLACE_TOPICS,
    OFFERS_TOPIC,
    ORDERS,
    SEARCHES,
)
from marketflow.sources.files import read_archive_files, read_stop_list_files
from marketflow.sources.folders import Folder
from marketflow.sources.layouts import by_day, by_hour
from marketflow.sources.stored import StoredTable, save_table
from marketflow.sources.tables import read_table, stream_table
from marketflow.sources.topics import stream_kafka
from marketflow.streaming.base import StreamJob
from marketflow.streaming.catalog import CurrentCatalog, CurrentSearchIndex
from marketflow.streaming.documents import (
    DocumentIndex,
    OfferIndex,
    SearchableItems,
    SearchableOffers,
)
from marketflow.streaming.mirror import KafkaForwarder, TopicMirror
from marketflow.streaming.moderation import Moderation, StopListIngestion
from marketflow.streaming.monitoring import CounterRates, ScrapeAlerts
from marketflow.streaming.orders import CustomerTotals, OrderArchive
from marketflow.streaming.requests import RequestAnswers
from marketflow.streaming.searches import (
    OrderAttribution,
    SearchSessions,
    TrendingQueries,
)
from marketflow.streaming.takedown import ProductTakedown
from marketflow.streaming.throughput import TopicThroughput
from marketflow.workspace import get_scratch_dir

COMMANDS: dict[str, Callable[..., None]] = {}

KAFKA_RECORDS_PER_BATCH = 100_000_000


def _command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_stream(
    spark: SparkSession, location: str, topics: Sequence[str] = MARKETPLACE_TOPICS
) -> DataFrame:
    scheme, _, servers = location.partition("://")
    if scheme == "kafka":
        return stream_kafka(
            spark,
            servers,
            topics,
            {"maxOffsetsPerTrigger": str(KAFKA_RECORDS_PER_BATCH)},
        )
    return stream_table(spark, location)


def _run_streaming_job(job: StreamJob, location: str, every: str | None) -> None:
    job.follow(
        _read_stream(job.spark, location, job.topics or MARKETPLACE_TOPICS), every
    )


def _stop_list(
    spark: SparkSession, location: str, files: str | None = None
) -> Callable[[], DataFrame]:
    ingestion = StopListIngestion(spark, location)
    return (
        (lambda: ingestion.poll(read_stop_list_files(spark, files)))
        if files
        else ingestion.read
    )


def _load_search_index(
    spark: SparkSession, folder: str, stop_list: Callable[[], DataFrame]
) -> SearchableItems | CurrentSearchIndex | None:
    """Load the product index written by ``index-topic`` or ``current-search-index``, or return None if absent."""
    all_versions_index = SearchableItems(spark, folder)
    current_index = CurrentSearchIndex(spark, folder, stop_list)
    if not all_versions_index.postings.exists():
        return None
    columns = all_versions_index.postings.read(parts=()).columns
    return (
        all_versions_index
        if "origin" in columns
        else current_index if "product_id" in columns else None
    )


@_command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a registered query on a dataset directory and save or display the result."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name}. Choose one of: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        save_table(result_df, output)
    else:
        result_df.show(truncate=40)


@_command
def publish_catalog(spark: SparkSession, files: str, output: str) -> None:
    """Publish JSON catalog files to the items topic."""
    publishing.publish_catalog(spark, files, output)


@_command
def publish_orders(
    spark: SparkSession, headers: str, lines: str, products: str, output: str
) -> None:
    """Build orders from the header, line and product tables and publish them to the orders topic."""
    publishing.publish_orders(
        *(read_table(spark, path) for path in (headers, lines, products)), output
    )


@_command
def log_searches(spark: SparkSession, requests: str, output: str) -> None:
    """Publish a search event for each search request."""
    publishing.log_searches(read_table(spark, requests), output)


@_command
def mirror_topics(
    spark: SparkSession,
    log: str,
    output: str,
    topics: str = ",".join(MARKETPLACE_TOPICS),
    every: str | None = None,
) -> None:
    """Mirror a comma-separated list of topics to a secondary store."""
    _run_streaming_job(TopicMirror(spark, output, topics.split(",")), log, every)


@_command
def relay_to_kafka(
    spark: SparkSession, log: str, servers: str, output: str, every: str | None = None
) -> None:
    """Forward records from a stored topic to Kafka, checkpointing progress in the output directory."""
    _run_streaming_job(KafkaForwarder(spark, output, servers), log, every)


@_command
def decode_log(spark: SparkSession, log: str, output: str) -> None:
    """Decode framed topics into typed tables and quarantine malformed records."""
    upkeep.decode_log(read_table(spark, log), output)


@_command
def topic_throughput(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Maintain hourly record and byte counts for each topic."""
    _run_streaming_job(TopicThroughput(spark, output), log, every)


@_command
def compact_table(spark: SparkSession, table: str) -> None:
    """Compact a stored table and list its superseded directories. The job that writes it must not be running."""
    stored_table = StoredTable(spark, table)
    stored_table.compact()
    print(*stored_table.superseded_folders(), sep="\n")


@_command
def index_topic(
    spark: SparkSession, log: str, topic: str, output: str, every: str | None = None
) -> None:
    """Load the orders, client-search, filtered-items or recommendations topic into a document table."""
    job_factories = {
        ORDERS.topic: lambda: DocumentIndex(spark, output, ORDERS),
        SEARCHES.topic: lambda: DocumentIndex(spark, output, SEARCHES),
        FILTERED_ITEMS.topic: lambda: SearchableItems(spark, output),
        OFFERS_TOPIC: lambda: SearchableOffers(spark, output),
    }
    if topic not in job_factories:
        raise ValueError(
            f"Cannot index {topic}. Choose one of: {', '.join(job_factories)}"
        )
    _run_streaming_job(job_factories[topic](), log, every)


@_command
def load_stop_list(
    spark: SparkSession, files: str, stop_list: str, every: str | None = None
) -> None:
    """Merge a stop-list file or directory into the stored stop list."""
    poll = _stop_list(spark, stop_list, files)
    poll()
    if every:
        ticks_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writer = ticks_df.writeStream.trigger(processingTime=every).foreachBatch(
            lambda *_: poll()
        )
        writer.start(
            checkpointLocation=get_scratch_dir(spark, "clock")
        ).awaitTermination()


@_command
def block_product(spark: SparkSession, product_id: str, stop_list: str) -> None:
    """Add one product to the stored stop list."""
    StopListIngestion(spark, stop_list).block(
        spark.range(1).select(F.lit(product_id).alias("product_id"))
    )


@_command
def moderate_items(
    spark: SparkSession,
    log: str,
    stop_list: str,
    output: str,
    stop_files: str | None = None,
    by_record_time: bool = False,
    every: str | None = None,
) -> None:
    """Forward unblocked products from the items topic to the filtered topic, polling stop-list files if given."""
    refresh = moderation.STOP_LIST_REFRESH if by_record_time else None
    _run_streaming_job(
        Moderation(spark, output, _stop_list(spark, stop_list, stop_files), refresh),
        log,
        every,
    )


@_command
def purge_blocked(spark: SparkSession, documents: str, stop_list: str) -> None:
    """Delete blocked products from a stored table and its associated search index, if any."""
    read_stop_list = _stop_list(spark, stop_list)
    folder = documents.rstrip("/")
    parent, _, name = folder.rpartition("/")
    match _load_search_index(
        spark,
        parent if name in ("documents", "products") and parent else folder,
        read_stop_list,
    ):
        case SearchableItems() as index:
            index.purge(read_stop_list())
        case CurrentSearchIndex() as index:
            index.purge()
        case None:
            upkeep.purge_blocked(StoredTable(spark, documents), read_stop_list())


@_command
def product_takedown(
    spark: SparkSession,
    log: str,
    stop_files: str,
    output: str,
    every: str | None = None,
) -> None:
    """Moderate and index the items topic, removing products from output/item-index as stop-list files block them."""
    _run_streaming_job(
        ProductTakedown(spark, output, lambda: read_stop_list_files(spark, stop_files)),
        log,
        every,
    )


@_command
def current_catalog(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Maintain a table with the latest version of each product."""
    _run_streaming_job(CurrentCatalog(spark, output), log, every)


@_command
def current_search_index(
    spark: SparkSession, log: str, stop_list: str, output: str, every: str | None = None
) -> None:
    """Maintain a search index with the latest version of each unblocked product."""
    _run_streaming_job(
        CurrentSearchIndex(spark, output, _stop_list(spark, stop_list)), log, every
    )


@_command
def price_history(spark: SparkSession, log: str, output: str) -> None:
    """Write each product's price history as validity intervals."""
    save_table(
        catalog.price_history(records.get_valid_records(read_table(spark, log), ITEMS)),
        output,
    )


@_command
def archive_orders(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Append the orders topic to an archive organized by customer."""
    _run_streaming_job(OrderArchive(spark, output), log, every)


@_command
def analyze_orders(spark: SparkSession, archive: str, output: str) -> None:
    """Publish customer totals and offers from a directory of order files."""
    order_analytics.analyze_text_archive(spark, archive, output)


@_command
def compact_archive(spark: SparkSession, archive: str, output: str) -> None:
    """Compact a directory of order files into a typed table partitioned by day."""
    order_analytics.compact_archive(read_archive_files(spark, archive), output)


@_command
def consolidate_orders(
    spark: SparkSession,
    output: str,
    archive: str | None = None,
    orders: str | None = None,
    log: str | None = None,
) -> None:
    """Merge any combination of an order archive, an order table and a topic log into one table of current orders."""
    history = OrderHistory(spark, output)
    if archive:
        history.load_archive(read_archive_files(spark, archive))
    if orders:
        history.load_table(read_table(spark, orders))
    if log:
        history.load_topic(read_table(spark, log))


@_command
def refresh_offers(
    spark: SparkSession, orders: str, output: str, every: str | None = None
) -> None:
    """Incrementally refresh the stored offers from order files. Each file is processed once."""
    source_hash = hashlib.sha256(Folder(spark, orders).uri().encode()).hexdigest()[:16]
    job = order_analytics.OfferRefresh(spark, output)
    job.run(
        stream_table(spark, orders), every, f"checkpoints/{source_hash}"
    ).awaitTermination()


@_command
def customer_totals(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Maintain running purchase totals for each customer."""
    _run_streaming_job(CustomerTotals(spark, output), log, every)


@_command
def search(
    spark: SparkSession, entries: str, stop_list: str, requests: str, output: str
) -> None:
    """Log a table of search requests and write the top matching products to output/hits."""
    allowed_df = moderation.filter_allowed(
        read_table(spark, entries), _stop_list(spark, stop_list)()
    )
    save_table(
        client_requests.answer_searches(
            allowed_df, read_table(spark, requests), output
        ),
        f"{output}/hits",
    )


@_command
def recommend(spark: SparkSession, log: str, requests: str, output: str) -> None:
    """Write the stored offers for a table of recommendation requests."""
    save_table(
        client_requests.answer_offer_requests(
            read_table(spark, log), read_table(spark, requests)
        ),
        output,
    )


@_command
def search_index(
    spark: SparkSession,
    index: str,
    requests: str,
    output: str,
    field: str | None = None,
) -> None:
    """Log search requests, query a stored index (optionally a single field) and write the top hits to output/hits."""
    product_index = _load_search_index(spark, index, _stop_list(spark, index))
    if product_index is None:
        raise ValueError(
            f"{index} is not the output of index-topic for filtered-items or of current-search-index."
        )
    if field not in (None, *PRODUCT_FIELDS):
        raise ValueError(
            f"Cannot search {field}. Choose one of: {', '.join(PRODUCT_FIELDS)}"
        )
    requests_df = read_table(spark, requests)
    publishing.log_searches(requests_df, output)
    hits_df = product_index.search(
        requests_df, boosts={field: 1.0} if field else PRODUCT_FIELDS
    )
    formatted_df = hits_df.select(
        "request_id", "rank", "product_id", "score", format_hit().alias("display")
    )
    save_table(formatted_df, f"{output}/hits")


@_command
def lookup_offers(spark: SparkSession, index: str, requests: str, output: str) -> None:
    """Look up offers for each request in the recommendations index built by index-topic and write the results."""
    offers_df = OfferIndex(spark, index).lookup(read_table(spark, requests))
    save_table(
        offers_df.select("request_id", "position", "doc_id", "user_id", "product_id"),
        output,
    )


@_command
def serve_requests(
    spark: SparkSession,
    item_index: str,
    offer_index: str,
    requests: str,
    output: str,
    every: str | None = None,
) -> None:
    """Serve streaming search and offer requests from two index-topic outputs, writing results to output/answers."""
    _run_streaming_job(
        RequestAnswers(spark, output, item_index, offer_index), requests, every
    )


@_command
def trending_queries(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Track the most frequent queries in each one-day sliding window."""
    _run_streaming_job(TrendingQueries(spark, output), log, every)


@_command
def search_sessions(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Sessionize each user's searches."""
    _run_streaming_job(SearchSessions(spark, output), log, every)


@_command
def attribute_orders(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> None:
    """Attribute each order to the most recent preceding search."""
    _run_streaming_job(OrderAttribution(spark, output), log, every)


@_command
def normalize_readings(
    spark: SparkSession, raw: str, rules: str, targets: str, output: str
) -> None:
    """Normalize raw readings into samples with metric names and labels."""
    tables = (
        read_table(spark, raw).distinct(),
        read_table(spark, rules),
        read_table(spark, targets),
    )
    save_table(
        readings.normalize_readings(*tables), output, by_hour("ts", sort_by="metric")
    )


@_command
def label_scrapes(
    spark: SparkSession, scrape_log: str, targets: str, output: str
) -> None:
    """Write the "up" time series for each scrape target."""
    samples_df = scrapes.build_up_samples(
        read_table(spark, scrape_log).distinct(), read_table(spark, targets)
    )
    save_table(samples_df, output, by_hour("ts"))


@_command
def downsample(
    spark: SparkSession, samples: str, output: str, minutes: int = 5
) -> None:
    """Downsample each time series for long-term storage."""
    downsampled_df = series.downsample(
        series.parse_samples(read_table(spark, samples)), timedelta(minutes=minutes)
    )
    save_table(downsampled_df, output, by_day("bucket_start"))


@_command
def record_rates(
    spark: SparkSession, samples: str, output: str, every: str | None = None
) -> None:
    """Maintain one-minute rates for all counters."""
    CounterRates(spark, output).run(
        series.parse_samples(_read_stream(spark, samples)), every
    ).awaitTermination()


@_command
def dashboard(
    spark: SparkSession,
    samples: str,
    output: str,
    cluster: str | None = None,
    end: str | None = None,
    minutes: int = 30,
) -> None:
    """Write all dashboard panels for one or all clusters, up to the given end time or the latest sample."""
    samples_df = series.parse_samples(read_table(spark, samples))
    end_time = parse_time(F.lit(end)) if end else series.get_time_bounds(samples_df)[1]
    if end and spark.range(1).filter(end_time.isNotNull()).isEmpty():
        raise ValueError(
            f"Cannot read the end time {end}. Write it like 2025-07-07T00:20:00Z."
        )
    save_table(
        panels.dashboard(samples_df, end_time, timedelta(minutes=minutes), cluster),
        output,
    )


@_command
def broker_down_alerts(
    spark: SparkSession, scrape_log: str, targets: str, output: str
) -> None:
    """Write alerts for unreachable brokers."""
    alerting.broker_down_alerts(
        read_table(spark, scrape_log), read_table(spark, targets), output
    )


@_command
def low_broker_count_alerts(
    spark: SparkSession, samples: str, output: str, minimum: int = 3
) -> None:
    """Write alerts for clusters with too few live brokers."""
    alerting.low_broker_count_alerts(
        series.parse_samples(read_table(spark, samples)), output, minimum
    )


@_command
def track_scrape_alerts(
    spark: SparkSession, scrape_log: str, output: str, every: str | None = None
) -> None:
    """Track alert state transitions for each scraped instance."""
    _run_streaming_job(ScrapeAlerts(spark, output), scrape_log, every)


@_command
def notify(spark: SparkSession, alerts: str, output: str) -> None:
    """Write grouped notifications for a table of fired alerts."""
    alerting.notify(read_table(spark, alerts), output)


@_command
def order_flow(spark: SparkSession, log: str, requests: str, output: str) -> None:
    """Run the offers pipeline on the orders topic and write the responses to output/answers."""
    offers_df = flows.run_offers_pipeline(
        _read_stream(spark, log, [ORDERS.topic]), read_table(spark, requests), output
    )
    save_table(offers_df, f"{output}/answers")


@_command
def product_flow(
    spark: SparkSession, log: str, stop_list: str, requests: str, output: str
) -> None:
    """Run the search pipeline on the items topic and write the results to output/hits."""
    hits_df = flows.run_search_pipeline(
        _read_stream(spark, log, [ITEMS.topic]),
        _stop_list(spark, stop_list),
        requests,
        output,
    )
    save_table(hits_df, f"{output}/hits")


@_command
def monitoring_flow(
    spark: SparkSession,
    raw: str,
    scrape_log: str,
    samples: str,
    rules: str,
    targets: str,
    output: str,
    every: str | None = None,
) -> None:
    """Run the alerting pipeline on readings and scrapes and write the messages to output/notifications."""
    streams = (_read_stream(spark, location) for location in (raw, scrape_log, samples))
    flows.run_alerting_pipeline(
        *streams, read_table(spark, rules), read_table(spark, targets), output, every
    )
