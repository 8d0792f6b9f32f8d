"""Queries that validate, audit, mirror and index the ``topic_records`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.framing import utf8_text
from marketflow.jobs.upkeep import decode_log
from marketflow.operators import log_audit, records
from marketflow.operators.orders import ORDER_HEADER_COLUMNS
from marketflow.plans.dataset import Dataset
from marketflow.schemas import (
    FILTERED_ITEMS,
    ITEMS,
    OFFERS_TOPIC,
    ORDERS,
    SEARCH,
    SEARCHES,
)
from marketflow.streaming.documents import DocumentIndex, OfferIndex
from marketflow.streaming.mirror import TopicMirror
from marketflow.streaming.moderation import Moderation
from marketflow.streaming.throughput import TopicThroughput

INPUT_SCHEMAS = (ITEMS, ORDERS, SEARCHES)


def triage_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the framed topics into typed tables, quarantine invalid records, and return each record's status."""
    data = Dataset(spark, data_dir)
    validated = decode_log(
        data.table("topic_records"), data.output("decoded"), INPUT_SCHEMAS
    )
    key_text = utf8_text(F.col("record_key")).alias("key_text")
    return validated.select(
        *records.POSITION_COLUMNS, "status", "schema_id", key_text, "body"
    )


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all missing required fields and type mismatches in the framed topics."""
    return records.find_schema_violations(
        Dataset(spark, data_dir).table("topic_records"), *INPUT_SCHEMAS
    )


def infer_topic_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types observed in each topic to detect schema drift."""
    log = Dataset(spark, data_dir).table("topic_records")
    framed_topics = [schema.topic for schema in INPUT_SCHEMAS]
    return log_audit.profile_json_fields(
        log_audit.extract_json_documents(log, framed_topics, bare=[OFFERS_TOPIC])
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets, redeliveries, late records and tombstones."""
    return log_audit.audit_offsets(Dataset(spark, data_dir).table("topic_records"))


def mirror_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the marketplace topics and return the mirrored records with a SHA-256 digest of each value."""
    data = Dataset(spark, data_dir)
    mirror = TopicMirror(spark, data.output("mirror"))
    mirror.run(data.replay("topic_records", batches=2))
    return mirror.records.read().select(
        "topic",
        F.col("partition_no").alias("source_partition"),
        F.col("offset_no").alias("source_offset"),
        "record_ts",
        F.hex("record_key").alias("key_hex"),
        F.length("record_value").alias("value_bytes"),
        F.sha2("record_value", 256).alias("value_sha256"),
    )


def index_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the orders topic and return the document table."""
    data = Dataset(spark, data_dir)
    index = DocumentIndex(spark, data.output("order-index"), ORDERS)
    index.run(data.stream("topic_records"))
    return index.documents.read().select(
        "doc_id",
        "record_time",
        *ORDER_HEADER_COLUMNS,
        F.array_size("items").alias("line_count"),
        F.col("items.name").alias("item_names"),
    )


def index_searches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the search log and return the document table."""
    data = Dataset(spark, data_dir)
    index = DocumentIndex(spark, data.output("search-index"), SEARCHES)
    index.run(data.stream("topic_records"))
    return index.documents.read().select("doc_id", "record_time", *SEARCH.names)


def index_filtered_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the items topic, index the resulting filtered topic and return the document table."""
    data = Dataset(spark, data_dir)
    moderation = Moderation(spark, data.output("moderation"), data.stop_list)
    moderation.run(data.stream("topic_records"))
    index = DocumentIndex(spark, data.output("item-index"), FILTERED_ITEMS)
    index.run(moderation.filtered.stream())
    return index.documents.read().select(
        "doc_id",
        "record_time",
        "product_id",
        "name",
        "description",
        "category",
        "tags",
        "price.amount",
        "stock.available",
        "specifications.weight",
    )


def index_recommendations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the schemaless offers topic and return the document table."""
    data = Dataset(spark, data_dir)
    index = OfferIndex(spark, data.output("offer-index"))
    index.run(data.stream("topic_records"))
    field_names = F.array_join("field_names", ",").alias("field_names")
    return index.documents.read().select(
        "doc_id", "source", field_names, "user_id", "product_id"
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly record and byte counts per topic from the log stream."""
    data = Dataset(spark, data_dir)
    job = TopicThroughput(spark, data.output("throughput"))
    job.run(data.replay("topic_records", batches=3))
    return job.windows.read()
