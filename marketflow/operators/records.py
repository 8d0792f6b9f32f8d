"""Decoding, validating and encoding the records of a topic log."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions import framing
from marketflow.functions.expressions import evaluate_once
from marketflow.functions.json_values import (
    get_integer_field,
    parse_strict_object,
    get_string_field,
    parse_typed_object,
)
from marketflow.functions.validation import violations
from marketflow.schemas import OFFERS_TOPIC, REGISTERED_SCHEMA_IDS, TopicSchema

# Deduplication key: log rows that match on these columns are deliveries of the same record.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")

# Event-time order: by producer timestamp, with ties broken by partition and offset.
RECORD_ORDER = ("record_ts", "partition_no", "offset_no")

VALID = "valid"
TOMBSTONE = "tombstone"


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Deduplicate by topic, partition and offset. Call after pruning the data to keep the shuffle small."""
    return records.dropDuplicates(list(POSITION_COLUMNS))


def document_id() -> Column:
    """Build a document ID from topic, partition and offset, e.g. ``orders+0+17``. The record key is ignored."""
    return F.concat_ws("+", *POSITION_COLUMNS)


def origin(log: DataFrame) -> Column:
    """Return a forwarded record's source partition and offset, falling back to its current position."""
    fallbacks = {
        "source_partition": F.col("partition_no"),
        "source_offset": F.col("offset_no"),
    }
    return F.struct(
        *(
            (F.coalesce(name, fallback) if name in log.columns else fallback).alias(
                name
            )
            for name, fallback in fallbacks.items()
        )
    )


def decode_frames(log: DataFrame) -> DataFrame:
    """Decode framed values without failing on malformed input.

    Adds ``schema_id``, the ``body`` text, and ``defect``: null for a valid frame, otherwise the first
    failed check.
    """
    value = F.col("record_value")
    has_header = (F.length(value) > framing.HEADER_BYTES) & framing.has_magic_byte(
        value
    )
    is_registered = F.col("schema_id").isin(*REGISTERED_SCHEMA_IDS)
    defect = (
        F.when(value.isNull(), TOMBSTONE)
        .when(F.length(value) <= framing.HEADER_BYTES, "too_short")
        .when(F.col("schema_id").isNull(), "bad_magic")
        .when(~is_registered, "unknown_schema")
        .when(F.col("body").isNull(), "bad_utf8")
    )
    return (
        log.withColumn("schema_id", F.when(has_header, framing.frame_schema_id(value)))
        .withColumn("body", F.when(is_registered, framing.frame_body(value)))
        .withColumn("defect", defect)
    )


@cache
def _body_violations(schema: TopicSchema) -> Column:
    return violations(F.col("body"), schema.body, schema.required)


def _body_defect() -> Column:
    return F.when(F.col("violations").isNull(), "bad_json").when(
        F.size("violations") > 0, "schema_violation"
    )


def validate_records(log: DataFrame, *schemas: TopicSchema) -> DataFrame:
    """Decode the records of the schemas' topics and validate each against its topic's schema.

    Adds ``schema_id``, ``body``, ``violations`` and ``status``, which is ``valid`` or names the
    first defect. This is stateless and supports both batch and streaming input.

    When ``body`` is set, ``record_value`` is truncated to the header to avoid duplicating the payload.
    """
    value = F.col("record_value")
    decoded_df = decode_frames(
        log.filter(F.col("topic").isin([schema.topic for schema in schemas]))
    )
    checks = [
        F.when(F.col("topic") == schema.topic, _body_violations(schema))
        for schema in schemas
    ]
    return (
        decoded_df.withColumn("violations", evaluate_once(F.coalesce(*checks)))
        .withColumn("status", F.coalesce("defect", _body_defect(), F.lit(VALID)))
        .withColumn(
            "record_value",
            F.when(F.col("body").isNull(), value).otherwise(
                framing.frame_header(value)
            ),
        )
        .drop("defect")
    )


def with_typed_body(
    validated_records: DataFrame, schema: TopicSchema, output_col: str
) -> DataFrame:
    """Add the parsed body as a struct column, null for records that are not valid."""
    return validated_records.withColumn(
        output_col,
        evaluate_once(
            F.when(
                F.col("status") == VALID, parse_typed_object(F.col("body"), schema.body)
            )
        ),
    )


def parse_valid_bodies(
    validated_records: DataFrame, schema: TopicSchema, *extra_cols: Column | str
) -> DataFrame:
    """Return one topic's valid records with their position, timestamp, ``extra_cols`` and parsed body fields."""
    valid_df = validated_records.filter(
        (F.col("topic") == schema.topic) & (F.col("status") == VALID)
    )
    return with_typed_body(valid_df, schema, "typed").select(
        *POSITION_COLUMNS, "record_ts", *extra_cols, "typed.*"
    )


def filter_malformed(validated_records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw bytes and the ``reason``. Tombstones are not malformed."""
    malformed_df = validated_records.filter(~F.col("status").isin(VALID, TOMBSTONE))
    value = F.concat(
        "record_value", framing.utf8_bytes(F.coalesce("body", F.lit("")))
    ).alias("record_value")
    return malformed_df.select(
        *POSITION_COLUMNS,
        "record_ts",
        "record_key",
        value,
        F.col("status").alias("reason"),
        "violations",
    )


def get_valid_records(log: DataFrame, schema: TopicSchema) -> DataFrame:
    """Return a topic's deduplicated valid records with their position, timestamp and typed fields."""
    return drop_redeliveries(parse_valid_bodies(validate_records(log, schema), schema))


def find_schema_violations(log: DataFrame, *schemas: TopicSchema) -> DataFrame:
    """Return one row per schema violation in each decodable record."""
    return (
        validate_records(log, *schemas)
        .select(*POSITION_COLUMNS, F.inline("violations"))
        .distinct()
    )


def parse_schemaless_documents(log: DataFrame, topic: str) -> DataFrame:
    """Parse a plain JSON topic into ``source`` and ``document``, keeping records that are one strict JSON object."""
    decoded_df = log.filter(F.col("topic") == topic).withColumn(
        "source", framing.utf8_text(F.col("record_value"))
    )
    parsed_df = decoded_df.select(
        *POSITION_COLUMNS,
        "record_ts",
        "source",
        evaluate_once(parse_strict_object(F.col("source"))).alias("document"),
    )
    return parsed_df.filter(F.col("document").isNotNull()).withColumn(
        "doc_id", document_id()
    )


def parse_offer_documents(log: DataFrame) -> DataFrame:
    """Parse published offers. ``source`` keeps every field; the two lookup keys also get typed columns."""
    document = F.col("document")
    fields = {
        "field_names": F.sort_array(F.map_keys(document.cast("map<string,variant>"))),
        "user_id": get_string_field(document, "user_id"),
        "product_id": get_integer_field(document, "product_id"),
    }
    return (
        parse_schemaless_documents(log, OFFERS_TOPIC)
        .withColumns(fields)
        .drop("document")
    )


def encode_records(
    df: DataFrame, schema: TopicSchema, key: str | None = None
) -> DataFrame:
    """Serialize each row's schema fields as a framed record, and validate it as a consumer would.

    Adds ``record_key``, ``record_value``, the ``body`` text, ``violations``, and ``reason``: null
    if the record can be published. Null fields are omitted from the body.
    """
    record_key = framing.utf8_bytes(F.col(key) if key else F.lit(None))
    reason = (
        _body_defect().when(record_key.isNull(), "missing_key")
        if key
        else _body_defect()
    )
    record_value = framing.encode_frame(F.col("body"), schema.schema_id)
    return (
        df.withColumn(
            "body",
            F.to_json(
                F.struct(*(name for name in schema.body.names if name in df.columns))
            ),
        )
        .withColumn("violations", evaluate_once(_body_violations(schema)))
        .withColumns(
            {"record_key": record_key, "record_value": record_value, "reason": reason}
        )
    )


def encode_json_records(df: DataFrame, *fields: str) -> DataFrame:
    """Add a null ``record_key`` and a ``record_value`` with the given fields as JSON, omitting null fields."""
    value = framing.utf8_bytes(F.to_json(F.struct(*fields)))
    return df.withColumns(
        {"record_key": F.lit(None).cast("binary"), "record_value": value}
    )


def decode_published_records(log: DataFrame, schema: TopicSchema) -> DataFrame:
    """Decode records known to be valid into partition, offset, key text, header and typed fields."""
    value = F.col("record_value")
    return log.select(
        "partition_no",
        "offset_no",
        framing.utf8_text(F.col("record_key")).alias("record_key"),
        framing.frame_header_hex(value).alias("header_hex"),
        F.inline(F.array(parse_typed_object(framing.frame_body(value), schema.body))),
    )
