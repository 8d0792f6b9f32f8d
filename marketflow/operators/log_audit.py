"""Audit topic logs for offset gaps and redeliveries, and profile the JSON fields that producers send."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.expressions import evaluate_once
from marketflow.functions.framing import utf8_text
from marketflow.functions.json_values import (
    elements,
    json_type,
    members,
    normalize_json_shape,
    parse_strict_object,
)
from marketflow.operators.ordering import preceding_max, with_preceding_aggregates
from marketflow.operators.records import POSITION_COLUMNS, decode_frames
from marketflow.workspace import materialize

# Matches the nesting depth of the marketplace's own records, so one pass is usually enough.
_LEVELS_PER_PASS = 3


def audit_offsets(log: DataFrame) -> DataFrame:
    """Count records, redeliveries, missing offsets, late records and tombstones per topic partition.

    A record is late if a record at a lower offset has a later timestamp.
    """
    records = log.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("deliveries"),
        F.max("record_ts").alias("record_ts"),
        F.max(F.length("record_value")).alias("bytes"),
    )
    preceding_aggs = {
        "previous_offset": preceding_max(F.col("offset_no")),
        "latest_before": preceding_max(F.col("record_ts")),
    }
    gap_size = F.coalesce(F.col("offset_no") - F.col("previous_offset") - 1, F.lit(0))
    return (
        with_preceding_aggregates(
            records, ["topic", "partition_no"], ["offset_no"], preceding_aggs
        )
        .groupBy("topic", "partition_no")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.sum(gap_size).alias("missing_offsets"),
            F.count_if(gap_size > 0).alias("gaps"),
            F.count_if(F.col("record_ts") < F.col("latest_before")).alias(
                "late_records"
            ),
            F.count_if(F.col("bytes").isNull()).alias("tombstones"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("value_bytes"),
        )
    )


def extract_json_documents(
    log: DataFrame, framed: Sequence[str], bare: Sequence[str]
) -> DataFrame:
    """Extract every strict JSON object delivered on the given topics as ``source``, without record validation."""
    decoded = decode_frames(log.filter(F.col("topic").isin(*framed, *bare)))
    source = F.when(
        F.col("topic").isin(list(bare)), utf8_text(F.col("record_value"))
    ).otherwise(F.col("body"))
    payloads = decoded.select(
        *POSITION_COLUMNS, "record_ts", evaluate_once(source).alias("source")
    )
    return payloads.filter(parse_strict_object(F.col("source")).isNotNull())


def profile_json_fields(documents: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per topic, JSON path and type, at any depth.

    Records share a few JSON shapes, so they are aggregated by shape and only the distinct shapes are
    flattened, level by level. Shapes nested too deeply for one pass take additional passes.
    """
    shapes = (
        documents.withColumn("source", normalize_json_shape(F.col("source")))
        .distinct()
        .groupBy("topic", "source")
        .agg(
            F.count("*").alias("records"),
            F.min("record_ts").alias("first"),
            F.max("record_ts").alias("last"),
        )
    )
    root = F.struct(
        F.lit(None).cast("string").alias("path"), F.parse_json("source").alias("value")
    )
    pending = shapes.withColumns({"found": F.array(), "unopened": F.array(root)}).drop(
        "source"
    )
    finished = []
    while not finished or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_json_level(pending)
        expanded = materialize(pending)
        finished.append(expanded.filter(F.size("unopened") == 0).drop("unopened"))
        pending = expanded.filter(F.size("unopened") > 0)
    return (
        reduce(DataFrame.unionByName, finished)
        .select("*", F.inline("found"))
        .groupBy("topic", "path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _expand_json_level(pending: DataFrame) -> DataFrame:
    """Expand ``unopened`` one level, adding child paths and types to ``found`` and queuing nested containers."""

    def build_node(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"),
            value.alias("value"),
            json_type(value).alias("json_type"),
        )

    def get_children(parent: Column) -> Column:
        return F.concat(
            F.transform(
                members(parent.value),
                lambda kv: build_node(F.concat_ws(".", parent.path, kv.key), kv.value),
            ),
            F.transform(
                elements(parent.value),
                lambda item: build_node(F.concat(parent.path, F.lit("[]")), item),
            ),
        )

    level = F.col("level")
    typed_paths = F.arrays_zip(
        level["path"].alias("path"), level["json_type"].alias("json_type")
    )
    containers = F.filter(level, lambda child: child.json_type.isin("object", "array"))
    expanded = pending.withColumn(
        "level", evaluate_once(F.flatten(F.transform("unopened", get_children)))
    )
    return expanded.withColumns(
        {"found": F.array_union("found", typed_paths), "unopened": containers}
    ).drop("level")
