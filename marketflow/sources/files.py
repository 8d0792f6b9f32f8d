"""Readers for raw marketplace files: shop catalogues, the order text archive and stop lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from marketflow.functions.expressions import evaluate_once
from marketflow.functions.json_values import parse_typed_object
from marketflow.functions.validation import violations
from marketflow.schemas import ITEM, ORDER
from marketflow.sources.folders import Folder
from marketflow.workspace import create_empty_df

STOP_FILE_SCHEMA = "file_no bigint, written_at timestamp, content string"

# Variants serialize object fields sorted by name; validation is fastest when the schema uses the same order.
_SORTED_ITEM_SCHEMA = StructType(
    [
        (
            StructField(
                field.name,
                StructType(sorted(field.dataType, key=lambda subfield: subfield.name)),
            )
            if isinstance(field.dataType, StructType)
            else field
        )
        for field in ITEM
    ]
)


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files containing JSON arrays of products into one row per product, using the item schema.

    ``file_name`` and ``entry_no`` preserve the entry order. ``defect`` is null for valid entries;
    ``source`` and ``findings`` hold the JSON and violations of invalid ones. Nulls are treated as missing.
    """
    # Read fields as variants first, so that a type mismatch in one entry is not silently coerced
    # and does not invalidate the rest of the file.
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in ITEM.names]
    ).add("unparsed", StringType())
    entries = spark.read.json(
        path, variant_schema, multiLine=True, columnNameOfCorruptRecord="unparsed"
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("entry_no"),
        F.col("unparsed").isNotNull().alias("unreadable"),
        evaluate_once(F.coalesce("unparsed", F.to_json(F.struct(*ITEM.names)))).alias(
            "source"
        ),
    )
    errors = F.filter(
        violations(F.col("source"), _SORTED_ITEM_SCHEMA),
        lambda error: error.found != "null",
    )
    error_type = (
        F.when(F.col("unreadable") | F.col("findings").isNull(), "bad_json")
        .when(F.size("findings") > 0, "schema_violation")
        .alias("defect")
    )
    item = parse_typed_object(F.col("source"), ITEM)
    validated = entries.withColumn("findings", evaluate_once(errors)).withColumn(
        "item", evaluate_once(item)
    )
    return validated.select(
        "file_name", "entry_no", "item.*", error_type, "source", "findings"
    )


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of order files as text lines, with columns ``file_name`` and ``line_text``."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def read_order_files(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read a directory of order files for ad hoc inspection, dropping malformed lines.

    Schema inference also exposes undeclared fields, at the cost of a second pass.
    """
    return spark.read.json(
        path,
        None if infer_schema else ORDER,
        mode="DROPMALFORMED",
        recursiveFileLookup=True,
    )


def read_stop_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stop-list file or directory at ``path`` into a DataFrame with ``STOP_FILE_SCHEMA``.

    ``file_no`` is a hash of the file path. The result is empty if ``path`` does not exist.
    """
    if not Folder(spark, path).exists():
        return create_empty_df(spark, STOP_FILE_SCHEMA)
    files = spark.read.options(ignoreMissingFiles=True, ignoreCorruptFiles=True).text(
        path, wholetext=True
    )
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_no"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("content"),
    )
