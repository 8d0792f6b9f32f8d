"""Shared conventions and helpers for document tables with an integer ``doc_id`` and a ``text`` column.

Null text is treated as empty. Ids may be duplicated or null: the document key combines the id with
a hash of the text, so different documents that share an id never receive each other's results.
Documents are ordered by id (nulls last), then by that hash. Other input columns pass through
unchanged regardless of their names, unless a result column with the same name overwrites them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc", "version"]
COPIES_PER_BLOCK = 10_000

_MAX_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Convert null to an empty string and replace invalid UTF-8 so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Return the two non-null ``DOC_KEY`` columns that identify and order documents."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(F.col("doc_id").isNull(), to_utf8_bytes()).alias("version"),
    ]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``docs`` on ``DOC_KEY``. ``results`` must have at most one row per key."""
    temp_names = {name: unique_column_name(docs, name) for name in results.columns}
    keyed = docs.withColumns(
        {temp_names[name]: column for name, column in zip(DOC_KEY, key_columns())}
    )
    joined = keyed.join(
        results.withColumnsRenamed(temp_names),
        [temp_names[name] for name in DOC_KEY],
        how,
    )
    result_cols = {
        name: F.col(temp_name)
        for name, temp_name in temp_names.items()
        if name not in DOC_KEY and temp_name in joined.columns
    }
    return joined.withColumns(result_cols).drop(*temp_names.values())


def expand_copies(df: DataFrame, block_copies: int = COPIES_PER_BLOCK) -> DataFrame:
    """Explode each row into ``copies`` rows, replacing that count (at least 1) with a 1-based ``copy_no``.

    Copies are repartitioned in blocks to limit skew, so no row or task holds all copies of a heavily duplicated row.
    """
    first = F.col("copy_no")
    last = F.least("copies", F.col("copy_no") + (block_copies - 1))
    blocks = df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copies", F.lit(block_copies)))
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(df), *blocks.columns)
    return repartitioned.withColumn("copy_no", F.explode(F.sequence(first, last))).drop(
        "copies"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
