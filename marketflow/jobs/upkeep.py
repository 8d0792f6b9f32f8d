"""Batch maintenance jobs: decoding a topic log into tables, and purging blocked documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from marketflow.jobs.concurrency import run_concurrently
from marketflow.operators.records import (
    drop_redeliveries,
    filter_malformed,
    validate_records,
    parse_valid_bodies,
)
from marketflow.schemas import ITEMS, ORDERS, SEARCHES, TopicSchema
from marketflow.sources.stored import StoredTable, save_table
from marketflow.workspace import materialize


def decode_log(
    topic_log: DataFrame,
    output: str,
    schemas: tuple[TopicSchema, ...] = (ITEMS, ORDERS, SEARCHES),
) -> DataFrame:
    """Write one typed table per topic and a ``quarantine`` table; return every record with its status."""
    validated = materialize(validate_records(drop_redeliveries(topic_log), *schemas))
    tables = {schema.topic: parse_valid_bodies(validated, schema) for schema in schemas}
    tables["quarantine"] = filter_malformed(validated).hint("rebalance")
    run_concurrently(
        topic_log.sparkSession,
        *(partial(save_table, df, f"{output}/{name}") for name, df in tables.items()),
    )
    return validated


def purge_blocked(documents: StoredTable, stop_list: DataFrame) -> DataFrame:
    """Delete the rows of blocked products from a stored table, and return the deleted rows.

    Only the affected partitions are rewritten, and they are swapped in atomically.
    """
    return documents.delete(stop_list.select("product_id"))
