"""CLI commands that run the corpus operators on input and output paths.

Each command writes Parquet files or WARC archives to a new ``output`` path. Commands that filter or clean
documents preserve the input columns, so they can be chained.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from marketflow.cli import add_subcommands
from marketflow.llm import (
    fingerprints,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    toxicity,
    warc,
)
from marketflow.llm.decontamination import drop_contaminated
from marketflow.llm.extraction import extract_main_text
from marketflow.llm.queries import QUALITY_THRESHOLD
from marketflow.llm.tokenizing import tokenize_pieces
from marketflow.session import build_session
from marketflow.sources.tables import read_table
from marketflow.workspace import store

COMMANDS: dict[str, Callable[..., None]] = {}

SHARD_BYTES = 1024**3


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="marketflow.llm", description="Training data for language models."
    )
    arguments = vars(add_subcommands(parser, COMMANDS).parse_args(argv))
    name = arguments.pop("command")
    COMMANDS[name](build_session(f"marketflow {name}"), **arguments)


def _command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def write_warc(
    spark: SparkSession,
    pages: str,
    output: str,
    archive_bytes: int = warc.ARCHIVE_BYTES,
) -> None:
    """Write pages to WARC archives, storing duplicates of large payloads as revisit records."""
    warc.write_archives(
        warc.pages_to_chunks(read_table(spark, pages)), output, archive_bytes
    )


@_command
def read_warc(
    spark: SparkSession, archives: str, output: str, chunk_bytes: int = warc.CHUNK_BYTES
) -> None:
    """Stream a directory of WARC archives into a table of size-limited chunks."""
    warc.read_chunks(warc.list_archives(spark, archives), chunk_bytes).write.parquet(
        output
    )


@_command
def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Extract each page's main text into a document, using page_id as doc_id."""
    extract_main_text(read_table(spark, pages)).selectExpr(
        "page_id AS doc_id", "url", "text"
    ).write.parquet(output)


@_command
def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = QUALITY_THRESHOLD,
) -> None:
    """Filter documents with a nearest-neighbour quality classifier trained on the labels."""
    docs = read_table(spark, documents)
    quality.filter_by_quality(
        docs, quality.train_quality(docs, read_table(spark, labels)), threshold
    ).write.parquet(output)


@_command
def score_toxicity(
    spark: SparkSession, documents: str, toxic_ids: str, prior: str, output: str
) -> None:
    """Add a toxicity score from a model trained on confirmed toxic ids and the toxic class prior."""
    docs = read_table(spark, documents)
    model = toxicity.train_toxicity(docs, read_table(spark, toxic_ids), float(prior))
    toxicity.score_toxicity(docs, model).write.parquet(output)


@_command
def fingerprint(
    spark: SparkSession, documents: str, output: str, radius: int = fingerprints.RADIUS
) -> None:
    """Compute each document's fingerprint and count its neighbours within the Hamming radius."""
    fingerprints_df = store(
        fingerprints.fingerprint_texts(read_table(spark, documents)), "fingerprints"
    )
    fingerprints.count_neighbours(fingerprints_df, radius).write.parquet(output)


@_command
def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    max_distance: int = near_duplicates.MAX_DISTANCE,
) -> None:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    near_duplicates.drop_near_duplicates(
        read_table(spark, documents), max_distance=max_distance
    ).write.parquet(output)


@_command
def remove_repeats(
    spark: SparkSession, documents: str, output: str, min_bytes: int = repeats.MIN_BYTES
) -> None:
    """Deduplicate repeated passages, keeping the first occurrence of each."""
    repeats.remove_repeats(read_table(spark, documents), min_bytes).write.parquet(
        output
    )


@_command
def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop the documents that overlap a benchmark item."""
    drop_contaminated(
        read_table(spark, documents), read_table(spark, benchmark)
    ).write.parquet(output)


@_command
def shard(
    spark: SparkSession,
    documents: str,
    dimensions: str,
    size: str,
    output: str,
    target_bytes: int = SHARD_BYTES,
) -> None:
    """Write document shards clustered by the comma-separated numeric columns and balanced by the size column."""
    docs = read_table(spark, documents)
    sharding.write_shards(
        sharding.assign_shards(docs, dimensions.split(","), size, target_bytes), output
    )


@_command
def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: str,
    output: str,
    capacity: int = packing.SEQUENCE_CAPACITY,
) -> None:
    """Encode documents with a tokenizer file, append the end token id, and pack them into training sequences."""
    pieces = tokenize_pieces(
        read_table(spark, documents), tokenizer, int(end_id), capacity
    )
    packing.assemble_sequences(packing.pack_pieces(pieces, capacity)).write.parquet(
        output
    )
