"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage and the dataset directory. All
stages except the last preserve the input columns. Null text is treated as empty. See each stage's
operator for how null ids, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.decontamination import drop_contaminated
from marketflow.llm.near_duplicates import drop_near_duplicates
from marketflow.llm.packing import pack_pieces
from marketflow.llm.quality import filter_by_quality
from marketflow.llm.queries import (
    PASSAGE_WORDS,
    QUALITY_THRESHOLD,
    build_quality_model,
    tokenize_documents,
)
from marketflow.llm.repeats import remove_repeats
from marketflow.plans.dataset import Dataset
from marketflow.workspace import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    return filter_by_quality(
        docs, build_quality_model(docs, Dataset(spark, sf_dir)), QUALITY_THRESHOLD
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each repeated passage and recompute ``n_chars`` for non-null text.

    A passage has at least ``PASSAGE_WORDS`` words or 400 bytes. Documents emptied by this step are dropped.
    """
    deduplicated_df = remove_repeats(docs, min_words=PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ``ids`` and pack the chunks into training sequences."""
    return pack_pieces(tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next stage to read."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
