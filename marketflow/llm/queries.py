"""Queries that run the corpus operators on a directory of tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import repeats, warc
from marketflow.llm.decontamination import flag_contamination
from marketflow.llm.documents import to_utf8_bytes, sanitize_text
from marketflow.llm.extraction import extract_main_text
from marketflow.llm.near_duplicates import find_near_duplicate_groups
from marketflow.llm.packing import SEQUENCE_CAPACITY, pack_pieces
from marketflow.llm.pigeonhole import to_hex
from marketflow.llm.quality import QualityModel, score_quality, train_quality
from marketflow.llm.sharding import assign_shards
from marketflow.llm.tokenizing import tokenize_pieces
from marketflow.llm.toxicity import score_toxicity, train_toxicity
from marketflow.plans.dataset import Dataset

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# A repeated passage of over 50 words counts even if it is shorter than the byte window.
PASSAGE_WORDS = 51


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_quality_model(docs: DataFrame, dataset: Dataset) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    return train_quality(docs, dataset.table("labels").filter(~is_held_out()))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_CAPACITY, by_word=True
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicates as revisit records, and read back the record metadata."""
    dataset = Dataset(spark, data_dir)
    archives = warc.write_archives(
        warc.pages_to_chunks(dataset.table("pages")), dataset.output("warc")
    )
    records = warc.index_records(warc.read_chunks(archives))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_chunks",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Non-toxic labels are used only to estimate the class prior."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    labels = dataset.table("labels").filter(~is_held_out())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity(
        docs.filter(~is_held_out()), labels.filter(F.col("toxic") == 1), prior
    )
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with the kNN classifier."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    return _select_predictions(
        score_quality(docs, build_quality_model(docs, dataset)), QUALITY_THRESHOLD
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 400-byte substrings, including first occurrences.

    Passages of over 50 words are often shorter than that; ``n_repeated_passage_bytes`` counts their repeated bytes.
    """
    docs = Dataset(spark, data_dir).table("documents")
    marked = repeats.mark_repeats(
        docs, keep_first=False, min_words=PASSAGE_WORDS, word_column="passages"
    )
    return marked.select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        repeats.count_removed_bytes().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.retained_bytes(), 256).alias("kept_sha256"),
        repeats.count_removed_bytes("passages").alias("n_repeated_passage_bytes"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(Dataset(spark, data_dir).table("pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal byte size, clustered by document size, line length and script.

    All three features derive from the text, so identical texts share a shard unless they would unbalance it.
    """
    size = F.length(to_utf8_bytes()).cast("long") + 1
    features = (
        Dataset(spark, data_dir)
        .table("documents")
        .select(
            "doc_id",
            size.alias("size"),
            F.crc32(to_utf8_bytes()).alias("text_crc32"),
            F.log(size / (F.regexp_count(sanitize_text(), F.lit("\n")) + 1)).alias(
                "log_line_bytes"
            ),
            (size / (F.length(sanitize_text()) + 1)).alias("bytes_per_char"),
        )
    )
    dimensions = [F.log("size"), "log_line_bytes", "bytes_per_char"]
    sharded = assign_shards(
        features, dimensions, "size", shards=SHARDS, group="text_crc32"
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, returning each piece with a checksum of its ids."""
    pieces = tokenize_documents(Dataset(spark, data_dir).table("documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a word 13-gram from a benchmark item, allowing up to two substitutions."""
    dataset = Dataset(spark, data_dir)
    flagged = flag_contamination(dataset.table("documents"), dataset.table("benchmark"))
    return flagged.select(
        "doc_id", "contaminated", "n_items", "matched_words", "first_item_id"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(Dataset(spark, data_dir).table("documents"))
    return groups.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )
