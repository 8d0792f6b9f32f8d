"""Tests for the built-in corpus queries on the sample tables."""

import pytest
from pyspark.sql import functions as F

from marketflow.llm import queries
from marketflow.plans.dataset import Dataset
from marketflow.plans.statements import load_sql_statement
from tests.builders import rows, table
from tests.comparison import assert_same_rows, execute_sql


def test_archived_pages_match_reference_sql(spark, data_dir, duck):
    expected = execute_sql(duck, load_sql_statement(queries.archived_pages))
    assert_same_rows(queries.archived_pages(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, query, label):
    dataset = Dataset(spark, f"{data_root}/sf0.1")
    predictions_df = (
        query(spark, dataset.data_dir)
        .filter("held_out")
        .join(dataset.table("labels"), "doc_id")
    )
    recalls = rows(
        predictions_df.groupBy(label).agg(
            F.avg((F.col(label) == F.col("predicted")).cast("int"))
        )
    )
    assert [recall > 0.9 for _, recall in recalls] == [True, True]


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path, query):
    dataset = Dataset(spark, data_dir)
    dataset.table("documents").write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = {
        name: F.when(queries.is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("toxic", "quality")
    }
    dataset.table("labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    original_scores, flipped_scores = (
        dict(rows(query(spark, path), "doc_id", "score"))
        for path in (data_dir, str(tmp_path))
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.contamination_flags,
        queries.simhash_components,
    ],
)
def test_query_returns_one_row_per_document(spark, data_dir, query):
    assert rows(query(spark, data_dir), "doc_id") == rows(
        Dataset(spark, data_dir).table("documents"), "doc_id"
    )


def test_page_texts_contain_no_markup_or_footer(spark, data_dir):
    texts = rows(queries.page_texts(spark, data_dir), "text", "n_chars")
    assert len(texts) == Dataset(spark, data_dir).table("pages").count()
    assert all(
        0 < len(text) == length and "<p>" not in text and "·" not in text
        for text, length in texts
    )


def test_shards_are_balanced_and_sequences_are_densely_packed(spark, data_dir):
    shard_sizes = [
        size
        for _, size in rows(
            queries.document_shards(spark, data_dir).groupBy("shard").sum("size")
        )
    ]
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.15 * sum(shard_sizes) / 16
    sequence_lengths = [
        length
        for _, length in rows(
            queries.packed_pieces(spark, data_dir).groupBy("sequence_id").sum("length")
        )
    ]
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )


def test_repeated_passages_of_short_words_are_reported_separately_from_removed_bytes(
    spark, tmp_path
):
    # Synthetic texts: 51 words in 203 bytes, 50 words, and one word of 400 bytes.
    passages = [
        " ".join(f"a{n:02}" for n in range(51)),
        " ".join(f"b{n:02}" for n in range(50)),
        "c" * 400,
    ]
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        list(enumerate([*passages, *passages, None])),
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated_passage_bytes",
    )
    assert [counts for _, *counts in actual] == [[0, 203], [0, 0], [400, 0]] * 2 + [
        [0, 0]
    ]
