"""Tests for the pipeline on a synthetic corpus with one injected case per stage."""

from string import ascii_letters

import pytest

import corpus_pipeline
from tests.builders import rows, table, write_parquet
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE, QUESTION = prose(900, 90), prose(901, 20)


def document(doc_id, text):
    return doc_id, text, "xx", None, len(text or "")


@pytest.fixture(scope="module")
def corpus():
    clean = [document(n, prose(n, 120)) for n in range(30)]
    # Deliberately corrupted so that the quality classifier rejects them.
    corrupted = [document(n, prose(n, 120).replace(" ", "$$$ ")) for n in range(30, 50)]
    injected = [
        document(50, clean[0][1].upper().lower() + " "),
        document(51, f"{prose(51, 200)} {PASSAGE}"),
        document(52, f"{PASSAGE}|{prose(52, 200)}"),
        document(53, f"{prose(53, 100)} {QUESTION}"),
    ]
    return clean + corrupted + injected


@pytest.fixture(scope="module")
def folder(corpus, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    write_parquet(path / "documents.parquet", DOCUMENT_SCHEMA, corpus)
    write_parquet(
        path / "labels.parquet",
        "doc_id bigint, quality int",
        [(n, int(n < 30)) for n in range(50)],
    )
    write_parquet(
        path / "benchmark.parquet", "item_id bigint, text string", [(1, QUESTION)]
    )
    return str(path)


def test_each_stage_removes_only_its_injected_case(spark, corpus, folder):
    snapshots = [corpus]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        snapshots.append(
            rows(stage(spark, table(spark, DOCUMENT_SCHEMA, snapshots[-1]), folder))
        )
    affected_ids = [
        {row[0] for row in set(before) - set(after)}
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert affected_ids == [set(range(30, 50)), {50}, {52}, {53}]
    assert set(snapshots[-1]) - set(corpus) == {document(52, f"|{prose(52, 200)}")}
    assert rows(corpus_pipeline.run(spark, folder), "doc_id") == [
        (row[0],) for row in snapshots[-1]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, prose(1, 99)),
        (3, prose(2, 99)),
        (3, prose(2, 99)),
        (4, prose(3, 30_000)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [document(*row) for row in edge_cases]),
        "score",
        "spans",
        "length",
    )
    result_df = stage(spark, docs_df, folder)
    ids = [doc_id for (doc_id,) in rows(result_df, "doc_id")]
    assert {None, 3, 4} <= set(ids) and ids.count(3) == (
        1 if name == "simhash_near_dedup" else 2
    )
    if stage is not corpus_pipeline.pack:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)
    assert rows(stage(spark, table(spark, DOCUMENT_SCHEMA, []), folder)) == []


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(
    spark, folder
):
    minimal_passage = " ".join(ascii_letters[:51])
    unspaced = prose(1, 120).replace(" ", "")
    fifty_words = " ".join(f"é{n}" for n in range(50))
    thirty_words = " ".join(f"ü{n}" for n in range(30))
    originals = [
        f"one {minimal_passage} two",
        f"three {fifty_words} four",
        f"five {thirty_words} six",
        unspaced,
    ]
    expected_by_text = {
        f"ча {minimal_passage} né": "ча  né",
        f"said «{minimal_passage}», then": "said  then",
        "wrapped " + minimal_passage.replace(" ", "\n"): "wrapped ",
        f"<{unspaced}>": "<>",
        f"tree {fifty_words} fort": f"tree {fifty_words} fort",
        f"{fifty_words} {thirty_words}": f"{fifty_words} {thirty_words}",
    }
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            document(*row)
            for row in enumerate([*originals, *expected_by_text, minimal_passage])
        ],
    )
    deduplicated_df = corpus_pipeline.deduplicate_passages(spark, docs_df, folder)
    assert rows(deduplicated_df) == [
        document(*row) for row in enumerate([*originals, *expected_by_text.values()])
    ]
