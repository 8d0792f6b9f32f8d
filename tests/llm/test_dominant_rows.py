"""Data skew tests: a heavily duplicated row is distributed across tasks without changing the results."""

import pytest
from pyspark.sql import functions as F

from marketflow.llm import repeats, warc
from marketflow.llm.documents import expand_copies
from marketflow.session import temporary_settings
from marketflow.workspace import store
from tests.builders import rows, table
from tests.llm.corpus import make_documents_df, make_pages_df, prose

# Spark's default skew join handling, with size thresholds scaled down to the test tables.
SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
NUM_COPIES = 3000


@pytest.fixture
def small_skew(spark):
    with temporary_settings(spark, SKEW_JOIN_CONFIG):
        yield


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def has_skew_join(df, capsys):
    return "skew=true" in get_final_plan(df, capsys)


def test_copies_are_numbered_consecutively_across_partitions(spark):
    counts_df = table(
        spark, "name string, copies bigint", [("hot", 205), ("full", 10), (None, 1)]
    )
    expanded = rows(
        expand_copies(counts_df, block_copies=10),
        "name",
        "copy_no",
        F.spark_partition_id(),
    )
    expected = [
        (None, 1),
        *(("full", n) for n in range(1, 11)),
        *(("hot", n) for n in range(1, 206)),
    ]
    assert [row[:2] for row in expanded] == expected
    assert (
        len({partition_id for name, _, partition_id in expanded if name == "hot"}) > 3
    )


def test_heavily_duplicated_page_uses_skew_join_and_is_archived_once(
    spark, small_skew, capsys
):
    pages_df = make_pages_df(
        spark,
        [(1, "u", "x" * 1000)] * NUM_COPIES
        + [(2, "v", "y" * 1000)]
        + [(3, "w", "small")] * 5,
    )
    chunks_df = warc.pages_to_chunks(pages_df)
    assert has_skew_join(chunks_df, capsys)
    by_page_and_type = chunks_df.groupBy(
        F.col("headers")["page-id"].alias("page"),
        F.col("headers")["warc-type"].alias("kind"),
    )
    assert rows(
        by_page_and_type.agg(
            F.count_distinct("record_id").alias("records"),
            F.sum(F.length("data")).alias("bytes"),
        )
    ) == [
        ("1", "response", 1, 1000),
        ("1", "revisit", NUM_COPIES - 1, 0),
        ("2", "response", 1, 1000),
        ("3", "response", 5, 25),
    ]


def test_payloads_are_shuffled_once_for_unique_and_duplicate_pages(
    spark, small_skew, capsys
):
    pages_df = store(
        make_pages_df(spark, [(1, "u", "x" * 1000)] * 2 + [(2, "v", "y" * 1000)]),
        "pages",
    )
    plan = get_final_plan(warc.pages_to_chunks(pages_df), capsys)
    assert sum("FileScan" in line and "html" in line for line in plan.splitlines()) == 1


def test_heavily_duplicated_document_uses_skew_join_and_enters_suffix_array_once(
    spark, small_skew, capsys, monkeypatch
):
    skew_join_flags = []

    def store_spy(df, purpose):
        if purpose == "runs":
            skew_join_flags.append(has_skew_join(df, capsys))
        return store(df, purpose)

    monkeypatch.setattr(repeats, "store", store_spy)
    text = prose(1, 20)
    marked_df = repeats.mark_repeats(
        make_documents_df(spark, [(1, text)] * NUM_COPIES + [(2, f"<{text}>")]),
        min_bytes=60,
    )
    assert skew_join_flags == [True]
    assert rows(marked_df.groupBy("doc_id", "spans").count()) == [
        (1, [], NUM_COPIES),
        (2, [(1, 1 + len(text.encode()))], 1),
    ]
