"""Tests for stored tables, topics and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketflow.session import RUNTIME_SETTINGS, temporary_settings
from marketflow.sources import layouts
from marketflow.sources.layouts import by_day, by_hour, by_key, by_record_day
from marketflow.sources.ledgers import Ledger
from marketflow.sources.reductions import latest_revision_by_key, sum_by_key
from marketflow.sources.stored import MAX_FOLDERS, LoadId, StoredTable
from marketflow.sources.tables import backfill_stream, read_table, stream_table
from marketflow.sources.timelines import TimePartitionedTable
from marketflow.sources.topics import (
    LOG_SCHEMA,
    Topic,
    from_kafka_columns,
    repartition_for_producer,
    to_kafka_columns,
)
from marketflow.workspace import get_scratch_dir, get_shared_dir
from tests.builders import at, get_final_plan, make_log_df, record, rows, table

SUM_MERGE = sum_by_key(["key"], "n")


def counts(spark, **values):
    return table(spark, "key string, n bigint", values.items())


def collect_batches(stream_df, checkpoint_dir):
    batches = []
    writer = stream_df.writeStream.trigger(availableNow=True).foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df))
    )
    writer.start(checkpointLocation=str(checkpoint_dir)).awaitTermination()
    return batches


def test_merge_with_load_id_is_idempotent(spark, output):
    for _ in range(2):
        totals = StoredTable(spark, output, by_key("key", 4), SUM_MERGE)
        totals.merge(counts(spark, a=1, b=2), LoadId("feed", 0))
        totals.merge(counts(spark, a=10), LoadId("feed", 1))
        totals.merge(counts(spark, c=5), LoadId("other feed", 0))
    assert rows(read_table(spark, output)) == [("a", 11), ("b", 2), ("c", 5)]


def test_failed_load_leaves_table_unchanged(spark, output):
    totals = StoredTable(spark, output, by_key("key", 4))
    totals.append(counts(spark, a=1))
    failing_df = spark.range(4).select(
        F.lit("a").alias("key"),
        F.when(F.col("id") > 2, F.raise_error("stop")).alias("n"),
    )
    with pytest.raises(Exception, match="stop"):
        totals.replace(
            failing_df.withColumn("n", F.col("n").cast("long")), LoadId("feed")
        )
    assert rows(totals.read()) == [("a", 1)]
    totals.replace(counts(spark, a=2), LoadId("feed"))
    assert rows(totals.read()) == [("a", 2)]


def test_merge_writes_only_changed_keys(spark, output):
    totals = StoredTable(spark, output, by_key("key", 4), SUM_MERGE)
    totals.merge(counts(spark, **{f"k{n}": 1 for n in range(20_000)}))
    base_folders = set(totals.folders())
    for _ in range(MAX_FOLDERS + 1):
        totals.merge(counts(spark, **{f"k{n}": 1 for n in range(20)}))
        assert totals.read_latest().count() == 20
    assert base_folders < set(totals.folders()) and totals.superseded_folders()
    assert rows(read_table(spark, output).groupBy("n").count()) == [
        (1, 19_980),
        (MAX_FOLDERS + 2, 20),
    ]


def test_revision_writes_only_changed_rows_and_survives_compaction(spark, output):
    totals = StoredTable(spark, output, by_key("key", 2), latest_revision_by_key("key"))
    totals.append(counts(spark, a=1, b=1, c=1, d=1))
    snapshot_df = totals.read()
    totals.revise(
        totals.read(keys=counts(spark, a=0, b=0, c=0).drop("n")),
        counts(spark, a=1, b=7, e=1),
    )
    assert [rows(change_df) for change_df in totals.latest_change()] == [
        [("b", 1), ("c", 1)],
        [("b", 7), ("e", 1)],
    ]
    assert (totals.superseded_folders(), dict(rows(snapshot_df))["b"]) == ([], 1)
    for _ in range(2):
        assert dict(rows(read_table(spark, output))) == {"a": 1, "b": 7, "d": 1, "e": 1}
        assert rows(totals.read_latest()) == [("b", 7), ("e", 1)]
        totals.compact()
    assert spark.read.parquet(*totals.folders()).count() == 4
    totals.append(counts(spark, c=2))
    assert dict(rows(totals.read()))["c"] == 2


def test_tombstone_survives_partial_compaction(spark, output):
    totals = StoredTable(spark, output, by_key("key", 1), latest_revision_by_key("key"))
    totals.append(counts(spark, **{f"k{n}": n for n in range(20_000)}))
    totals.revise(counts(spark, k1=1), counts(spark))
    totals.append(counts(spark, k2=-2))
    totals.compact(most_folders=2)
    assert (len(totals.folders()), rows(totals.read().filter("n < 3"))) == (
        2,
        [("k0", 0), ("k2", -2)],
    )


def test_bucket_count_grows_with_table_size(spark, output, monkeypatch):
    monkeypatch.setattr(layouts, "BUCKET_BYTES", 2000)
    totals = StoredTable(spark, output, by_key("key", 1), SUM_MERGE)
    for _ in range(2):
        totals.merge(counts(spark, **{f"k{n}": 1 for n in range(300)}))
    totals.compact()
    assert totals.layout.buckets > 1
    assert (rows(totals.lookup("k7")), totals.read().count()) == ([("k7", 2)], 300)


def test_ledger_limits_folder_count_and_pushes_down_offset_filters(
    spark, tmp_path, output
):
    ledger = Ledger(spark, output, by_record_day())
    for offset in range(30):
        ledger.append(make_log_df(spark, [record("t", offset, None)]))
        assert len(ledger.folders()) <= MAX_FOLDERS
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            ledger.unseen(
                make_log_df(spark, [record("t", 29, None), record("t", 31, None)])
            )
        )
    assert "GreaterThanOrEqual(offset_no,29), LessThanOrEqual(offset_no,31)" in plan

    multi_partition_records = [
        record("t", 0, None, partition=partition) for partition in range(300)
    ]
    assert rows(
        ledger.unseen(make_log_df(spark, multi_partition_records * 2)), "partition_no"
    ) == [(n,) for n in range(1, 300)]
    batches = collect_batches(
        stream_table(spark, output).select("offset_no"), tmp_path / "progress"
    )
    assert batches == [[(offset,) for offset in range(30)]]


def test_lookup_reads_one_bucket_regardless_of_reader_layout(spark, output):
    keys = ["007", "7", "a/b=c", *"xyz"]
    StoredTable(spark, output, by_key("key", 4)).append(
        counts(spark, **dict.fromkeys(keys, 1))
    )
    result_df = StoredTable(spark, output, by_key("key", 99)).lookup("007")
    assert rows(result_df) == [("007", 1)]
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 1


def test_compaction_preserves_rows_and_applied_load_ids(spark, output):
    log_table = StoredTable(spark, output, by_key("key", 4))
    for batch_id in range(3):
        log_table.append(counts(spark, a=batch_id), LoadId("feed", batch_id))
    log_table.compact(most_folders=2)
    log_table.append(counts(spark, a=2), LoadId("feed", 2))
    assert (rows(log_table.read(), "n"), len(log_table.folders())) == (
        [(0,), (1,), (2,)],
        1,
    )


def test_empty_load_creates_readable_table(spark, output):
    empty_table = StoredTable(spark, output, by_key("key"))
    with pytest.raises(FileNotFoundError):
        empty_table.read()
    empty_table.append(counts(spark))
    assert (empty_table.read().dtypes, empty_table.read().count()) == (
        [("key", "string"), ("n", "bigint")],
        0,
    )


@pytest.mark.parametrize("layout", [by_day("ts"), by_hour("ts")])
def test_time_partitioned_table_replaces_rows_since_timestamp(spark, output, layout):
    def make_events_df(*seconds):
        return table(spark, "ts timestamp", [(at(second),) for second in seconds])

    events_table = TimePartitionedTable(
        spark, output, layout, latest_revision_by_key("ts")
    )
    events_table.append(make_events_df(-1, 5, 10, 40_000, 90_000))
    assert rows(events_table.since(F.lit(at(10)))) == [(10,), (40_000,), (90_000,)]
    events_table.revise(events_table.since(F.lit(at(10))), make_events_df(11))
    assert rows(events_table.read()) == [(-1,), (5,), (11,)]


def test_topic_offsets_are_contiguous_and_preserve_per_key_order(
    spark, output, any_group_size
):
    for start in (0, 40):
        messages = [
            (n, f"k{n % 7}".encode() if n % 5 else None, bytes([n]))
            for n in range(start, start + 40)
        ]
        Topic(spark, output, "t").append(
            table(spark, "n int, record_key binary, record_value binary", messages),
            ["n"],
        )
    topic = Topic(spark, output, "t", partitions=9)
    stored_rows = rows(
        topic.read(), "partition_no", "offset_no", "record_key", "record_value"
    )
    expected_offsets = [
        (partition, offset)
        for partition, end_offset in enumerate(topic.end_offsets())
        for offset in range(end_offset)
    ]
    assert [row[:2] for row in stored_rows] == expected_offsets
    assert (len(topic.end_offsets()), len(stored_rows)) == (3, 80)
    for key in {row[2] for row in stored_rows} - {None}:
        partitions, _, _, values = zip(*(row for row in stored_rows if row[2] == key))
        assert len(set(partitions)) == 1 and list(values) == sorted(values)
    assert rows(topic.read().filter(topic.in_latest_append()), "record_value") == [
        (bytes([n]),) for n in range(40, 80)
    ]


def test_kafka_column_mapping_round_trip(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    log_df = from_kafka_columns(
        table(spark, kafka_schema, [(b"k", b"v", "t", 1, 2, at(3))])
    )
    assert log_df.schema == table(spark, LOG_SCHEMA, []).schema
    assert rows(to_kafka_columns(log_df), "topic", "key", "value") == [
        ("t", b"k", b"v")
    ]


def test_producer_repartition_colocates_each_key_in_offset_order(spark):
    log_df = make_log_df(
        spark, [("t", 0, 99 - n, at(0), bytes([n % 5]), None) for n in range(100)]
    ).repartition(4)
    producer_rows = (
        repartition_for_producer(log_df)
        .select("record_key", F.spark_partition_id(), "offset_no")
        .collect()
    )
    for key in range(5):
        partition_ids, offsets = zip(
            *(row[1:] for row in producer_rows if row.record_key[0] == key)
        )
        assert len(set(partition_ids)) == 1 and list(offsets) == sorted(offsets)


@pytest.mark.parametrize(
    ("files", "may_copy", "expected"), [(1, True, 3), (1, False, 1), (6, False, 3)]
)
def test_backfill_delivers_each_row_exactly_once_across_batches(
    spark, tmp_path, files, may_copy, expected
):
    spark.range(100, numPartitions=files).write.parquet(str(tmp_path / "table"))
    batches = collect_batches(
        backfill_stream(spark, str(tmp_path / "table"), 3, may_copy),
        tmp_path / "progress",
    )
    assert len(batches) == expected
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(100)
    ]


def test_batches_are_bounded_by_bytes(spark, tmp_path):
    spark.range(100, numPartitions=3).write.parquet(str(tmp_path / "table"))
    assert (
        len(
            collect_batches(
                stream_table(spark, str(tmp_path / "table"), bytes_per_batch=10),
                tmp_path / "progress",
            )
        )
        == 3
    )


def test_read_table_does_not_modify_session_settings(spark, data_dir):
    session = spark.newSession()
    read_table(session, f"{data_dir}/metric_rules.parquet")
    assert not any(session.conf.get(name, None) for name in RUNTIME_SETTINGS)


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    get_shared_dir(spark)
    assert get_scratch_dir(spark, "job").startswith(get_shared_dir(spark))
    assert get_scratch_dir(spark, "job") != get_scratch_dir(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_a_cluster(master):
    fake_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))
