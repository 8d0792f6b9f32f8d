"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from marketflow.jobs.client_requests import search_catalog
from marketflow.jobs.concurrency import run_concurrently
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import with_group_rank
from marketflow.plans.metrics.queries import (
    counter_rates,
    cpu_usage,
    last_series_values,
)
from marketflow.plans.moderation.queries import blocked_item_records
from marketflow.plans.offers.queries import recommend_top_products
from marketflow.session import BROADCAST_SETTINGS, temporary_settings
from tests.builders import make_catalog_df, get_final_plan, rows, make_searches_df


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_top_products_prunes_columns_and_limits_before_shuffle(spark, data_dir):
    plan = get_final_plan(recommend_top_products(spark, data_dir))
    assert (
        "ReadSchema: struct<customer_id:string,items:array<struct<product_id:string>>>"
        in plan
    )
    assert "row_number(), 3, Partial" in plan


def test_counter_rates_partially_aggregates_before_first_of_two_shuffles(
    spark, data_dir
):
    _, _, pre_shuffle_plan = get_final_plan(counter_rates(spark, data_dir)).split(
        "Exchange "
    )
    assert "partial_collect_set" in pre_shuffle_plan


def test_metric_and_time_filters_are_pushed_down(spark, data_dir):
    assert "EqualTo(metric,process_cpu_seconds_total)" in get_final_plan(
        cpu_usage(spark, data_dir)
    )
    assert "GreaterThan(ts," in get_final_plan(last_series_values(spark, data_dir))


def test_records_are_parsed_once_and_topic_filter_is_pushed_down(spark, data_dir):
    plan = get_final_plan(blocked_item_records(spark, data_dir))
    assert "EqualTo(topic,items)" in plan
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition(spark, how):
    events_df = spark.range(200_000, numPartitions=8).select(
        "id", F.greatest(F.col("id") % 90, F.lit(60)).alias("key")
    )
    skew_join_settings = {
        **dict.fromkeys(BROADCAST_SETTINGS, "-1"),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df = join_lookup(
            events_df, events_df.filter("key < 80").groupBy("key").count(), "key", how
        )
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
        )


def test_group_rank_distributes_skewed_group_across_tasks(spark):
    events_df = spark.range(240_000, numPartitions=8).select(
        "id", F.greatest(F.col("id") % 90, F.lit(30)).alias("key")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_group_rank(events_df, ["key"], ["id"], "place").withColumn(
            "task", F.spark_partition_id()
        )
        ((task_count, rank_count),) = rows(
            ranked_df.filter("key = 30").agg(
                F.count_distinct("task"), F.count_distinct("place")
            )
        )
    assert task_count >= 3 and rank_count == events_df.filter("key = 30").count()


def test_concurrent_actions_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "caller")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["caller", 2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_search_does_not_broadcast_requests_or_documents(spark):
    plan = get_final_plan(
        search_catalog(
            make_catalog_df(spark, [{"name": "red lamp"}]),
            make_searches_df(spark, ["lamp"]),
        )
    )
    joins = re.findall(r"(\w+Join) \[(words|entry_no)#", plan)
    assert sorted(joins) == [("SortMergeJoin", "entry_no"), ("SortMergeJoin", "words")]
