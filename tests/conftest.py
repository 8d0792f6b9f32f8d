"""Shared fixtures, including a single Spark session and the sample tables under TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from marketflow.operators.ordering import HOT_GROUP_SETTING
from marketflow.session import build_session, temporary_settings
from tests.builders import TARGET_SCHEMA, table
from tests.comparison import connect_duckdb

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    # Fail any test that produces an implicit cross join.
    "spark.sql.crossJoin.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Tests write many small files, so avoid creating a checksum file for each one.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("marketflow tests", "local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def targets(spark):
    broker = ("b1", "main", "s", "main", "broker")
    worker = ("c1", "sink", "s", "connect", "connect")
    return table(spark, TARGET_SCHEMA, [broker, worker])


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, spark):
    """Run a test twice: with default settings, then with even tiny groups treated as skewed and split into ranges."""
    skew_settings = {
        HOT_GROUP_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(
        spark, skew_settings if request.param == "split groups" else {}
    ):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
