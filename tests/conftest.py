"""Shared fixtures: the Spark session and the datasets used to compare query results."""

from __future__ import annotations

import os
import sys

import duckdb
import pytest

from citeflow.session import create_session
from citeflow.sources.tables import TABLE_SCHEMAS
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables

# "awkward" (edge cases) and "empty" are generated here; any other name is a directory under TEST_DATA_DIR.
TABLE_SETS = os.environ.get("CITEFLOW_TEST_TABLES", "sf0.01,awkward,empty").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Fault injection tests cause repeated shuffle fetch failures in the same stage.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    if sys.platform == "linux":
        # The tests run thousands of tiny jobs, whose runtime is dominated by page faults and per-file process forks.
        jvm_options = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
        spark_conf["spark.driver.extraJavaOptions"] = jvm_options
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a sample dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        )
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection
