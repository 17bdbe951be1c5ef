"""Shared fixtures for the local SparkSession and the test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables, write_tables
from weirhouse import Connection
from weirhouse.plans.inputs import TRUSTED, Inputs
from weirhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "weirhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many short queries, so the JVM's C1 JIT compiler is sufficient.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -Dderby.stream.error.method=java.io.Writer.nullWriter"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _scale_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _scale_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _scale_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_inputs(spark, odd_dir, tmp_path) -> Inputs:
    """Return inputs for the edge-case tables, with a per-test run directory."""
    return Inputs(spark, odd_dir, str(tmp_path / "run"))


@pytest.fixture
def connection(odd_inputs) -> Connection:
    """Return a pre-authorised connection to a warehouse containing the edge-case ledger."""
    return odd_inputs.connect(TRUSTED, "stock_moves")
