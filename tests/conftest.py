import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strandgate.sources.output import Output
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_INPUT_CONF, QueryResults, settings


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that fails on implicit cross joins and codegen compile errors."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.codegen.fallback", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_result(spark, sample):
    return QueryResults(spark, sample)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, tmp_path / "output")
