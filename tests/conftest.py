"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import made_up_tables
from wellatlas.frames import create_literal_df
from wellatlas.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a sample dataset large enough for statistical checks."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with many nulls, ties, duplicates, skewed keys and edge-case strings."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every input table is empty."""
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    spark.conf.set(BROADCAST_BYTES_KEY, "0")
    spark.conf.set(ROWS_PER_TASK_KEY, "20")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for key in (
        BROADCAST_BYTES_KEY,
        ROWS_PER_TASK_KEY,
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        spark.conf.unset(key)


@pytest.fixture(params=["small input", "large input"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default size thresholds and once with ``tight_limits``."""
    if request.param == "large input":
        request.getfixturevalue("tight_limits")
