import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import datasets
from tonearm.session import get_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so startup overhead matters more than throughput.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.buffer.pageSize": "1m",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], None]:
    """Return a function that overrides a Spark config value for the duration of one test."""

    def override_conf(key: str, value: str) -> None:
        previous = spark.conf.get(key, None)
        spark.conf.set(key, value)
        request.addfinalizer(
            lambda: (
                spark.conf.unset(key)
                if previous is None
                else spark.conf.set(key, previous)
            )
        )

    return override_conf


@pytest.fixture
def without_broadcasts(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins, so joins are planned as they would be for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample catalogue (about 9,000 tracks)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the directory of a small edge-case catalogue in which a third of the tracks sound identical."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table exists but is empty."""
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the data directory selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_dir")
