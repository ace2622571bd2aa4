"""Shared pytest fixtures, including the Spark session and the test data directory."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.support import LARGE_DATA_CONF, FakeTopic
from tidemill.session import build_session, session_settings
from tidemill.sources.tables import StoredTable

pytest.register_assert_rewrite("tests.comparison")

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tidemill-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.log.level": "ERROR",
        },
    )
    session.sparkContext.setSystemProperty("derby.system.home", str(temp_dir))
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths (salting, slicing, many tasks) even for small inputs."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Callable[[str], StoredTable]:
    """Return a factory that opens stored tables by name in the test's temporary directory."""
    return lambda name: StoredTable(spark, str(tmp_path / name))


@pytest.fixture
def eager_compaction(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the compaction threshold so that a few commits simulate a long-running stream."""
    monkeypatch.setattr("tidemill.sources.tables.COMPACT_AFTER_COMMITS", 2)


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
