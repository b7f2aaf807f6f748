from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook import build_session
from tests.support.college import CollegeBuilder


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items) -> None:
    """Reorder tests so that the background job checks start first and are awaited last."""
    background_tests = [item for item in items if "checks" in item.fixturenames]
    other_tests = [item for item in items if "checks" not in item.fixturenames]
    items[:] = [*background_tests[:1], *other_tests, *background_tests[1:]]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny queries, for which higher JIT tiers only add overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark) -> Callable[[dict], SparkSession]:
    """Return a factory for sessions with config overrides that leave the shared session unchanged."""

    def create_session(settings: dict) -> SparkSession:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, str(value))
        return session

    return create_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def college(tmp_path) -> CollegeBuilder:
    return CollegeBuilder(tmp_path / "records")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
