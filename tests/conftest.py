"""Shared fixtures for the Spark session and source tables."""

import os
from pathlib import Path

import pytest

from courtlens.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This time zone has a one-hour DST gap on 2020-03-08, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("courtlens tests", settings=settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Realistic source tables with about 20,000 pass records."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_tables() -> Path:
    """Source tables with ten times as many rows as ``sample_tables``."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    """Small edge-case source tables with ties, duplicates and malformed values."""
    from tests.odd_rows import generate_edge_case_tables
    from tests.support import write_tables

    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


def _sample_data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor
