import os
from pathlib import Path

import pytest

from cartilha.lake import Lake
from cartilha.runtime import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("session")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the input tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small input tables of edge cases and return their directory."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture
def lake_dir(tmp_path) -> Path:
    return tmp_path / "the lake"


@pytest.fixture
def lake(spark, lake_dir) -> Lake:
    return Lake(spark, lake_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
