import os
from functools import cache
from pathlib import Path

import pytest

from riskloom import start_session
from tests.support import SqlEngine


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def sql_engine():
    """Return a factory that creates one DuckDB engine per table folder, with results cached for the session."""
    return cache(SqlEngine)
