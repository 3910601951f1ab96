"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from panelsmith import build_session
from tests import made_up
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with a time zone far from UTC, since no result may depend on the time zone."""
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths for hot keys, large files and non-broadcast joins."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to realistic tables of about 20,000 reports, or skip if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, duplicates, hot keys and unusual text."""
    return made_up.write_tables(made_up.odd_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every table with its schema but no rows."""
    tables = {name: table.slice(0, 0) for name, table in made_up.odd_tables().items()}
    return made_up.write_tables(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an eight-row raw file whose expected results were calculated by hand."""
    return made_up.write_tables(
        {"daily_panel": made_up.build_worked_example()},
        tmp_path_factory.mktemp("worked"),
    )
