"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelclock.catalog import QUERIES
from parcelclock.operators.skew import HOT_KEY_ROWS, LARGE_INPUT_BYTES
from parcelclock.session import build_session, settings
from tests.support.compare import to_sorted_rows
from tests.support.tables import add_files, generate_messy_tables, write_tables

# Force large-input plans on small data: disable broadcast joins and treat repeated keys as hot keys.
LARGE_INPUT_SETTINGS = {
    LARGE_INPUT_BYTES: "0",
    HOT_KEY_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a DST time zone, to verify that no result depends on the zone."""
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run a test with the query plans used for large inputs."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], Path]:
    """Return a function that maps a scale factor to its sample data folder."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return lambda scale: Path(os.environ["TEST_DATA_DIR"]) / scale


@pytest.fixture(scope="session")
def messy_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write tables with nulls, duplicates, ties and edge cases, each split across two files."""
    folder = tmp_path_factory.mktemp("messy")
    tables = generate_messy_tables(seed=1)
    for offset in (0, 1):
        add_files(folder, {name: rows[offset::2] for name, rows in tables.items()})
    return folder


@pytest.fixture(scope="session")
def no_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write all twelve input tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(sample_data, messy_data: Path, no_data: Path) -> dict[str, Path]:
    """Return the sample, messy and empty input folders by name."""
    return {"sample": sample_data("sf0.01"), "messy": messy_data, "empty": no_data}


@pytest.fixture(params=["sample", "messy", "empty"])
def any_data(request: pytest.FixtureRequest, folders: dict[str, Path]) -> Path:
    """Parametrize a test over the input folders."""
    return folders[request.param]


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a named query and returns sorted rows; omitted tables are empty."""

    def run_query(name: str, *args, **tables) -> list[tuple]:
        folder = write_tables(tmp_path / str(len(list(tmp_path.iterdir()))), **tables)
        return to_sorted_rows(QUERIES[name](spark, folder, *args))

    return run_query
