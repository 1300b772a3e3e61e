"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from spinlake.session import build_session, build_local_settings
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = build_local_settings(8, "4g") | {
        # The +05:45 UTC offset exposes any job that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the path to the smallest dataset, for comparisons with slow brute-force implementations."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def typical() -> str:
    """Return the path to a dataset covering a few hundred users over five weeks."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to a dataset with a few thousand users, for accuracy tests."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset with ties, nulls, duplicates and boundary values."""
    return samples.write_folder(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset of empty tables."""
    return samples.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the typical and edge-case datasets."""
    return request.getfixturevalue(request.param)
