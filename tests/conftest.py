"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerspark import session
from ledgerspark.sources.store import Store
from tests.odd_tables import odd_rows
from tests.support import LARGE_DATA_SETTINGS, require_sample_folder, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Hundreds of tiny jobs run faster without the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    spark_session = session.build_session("tests", options)
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return require_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return require_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("odd"), **odd_rows()).folder


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a path for a job's output and state, without creating it."""
    return str(tmp_path / "job")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record the table folders that ``Store`` opens for reading."""
    paths, original_load = set(), Store._load
    monkeypatch.setattr(
        Store,
        "_load",
        lambda store, table, folders: paths.update(folders)
        or original_load(store, table, folders),
    )
    return paths
