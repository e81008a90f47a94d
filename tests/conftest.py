"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import Folder
from skyledger.sources.inputs import INPUT_TABLES
from skyledger.sources.observation_table import ObservationTable
from skyledger.sources.quarantine import Quarantine
from tests.builders import (
    make_arrow_table,
    fill_observation_defaults,
    create_local_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def run_plan(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a function that runs a plan on input tables given as lists of rows. Omitted tables are empty."""

    def run(
        plan: Callable[[SparkSession, str], DataFrame], **tables: list[dict]
    ) -> DataFrame:
        input_dir = tmp_path_factory.mktemp("tables")
        tables["observations"] = fill_observation_defaults(
            tables.get("observations", [])
        )
        for name, columns in INPUT_TABLES.items():
            pq.write_table(
                make_arrow_table(columns, tables.get(name, [])),
                input_dir / f"{name}.parquet",
            )
        return plan(spark, str(input_dir))

    return run


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture
def table(folder: Folder) -> ObservationTable:
    return ObservationTable(
        folder / "observations", f"test_{uuid.uuid4().hex}.observations"
    )


@pytest.fixture
def quarantine(folder: Folder) -> Quarantine:
    return Quarantine(folder / "quarantine")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))
