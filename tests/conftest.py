"""Shared fixtures for the Spark session, sample datasets and small test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stallwise.session import build_session
from tests import building, roughening


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with DST and a negative offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("stallwise-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sf0.01 sample, injecting nulls, edge-case values, duplicates and hot keys."""
    output_dir = tmp_path_factory.mktemp("rough")
    roughening.write_dirty_copy(samples / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a seller table from dicts.

    IDs auto-increment, and other unspecified columns default to null.
    """
    return lambda name, *rows: building.make_seller_table(spark, name, rows)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    """Create an empty directory for incoming files."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the maximum partition size so Spark splits files of only a few kilobytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def plan_of(spark: SparkSession, capsys: pytest.CaptureFixture) -> Iterator[Callable]:
    """Yield a function that returns a DataFrame's query plan.

    Automatic broadcast joins are disabled to simulate large tables.
    """

    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
