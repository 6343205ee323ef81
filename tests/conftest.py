from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from wickline.session import CHECKPOINT_DIR, build_session
from wickline.sources.inputs import Inputs
from wickline.sources.workspace import Workspace

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one with an unusual offset and DST shift.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample data directory for all scale factors. Skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Inputs:
    """Create small input tables of edge-case rows."""
    input_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build_tables().items():
        odd_tables.write(name, rows, input_dir / f"{name}.parquet")
    return Inputs(spark, str(input_dir))


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark session options, and unset them after the test."""
    changed_keys = set()

    def set_option(key: str, value: object) -> None:
        changed_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)
