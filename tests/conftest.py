"""Shared Spark session and sample data fixtures."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook.plans.feeds import ISSUES, Layers
from daybook.session import build_session
from tests.support.dirty_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            # The sample data has timestamps in this time zone's DST gap on 2026-03-08.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Let streaming queries and later tests reuse the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Set session configs for one test. They are unset on teardown, not restored."""
    changed_keys = []

    def set_conf(conf: Mapping[str, str]) -> None:
        for key, value in conf.items():
            changed_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def data_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_dirty_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def layers(spark: SparkSession, tmp_path: Path) -> Layers:
    return Layers.under(spark, ISSUES, str(tmp_path), f"test_{uuid.uuid4().hex}")


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
