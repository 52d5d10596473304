"""SparkSession helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Jobs run many small queries; these two settings reduce the per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; if `master` is omitted, spark-submit determines it.

    The library itself works in any session: no job depends on the session's time zone or on its
    partition overwrite mode.
    """
    builder = SparkSession.builder.appName("daybook")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def settings_applied(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so reading it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)
