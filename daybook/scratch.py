"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from daybook.folders import Folder, OwnedFolder
from daybook.functions.sql_text import string_sql

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the cluster's checkpoint directory and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    folder = checkpoint_dir.make_child(f"daybook-{purpose}-{uuid.uuid4().hex}")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch folders created in the block. Results must be stored elsewhere."""
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database for scratch tables and return its name.

    With a persistent catalog, the database is dropped at exit if the session is still active.
    """
    name = f"daybook_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {string_sql(create_scratch_folder(spark, 'catalog'))}"
    )

    def drop_database() -> None:
        if SparkSession.getActiveSession() is not None:
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")

    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(drop_database)
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch folder and return it as a Parquet scan.

    This truncates the lineage, enables column pruning, and gives the planner an accurate size.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()
