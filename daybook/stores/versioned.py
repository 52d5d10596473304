"""Versioned tables with atomic full overwrites, so readers never see a partial write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.folders import Folder, OwnedFolder
from daybook.scratch import create_scratch_folder
from daybook.session import create_empty_df

_VERSION_PREFIX = "version-"


class VersionedTable:
    """A Parquet table stored in `path/version-N`. The highest committed version is current."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.path = path
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._written: list[OwnedFolder] = []

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        for name in reversed(self._versions()):
            if (self._root / name).is_committed():
                return self._spark.read.schema(self._schema).parquet(
                    (self._root / name).path
                )
        return create_empty_df(self._spark, self._schema)

    def replace(self, df: DataFrame) -> None:
        """Write `df` as the next version. It may be derived from the current version.

        The previous version is retained for active readers. Older versions are deleted only if
        this instance wrote them.
        """
        versions = self._versions()
        next_version = (
            int(versions[-1].removeprefix(_VERSION_PREFIX)) + 1 if versions else 1
        )
        folder = self._root.make_child(f"{_VERSION_PREFIX}{next_version:010d}")
        folder.commit(df)
        self._written.append(folder)
        while len(self._written) > 2:
            self._written.pop(0).remove()

    def _versions(self) -> list[str]:
        return [name for name in self._root.names() if name.startswith(_VERSION_PREFIX)]


def store_table(df: DataFrame, path: str | None) -> VersionedTable:
    """Write `df` as the next table version at `path`, or in a scratch folder if none is given."""
    spark = df.sparkSession
    table = VersionedTable(
        spark, path or create_scratch_folder(spark, "table"), df.schema
    )
    table.replace(df)
    return table
