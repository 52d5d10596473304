"""Hadoop FileSystem wrappers for operations that Spark's DataFrame API does not provide."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Use a custom commit marker because clusters can disable Spark's _SUCCESS file.
_COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class Folder:
    """A path on the local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def is_committed(self) -> bool:
        """Return whether `OwnedFolder.commit` completed for this folder."""
        return (self / _COMMITTED).exists()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._hadoop_path)
        return sorted(child.getPath().getName() for child in children)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_child(self, name: str) -> OwnedFolder:
        """Create a subfolder, raising `FileExistsError` if it already exists."""
        child = OwnedFolder(self.spark, (self / name).path)
        if child.exists():
            raise FileExistsError(child.path)
        if not self._file_system.mkdirs(child._hadoop_path):
            raise OSError(f"could not create {child.path}")
        return child

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._file_system.create((self / name)._hadoop_path).close()

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by `Folder.make_child` in this run. Only these folders can be deleted."""

    def commit(self, df: DataFrame) -> None:
        """Write `df` as Parquet and add the commit marker. Delete the folder if the write fails."""
        try:
            df.write.mode("append").parquet(self.path)
        except Exception:
            self.remove()
            raise
        self.mark(_COMMITTED)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
