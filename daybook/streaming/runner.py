"""Start a streaming job, or replay stored tables through one."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybook.folders import Folder
from daybook.scratch import create_scratch_folder

_STREAMING = "org.apache.spark.sql.execution.streaming"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE = {
    _PROVIDER: f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition for both sides of a join, instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a local filesystem, the default checkpoint file manager spawns a process for every rename.
_LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a streaming query, resuming from `checkpoint_path` if a checkpoint exists.

    State grows without bound when there is no watermark, so it is kept in RocksDB rather than on
    the heap, with one partition per core. Explicit session settings take precedence.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    if spark.conf.get(_PROVIDER, None) is None:
        defaults |= _ROCKSDB_STATE
    if Folder(spark, checkpoint_path).is_local():
        defaults |= _LOCAL_CHECKPOINTS
    with _temporary_conf_defaults(spark, defaults):
        return writer.option("checkpointLocation", checkpoint_path).start()


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    num_chunks: int = 3,
) -> None:
    """Feed tables to `job` as file streams, each hash-split into `num_chunks` unordered chunks.

    The job is stopped after the first chunk and resumed from its checkpoint for the rest, so a
    replay also exercises restart recovery.
    """
    spark = tables[0].sparkSession
    root = Folder(spark, create_scratch_folder(spark, "replay"))
    sources = [
        _StreamInputFolder(df, root / f"table-{n}", num_chunks)
        for n, df in enumerate(tables)
    ]
    for chunk_ids in (range(1), range(1, num_chunks)):
        query = start(
            spark,
            job(*(source.stream() for source in sources)),
            (root / "progress").path,
        )
        try:
            for chunk_id in chunk_ids:
                for source in sources:
                    source.deliver(chunk_id)
                query.processAllAvailable()
        finally:
            query.stop()


class _StreamInputFolder:
    """A file stream source directory that receives staged chunks of a table one at a time."""

    def __init__(self, df: DataFrame, root: Folder, num_chunks: int) -> None:
        self._schema = df.schema
        self._prepared = root / "prepared"
        self._watched = root.make_child("watched")
        chunked_df = df.withColumn("delivery", pmod(xxhash64(*df.columns), num_chunks))
        chunked_df.write.partitionBy("delivery").parquet(self._prepared.path)

    def stream(self) -> DataFrame:
        reader = self._watched.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._watched.path)

    def deliver(self, chunk_id: int) -> None:
        name = f"delivery={chunk_id}"
        if (self._prepared / name).exists():
            (self._prepared / name).move_to(self._watched / name)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
