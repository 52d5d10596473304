"""Write pages as WARC archives and read archives as rows, streaming on the executors.

Folders must be on a file system that the executors share and pyarrow can open: a mounted path,
HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    nullif,
    sha2,
    timestamp_add,
    translate,
    try_to_timestamp,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.folders import Folder
from daybook.llm.batches import CHUNK_SIZE, chunk_slices
from daybook.llm.warc_records import build_capture_record, read_captures
from daybook.operators.partitioning import lookup_join
from daybook.scratch import materialize

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "name string, records bigint, bytes bigint"
_CAPTURE_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, url string,"
    " captured_at string, page_id bigint, refers_to bigint, payload_bytes bigint,"
    " payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
) -> None:
    """Write one record per `(page_id, url, html)` row to a folder with no existing archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id is written as a response and the others as revisits. Duplicate rows of that page are all
    responses. A null html defaults to empty, a null url to `about:blank` and a missing timestamp
    to the epoch. A null id stays null.

    Files are renamed only when complete and committed only when listed in the manifest, so a task
    failure cannot drop or duplicate records.
    """
    target = Folder(pages.sparkSession, folder)
    if (target / _MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds archives")
    uri = target.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_capture_record(**page)
            for batch in batches
            for row_slice in chunk_slices(batch["payload"])
            for page in batch[row_slice].to_pylist()
        )
        for file_index, first_record in enumerate(records):
            entry = _write_file(
                uri, file_index, chain([first_record], records), file_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        _format_utc_timestamp(lit(None) if captured_at is None else captured_at).alias(
            "date"
        ),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    planned = _plan_revisits(captures, min_revisit_bytes)
    planned.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        (target / _MANIFEST).path
    )


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(file, records, bytes)` for each archive that `write_archives` wrote to `folder`."""
    target = Folder(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((target / _MANIFEST).path)
    file_uri = concat(lit(target.qualified() + "/"), "name")
    return manifest.select(file_uri.alias("file"), "records", "bytes")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit from the `.warc.gz` URIs in the `file` column.

    `offset` and `length` locate the record in its file. A corrupt archive fails the job.
    """
    schema = StructType.fromDDL(_CAPTURE_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            file_system, path = _resolve_uri(file)
            with file_system.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as data:
                rows, n_bytes = [], 0
                for capture in read_captures(data):
                    rows.append(capture | {"file": file})
                    n_bytes += capture["length"] + len(capture["payload"] or b"")
                    if n_bytes >= CHUNK_SIZE:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, n_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned_files = files.select("file").repartitionByRange(
        max(files.count(), 1), "file"
    )
    captures = partitioned_files.mapInArrow(read_partition, schema)
    return captures.withColumn("captured_at", try_to_timestamp("captured_at"))


def _plan_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`, the id of the page that stores a duplicate's payload.

    Groups by digest rather than by payload, and splits skewed digests in the join.
    """
    hashed = captures.withColumn("digest", unhex(sha2("payload", 256)))
    originals = (
        hashed.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        hashed, materialize(originals), ["digest"], "left", split_by="page_id"
    )
    return joined.withColumn("refers_to", nullif("refers_to", "page_id")).drop("digest")


def _format_utc_timestamp(timestamp: Column) -> Column:
    seconds = coalesce(unix_seconds(timestamp.cast("timestamp")), lit(0))
    utc = timestamp_add("SECOND", seconds, lit("1970-01-01").cast("timestamp_ntz"))
    return concat(translate(utc.cast("string"), " ", "T"), lit("Z"))


def _write_file(
    folder: str, file_index: int, records: Iterator[bytes], file_bytes: int
) -> dict:
    """Write records until the file reaches `file_bytes`, and return its manifest entry.

    A retry with the same records produces the same file name.
    """
    task = TaskContext.get()
    file_system, path = _resolve_uri(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/attempt-{task.taskAttemptId()}.open"
    hasher = xxhash.xxh3_64()
    n_records = 0
    n_bytes = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        for record in records:
            n_bytes, n_records = n_bytes + out.write(record), n_records + 1
            hasher.update(record)
            if n_bytes >= file_bytes:
                break
    name = f"part-{task.partitionId():05}-{file_index:03}-{hasher.hexdigest()}.warc.gz"
    file_system.move(temp_path, f"{path}/{name}")
    return {"name": name, "records": n_records, "bytes": n_bytes}


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path of an unescaped Hadoop URI, escaping it for pyarrow."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))
