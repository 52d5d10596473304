"""Filter billions of small records down to those with duplicate keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.batches import (
    pack_by_bucket,
    packed_schema,
    run_positions,
    unpack_columns,
)

Records = dict[str, np.ndarray]

_RECORDS_PER_BATCH = 500_000
_SQL_TYPES = {np.int32: "int", np.int64: "bigint"}


def find_duplicate_key_records(
    df: DataFrame,
    emit_records: Callable[[Iterator[pa.RecordBatch]], Iterator[Records]],
    dtypes: Mapping[str, type],
    expected_records: int,
) -> DataFrame:
    """Apply `emit_records` to `df` and return the records with a duplicate `key` (a 64-bit hash).

    Uses a single shuffle of packed columns. To prevent skew from hot keys, each batch sends at most
    two records per key to that key's bucket, which is enough to detect the duplicate. The rest are
    known duplicates and are distributed evenly across pass-through buckets.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(4 * parallelism, math.ceil(expected_records / _RECORDS_PER_BATCH))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _batch_records(emit_records(batches)):
            keys = records["key"]
            order = np.argsort(keys)
            overflow = np.sort(order[run_positions(keys[order]) >= 2])
            bucket_ids = keys % n_buckets
            bucket_ids[overflow] = (
                -1 - (bucket_ids.sum() + np.arange(len(overflow)) // 1024) % n_buckets
            )
            yield pack_by_bucket(
                bucket_ids, {n: records[n].astype(dtype) for n, dtype in dtypes.items()}
            )

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        records = unpack_columns(bucket, dtypes)
        if bucket["bucket"][0].as_py() < 0:
            return pa.table(records)
        _, inverse, counts = np.unique(
            records["key"], return_inverse=True, return_counts=True
        )
        return pa.table(records).filter(counts[inverse] > 1)

    schema = ", ".join(f"{name} {_SQL_TYPES[dtype]}" for name, dtype in dtypes.items())
    # Bucket assignment depends on the batch, so sort to keep batches deterministic on task retries.
    bucketed_df = df.sortWithinPartitions(*df.columns).mapInArrow(
        assign_buckets, packed_schema(dtypes)
    )
    return bucketed_df.groupBy("bucket").applyInArrow(select_duplicates, schema)


def _batch_records(chunks: Iterator[Records]) -> Iterator[Records]:
    def concat_buffer() -> Records:
        return {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in buffer[0]
        }

    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk["key"])
        if count >= _RECORDS_PER_BATCH:
            yield concat_buffer()
            buffer, count = [], 0
    if count:
        yield concat_buffer()
