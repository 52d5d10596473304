"""Build a global index of captures by URL key and time using an external merge sort.

Each task sorts its captures into runs of bounded length and range-partitions them at shared
boundaries. The runs for each key range are shuffled to one task and merged with a loser tree.
Boundaries use the full sort key, so a hot URL's history is spread across adjacent shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    format_string,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from daybook.llm.batches import list_array, run_starts
from daybook.scratch import materialize

Item = TypeVar("Item")

_SAMPLES_PER_SHARD = 20
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
_SECONDS_BEFORE_EPOCH = 10**13


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style sort key, such as `com,example)/path?a=1&b=2`.

    Case, scheme, user info, `www.`, default ports, trailing slashes, the fragment and query
    parameter order are ignored. Null is treated as an empty string.
    """
    url = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(regexp_replace(host, r"^www\d*\.", ""), r"\.")), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        btrim(path, lit("/")),
        regexp_replace(array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"),
    )


def merge_capture_index(
    captures: DataFrame, run_rows: int = 10_000, shard_rows: int = 200_000
) -> DataFrame:
    """Add `url_key`, `shard` and `position` to the output of `read_archives` and drop payloads.

    Ordering by `(shard, position)` sorts the captures by URL key, time (nulls first), file and
    offset, so each URL's history is a contiguous range of the index.
    """
    seconds = nvl(unix_seconds("captured_at") + _SECONDS_BEFORE_EPOCH, lit(0))
    entries = materialize(
        captures.drop("payload", "shard", "position").withColumn(
            "url_key", url_key(col("url"))
        )
    )
    sort_key = format_string("%s %014d %s %019d", "url_key", seconds, "file", "offset")
    keyed_entries = entries.select(
        sort_key.cast("binary").alias("key"), struct("*").alias("entry")
    )
    boundaries = _sample_shard_boundaries(keyed_entries, shard_rows)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), run_rows):
                run = batch.slice(start, run_rows).sort_by("key")
                shard_ids = np.searchsorted(
                    boundaries, run["key"].to_numpy(zero_copy_only=False)
                )
                shard_starts = run_starts(shard_ids)
                shard_runs = list_array(
                    run.to_struct_array(), np.append(shard_starts, len(run))
                )
                yield pa.record_batch(
                    {"shard": shard_ids[shard_starts], "run": shard_runs}
                )

    def merge_runs(shard_runs: pa.Table) -> pa.Table:
        runs = shard_runs["run"].combine_chunks()
        keys = runs.values.field("key").to_pylist()
        offsets = runs.offsets.to_pylist()
        run_iters = [
            zip(keys[start:end], range(start, end))
            for start, end in zip(offsets, offsets[1:])
        ]
        order = [row_index for _, row_index in loser_tree_merge(run_iters)]
        shard_ids = np.full(len(order), shard_runs["shard"][0].as_py())
        merged = runs.values.field("entry").take(order).cast(entry_type)
        return pa.table(
            {"shard": shard_ids, "position": np.arange(len(order)), "entry": merged}
        )

    entry_type = to_arrow_type(entries.schema)
    run_schema = (
        StructType()
        .add("shard", "long")
        .add("run", ArrayType(keyed_entries.schema.toNullable()))
    )
    merged_schema = StructType().add("shard", "long").add("position", "long")
    return (
        keyed_entries.mapInArrow(sort_runs, run_schema)
        .groupBy("shard")
        .applyInArrow(merge_runs, merged_schema.add("entry", entries.schema))
        .select("shard", "position", "entry.*")
    )


def capture_histories(index: DataFrame) -> DataFrame:
    """Aggregate capture and version counts, time range and first index position by URL key."""
    return index.groupBy("url_key").agg(
        count("*").alias("n_captures"),
        count_distinct("payload_digest").alias("n_versions"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        F.min(struct("shard", "position")).alias("begins_at"),
    )


def loser_tree_merge(runs: Sequence[Iterator[Item]]) -> Iterator[Item]:
    """K-way merge sorted runs with one comparison per tree level (Knuth, section 5.4.1).

    Run i is leaf k + i, and each internal node stores the run that lost the comparison there.
    """
    k = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (k + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_shard_boundaries(keyed_entries: DataFrame, shard_rows: int) -> np.ndarray:
    """Estimate the shard boundary keys by sampling a few keys per shard."""
    n_rows = keyed_entries.count()
    parallelism = keyed_entries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_rows / shard_rows), 4 * parallelism)
    sample_modulus = max(n_rows // (n_shards * _SAMPLES_PER_SHARD), 1)
    sample = (
        keyed_entries.where(xxhash64("key") % sample_modulus == 0)
        .select("key")
        .distinct()
        .collect()
    )
    keys = sorted(bytes(row.key) for row in sample)
    step = max(len(keys) // n_shards, 1)
    return np.array(keys[step - 1 :: step], object)
