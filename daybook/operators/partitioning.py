"""Partitioning and join helpers that balance work across tasks despite data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from daybook.operators.sketches import find_heavy_hitters

# Keys below this share of rows are left to adaptive execution, which keeps the hot key list short.
_MIN_HOT_SHARE = 0.002
# A key with fewer rows than this is not worth salting.
_MIN_ROWS_PER_PART = 1_000
# Repartition a filtered scan when a split exceeds this multiple of the average rows per core.
_MAX_SPLIT_SKEW_RATIO = 1.25
# Maximum stored size of the lookup data that one task may load into a hash table.
_MAX_HASHED_BYTES = 16 << 20


def rebalance_scan(
    rows: DataFrame, key: str | Column, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores if it has fewer splits than the cluster has cores.

    JSON compresses so well that a small file can take minutes to parse. A large scan has enough
    splits and is returned unchanged, without a shuffle. `key` must differ from row to row.

    If `rows` is a subset, pass the filtered `scan` it was selected from. That scan is then checked
    for skew by counting rows per split, because one day of a large table may span very few splits.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        rows.rdd.getNumPartitions() < num_cores
        if scan is None
        else _is_skewed(scan, num_cores)
    )
    return rows.repartition(num_cores, key) if needs_repartition else rows


def key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate on the min/max range of `column` in `keys_df` to enable file skipping."""
    return col(column).between(*keys_df.agg(F.min(column), F.max(column)).first())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    split_by: str | Column,
    wide: bool = False,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting hot keys to avoid skew.

    A lookup under the session's broadcast threshold needs no shuffle. Otherwise one pass over the
    join keys finds those that exceed the target row count for a task. Each hot key is salted in
    proportion to its row count, and only the lookup rows of hot keys are replicated. `rows` is
    then read twice, so it should be materialized. The join is null-safe.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        split_by: a deterministic value that varies within a key, used to derive the salt.
        wide: whether `rows` holds full records that are too costly to sort; see `hint_hash_join`.
    """
    key_hash = xxhash64(*on)
    join_keys = list(on)
    salt_counts = (
        {} if _will_be_broadcast(lookup) else _get_hot_key_split_counts(rows, key_hash)
    )
    if wide:
        lookup = hint_hash_join(lookup)
    if salt_counts:
        entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
        num_salts = coalesce(try_element_at(expr(f"map({entries})"), key_hash), lit(1))
        rows = rows.withColumn("_salt", pmod(F.hash(split_by), num_salts))
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        join_keys.append("_salt")
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in lookup_aliases.items()
    ]
    joined_df = rows.join(
        lookup.withColumnsRenamed(lookup_aliases), join_conditions, how
    )
    return joined_df.drop("_salt", *lookup_aliases.values())


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with the narrow, materialized `lookup` as the build side.

    Above the broadcast threshold, each task would otherwise sort the other side's wide rows,
    uncompressed. A hash table cannot spill, so a lookup that is too large per task still falls
    back to a sort-merge join.
    """
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        _will_be_broadcast(lookup)
        or _estimate_size_bytes(lookup) > num_partitions * _MAX_HASHED_BYTES
    ):
        return lookup
    return lookup.hint("shuffle_hash")


def row_identity(rows: DataFrame) -> Column:
    """Return a `split_by` value for rows without a key.

    For a file scan this is the file path and row index, which distinguish even exact duplicates.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return struct(*rows.columns)
    return struct(metadata["file_path"], metadata["row_index"])


def _is_skewed(scan: DataFrame, num_cores: int) -> bool:
    """Return whether any split has significantly more rows than the average per core."""
    counts_df = (
        scan.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    sizes = [size for _, size in counts_df.collect()]
    return max(sizes, default=0) * num_cores > _MAX_SPLIT_SKEW_RATIO * sum(sizes)


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the planner's broadcast threshold."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_hot_key_split_counts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets."""
    # Salt buckets are hashed to tasks, so several per core are needed to balance the load.
    num_buckets = 4 * rows.sparkSession.sparkContext.defaultParallelism
    hot_keys_df = find_heavy_hitters(
        rows, {"key": key_hash}, max(1 / num_buckets, _MIN_HOT_SHARE)
    )
    salt_counts = {}
    for hot_key in hot_keys_df.collect():
        rows_per_bucket = max(hot_key.total_rows / num_buckets, _MIN_ROWS_PER_PART)
        if hot_key.rows_estimate > rows_per_bucket:
            salt_counts[hot_key.value] = math.ceil(
                hot_key.rows_estimate / rows_per_bucket
            )
    return salt_counts
