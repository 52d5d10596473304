"""Co-locate vectors with the rows that request them, in task-sized blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, LongType

from daybook.llm.batches import (
    binary_array,
    byte_view,
    chunk_bounds,
    lengths_to_offsets,
    pack_by_bucket,
    packed_schema,
    unpack_columns,
)
from daybook.scratch import materialize

Nodes = dict[str, np.ndarray]

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
POSITION_BITS = 33

_SHARD_COMPONENTS = 4 << 20
_NUMPY_TYPES = {LongType(): np.int64, FloatType(): np.float32, DoubleType(): np.float64}


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def as_bytes(lists: pa.Array) -> pa.Array:
    """Serialize each numeric list to bytes, which Spark transfers much faster than arrays."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return binary_array(pc.list_flatten(lists).to_numpy(), offsets)


def bytes_to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of `as_bytes` into a matrix with one row per vector."""
    data, _ = byte_view(vectors.combine_chunks())
    return data.view(dtype).reshape(len(vectors), -1)


def inner_products(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the inner product of each row with `query`.

    Sums left to right in float64, so a score does not depend on the other rows in the batch.
    """
    return np.cumsum(matrix * query.astype(np.float64), axis=1)[:, -1]


def top_k_inner_products(
    matrix: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top `k` `inner_products`; ties go to the earlier row.

    A fast sum in arbitrary order first prunes rows that miss the top `k` by more than its rounding
    error.
    """
    query = query.astype(np.float64)
    candidates = np.arange(len(matrix))
    if len(matrix) > k:
        estimates = np.einsum("ij,j->i", matrix, query)
        sum_bound = float(max(matrix.max(), -matrix.min())) * np.abs(query).sum()
        error_bound = 4 * len(query) * np.finfo(np.float64).eps * sum_bound
        candidates = np.flatnonzero(
            ~(estimates < np.partition(estimates, -k)[-k] - error_bound)
        )
    scores = inner_products(matrix[candidates], query)
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_indices], scores[top_indices]


def approximate_inner_products(
    matrix: np.ndarray, query: np.ndarray, k: int
) -> np.ndarray:
    """Score the top `k` rows exactly and approximate the rest, capped below the k-th score."""
    if len(matrix) <= k:
        return inner_products(matrix, query)
    matrix = matrix.astype(np.float64)
    top_indices, top_scores = top_k_inner_products(matrix, query, k)
    scores = np.minimum(matrix @ query, np.nextafter(top_scores[-1], -np.inf))
    scores[top_indices] = top_scores
    return scores


def prefilter_by_score(
    matrix: np.ndarray, query: np.ndarray, min_score: float, max_abs: float
) -> np.ndarray:
    """Return the indices of all rows with an inner product of at least `min_score`.

    Sums use the matrix's own precision, so rows just below the threshold may also be included.
    `max_abs` must bound the absolute value of every element of `matrix`.
    """
    limits = np.finfo(matrix.dtype)
    with np.errstate(all="ignore"):
        estimates = (matrix @ query.astype(matrix.dtype)).astype(np.float64)
    rounding_error = float(limits.eps) * max_abs * np.abs(query).sum(dtype=np.float64)
    error_bound = 4 * len(query) * (rounding_error + float(limits.tiny) * (1 + max_abs))
    return np.flatnonzero(
        (estimates >= min_score - error_bound) | ~np.isfinite(estimates)
    )


def with_slots(nodes: DataFrame, n_nodes: int, dimension: int) -> DataFrame:
    """Materialize `nodes` and add `slot`: a shard id, with the index within it in the low bits.

    Slots increase with `node`, so both break ties the same way. A query is replicated to every
    shard it searches, so nodes are split by rank into as few task-sized shards as possible,
    regardless of how many tasks run the sort.
    """
    n_shards = n_nodes * dimension // _SHARD_COMPONENTS + 1
    shard_rows = max(math.ceil(n_nodes / n_shards), 1)
    ranked = _with_rank(nodes, block_count(nodes.sparkSession, n_nodes, shard_rows))
    slot = expr(
        f"shiftleft(rank div {shard_rows}, {POSITION_BITS}) + rank % {shard_rows}"
    )
    return ranked.withColumn("slot", slot).drop("rank")


def _with_rank(nodes: DataFrame, n_partitions: int) -> DataFrame:
    """Materialize `nodes` and add a 0-based `rank` by `node`. Collects one count per partition."""
    ordered = nodes.repartitionByRange(n_partitions, "node").sortWithinPartitions(
        "node"
    )
    indexed = materialize(ordered.withColumn("place", monotonically_increasing_id()))
    partition_id = shiftright("place", POSITION_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        np.array([sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)])
    )
    rank = get(lit(offsets), partition_id) + col("place") % (1 << POSITION_BITS)
    return indexed.withColumn("rank", rank).drop("place")


def block_count(spark: SparkSession, n_rows: int, rows_per_block: int) -> int:
    return max(
        math.ceil(n_rows / max(rows_per_block, 1)),
        spark.sparkContext.defaultParallelism,
    )


def hash_to_block(key: str, n_blocks: int, seed: int = 0) -> Column:
    return pmod(xxhash64(key, lit(seed)), lit(n_blocks)).alias("block")


def map_blocks_with_nodes(
    requests: DataFrame,
    nodes: DataFrame,
    kernel: Callable[[pa.Table, Nodes], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `kernel` on each `block` of `requests` and the `nodes` in their `wanted` lists.

    Nodes are passed as arrays sorted by `node`, with `vector` as a matrix. Each node is joined to a
    bitmask of the blocks that request it and shuffled once to each, in packed batches. This limits
    skew: even a hub node requested by every block needs only one join row per 64 blocks.
    """
    dtypes = {field.name: numpy_type(field.dataType) for field in nodes.schema}

    def replicate_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy() for name in dtypes if name != "vector"
            }
            columns["vector"] = to_matrix(batch["vector"])
            masks = batch["mask"].to_numpy().view(np.uint64)
            base_blocks = batch["first"].to_numpy()
            sizes = (
                np.bitwise_count(masks).astype(np.int64) * columns["vector"][:1].nbytes
            )
            for chunk in chunk_bounds(sizes):
                rows, bits = np.nonzero(
                    masks[chunk, None] >> np.arange(64, dtype=np.uint64) & 1
                )
                replicas = {name: columns[name][chunk][rows] for name in dtypes}
                yield pack_by_bucket(base_blocks[chunk][rows] + bits, replicas)

    def map_block(block: pa.Table, packed_nodes: pa.Table) -> pa.Table:
        node_columns = unpack_columns(packed_nodes, dtypes)
        order = np.argsort(node_columns["node"])
        node_columns["vector"] = node_columns["vector"].reshape(len(order), -1)
        return kernel(
            block, {name: values[order] for name, values in node_columns.items()}
        )

    block_masks = (
        requests.select("block", explode("wanted").alias("node"))
        .groupBy("node", expr("block - block % 64 AS first"))
        .agg(expr("bit_or(shiftleft(1L, int(block % 64))) AS mask"))
    )
    packed = block_masks.join(nodes, "node").mapInArrow(
        replicate_nodes, packed_schema(dtypes)
    )
    return (
        requests.groupBy("block")
        .cogroup(packed.groupBy("bucket"))
        .applyInArrow(map_block, schema)
    )


def numpy_type(column_type: DataType) -> type:
    return _NUMPY_TYPES[getattr(column_type, "elementType", column_type)]
