"""Run a numpy function over bounded-size chunks of edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

EDGES_PER_CHUNK = 2_000_000

Kernel = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def map_edge_chunks(
    edges: DataFrame,
    kernel: Kernel,
    schema: str,
    chunk_size: int,
    n_edges: int | None = None,
) -> DataFrame:
    """Apply `kernel(src, dst)` to chunks of about `chunk_size` edges.

    Edges with the same `block` are co-located where possible. A block that is too large for a task
    or chunk is split, so the kernel must not assume it sees a complete block. If `n_edges` is
    given, partitions are coalesced to avoid underfilled chunks.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_size):
            yield from apply_kernel(kernel, chunk).to_batches()

    rebalanced = edges.hint("rebalance", "block")
    if n_edges is not None:
        rebalanced = rebalanced.coalesce(n_edges // chunk_size + 1)
    return (
        rebalanced.sortWithinPartitions("block")
        .select("src", "dst")
        .mapInArrow(map_partition, schema)
    )


def apply_kernel(kernel: Kernel, edges: pa.Table) -> pa.Table:
    return pa.table(kernel(edges["src"].to_numpy(), edges["dst"].to_numpy()))


def renumber(src: np.ndarray, dst: np.ndarray) -> Sequence[np.ndarray]:
    """Return the sorted unique node ids, and `src` and `dst` as indices into that array."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return nodes, indices[: len(src)], indices[len(src) :]


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            pending.append(batch.slice(start, chunk_size))
            n_rows += pending[-1].num_rows
            if n_rows >= chunk_size:
                yield pa.Table.from_batches(pending)
                pending, n_rows = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
