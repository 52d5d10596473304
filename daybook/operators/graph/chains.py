"""Resolve chains of parent links to their roots by pointer jumping."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from daybook.operators.graph.chunks import EDGES_PER_CHUNK, map_edge_chunks, renumber
from daybook.operators.partitioning import lookup_join
from daybook.scratch import materialize


def chain_roots(edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return `(src, dst, root, depth)` for edges `(src, dst, block)`, where `src` must be unique.

    `root` is the parentless node at the end of the chain and `depth` is the number of hops to it.
    Both are null if the chain reaches a cycle. Each iteration doubles the distance covered.
    """
    schema = "src bigint, dst bigint, root bigint, depth bigint, done boolean"
    compressed = map_edge_chunks(
        edges, _compress_paths_within_chunk, schema, chunk_size
    )
    state = materialize(compressed.withColumn("root", when(~col("done"), col("root"))))
    resolved = []
    while True:
        ancestors = reduce(DataFrame.union, resolved, state).selectExpr(
            "src AS root", "root AS beyond", "depth AS further", "done AS ends_there"
        )
        resolved.append(state.filter("done"))
        joined = lookup_join(
            state.filter("NOT done"), ancestors, ["root"], "left", split_by="src"
        )
        state = materialize(
            joined.selectExpr(
                "src",
                "dst",
                "if(further IS NULL, root, beyond) AS root",
                "depth + coalesce(further, 0) AS depth",
                "ends_there IS NOT FALSE AS done",
            )
        )
        # The pending node closest to a root always resolves, so if none did, only cycles remain.
        if not state.selectExpr("bool_or(done) AND NOT bool_and(done)").first()[0]:
            break
    return reduce(DataFrame.union, resolved, state).selectExpr(
        "src",
        "dst",
        "if(done, root, NULL) AS root",
        "if(done AND root IS NOT NULL, depth, NULL) AS depth",
    )


def _compress_paths_within_chunk(
    src: np.ndarray, dst: np.ndarray
) -> dict[str, np.ndarray]:
    """Point each node at its furthest ancestor in the chunk; set `done` if it reaches a cycle."""
    nodes, child, parent = renumber(src, dst)
    ancestor = np.arange(len(nodes))
    depth = np.zeros(len(nodes), dtype=np.int64)
    ancestor[child], depth[child] = parent, 1
    for _ in range(len(src).bit_length()):
        depth = depth + depth[ancestor]
        ancestor = ancestor[ancestor]
    local_root = ancestor[child]
    return {
        "src": src,
        "dst": dst,
        "root": nodes[local_root],
        "depth": depth[child],
        "done": depth[local_root] > 0,
    }
