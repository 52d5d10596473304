"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from daybook.operators.graph.chains import chain_roots
from daybook.operators.graph.chunks import EDGES_PER_CHUNK, map_edge_chunks, renumber
from daybook.operators.partitioning import lookup_join
from daybook.scratch import materialize


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `(node, component)` for every endpoint of the undirected edges `(src, dst, block)`.

    Each component is labelled with its minimum node id. Local components are first computed within
    each chunk, then merged through the nodes that appear in multiple chunks.
    """
    # Pass the edge count so that chunks are filled, leaving fewer components to merge.
    edges = materialize(edges)
    schema = "node bigint, part bigint"
    local_labels = map_edge_chunks(
        edges, _label_within_chunk, schema, chunk_size, edges.count()
    )
    local_labels = materialize(local_labels)
    node_summary = local_labels.groupBy("node").agg(
        F.min("part").alias("component"), count("*").alias("chunks")
    )
    labels = node_summary.drop("chunks")
    boundary_nodes = node_summary.filter("chunks > 1")
    if boundary_nodes.isEmpty():
        return labels

    overlaps = lookup_join(local_labels, boundary_nodes, ["node"], split_by="part")
    links = materialize(_canonicalize_edges(overlaps, "part", "component"))
    while not links.isEmpty():
        # Merge each component into its lowest-id neighbour; the count at least halves in two passes.
        parents = links.groupBy("src").agg(F.min("dst").alias("dst"))
        roots = chain_roots(parents.selectExpr("*", "dst AS block"), chunk_size).select(
            "src", "root"
        )
        labels = _replace_with_roots(
            materialize(labels), "component", roots, split_by="node"
        )
        src_relabelled = materialize(
            _replace_with_roots(links, "src", roots, split_by="dst").distinct()
        )
        relabelled = _replace_with_roots(src_relabelled, "dst", roots, split_by="src")
        links = materialize(_canonicalize_edges(relabelled, "src", "dst"))
    return labels


def _canonicalize_edges(df: DataFrame, left: str, right: str) -> DataFrame:
    """Orient edges from the higher to the lower node id, dropping self-loops and duplicates."""
    edges = df.select(
        greatest(left, right).alias("src"), least(left, right).alias("dst")
    )
    return edges.filter("src <> dst").distinct()


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, split_by: str
) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, roots.toDF(column, "root"), [column], "left", split_by=split_by
    )
    return joined.withColumn(column, coalesce("root", column)).drop("root")


def _label_within_chunk(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    nodes, src_idx, dst_idx = renumber(src, dst)
    labels = np.arange(len(nodes))
    while len(src_idx):
        np.minimum.at(
            labels, np.maximum(src_idx, dst_idx), np.minimum(src_idx, dst_idx)
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_unmerged = labels[src_idx] != labels[dst_idx]
        src_idx = labels[src_idx[is_unmerged]]
        dst_idx = labels[dst_idx[is_unmerged]]
    return {"node": nodes, "part": nodes[labels]}
