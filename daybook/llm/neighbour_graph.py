"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each pass joins in
the vectors of every node's neighbourhood (the `circle` column): the node, its neighbours and its
nearest reverse neighbours. All pairs in a neighbourhood become candidate edges, and each node
keeps its highest-scoring ones. Neighbourhood size is bounded, so a pass is linear in node count.

The graph is seeded from overlapping cells of vectors with similar directions, which eliminates
most passes. Only the cell pivots, a sample of at most 8,192 vectors, are broadcast.

Similarity is the inner product. Rows are excluded if the id is null or the vector is null, zero,
non-finite or not of the most common dimension. Duplicate ids keep the vector that sorts last.
Identical vectors share one node, so duplicates cannot fill each other's neighbour lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    mode,
    pmod,
    row_number,
    size,
    xxhash64,
)

from daybook.llm.batches import (
    list_array,
    mix_hash,
    pack_by_bucket,
    packed_schema,
    positions_from_lengths,
    run_positions,
    run_starts,
    unpack_columns,
)
from daybook.llm.frames import stored_result
from daybook.llm.vectors import (
    Nodes,
    as_bytes,
    block_count,
    hash_to_block,
    bytes_to_matrix,
    to_matrix,
    numpy_type,
    is_valid_vector,
    map_blocks_with_nodes,
    with_slots,
)
from daybook.scratch import materialize

Edges = dict[str, np.ndarray]

_EDGE_DTYPES = {"node": np.int64, "neighbour": np.int64, "score": np.float32}
_RANDOM_GROUP_SIZE = 256
_CELL_ROWS = 2_048
_CELLS_PER_NODE = 8
_MIN_PIVOTS, _MAX_PIVOTS = 64, 8_192
_ROWS_PER_BATCH = 128
_BLOCK_BYTES = 64 << 20
_NEIGHBOURHOODS_PER_BATCH = 16
_MAX_BUFFERED_EDGES = 1_000_000


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index. Both tables are materialized and can be saved and reloaded.

    Attributes:
        rows: `(vec_id, vector)` for every indexed row.
        nodes: `(node, slot, vector, circle)` for each distinct vector, keyed by its smallest id.
            `circle` lists the slots of the node's neighbourhood; see `with_slots`.
    """

    rows: DataFrame
    nodes: DataFrame


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    tolerance: float = 0.08,
    max_passes: int = 12,
) -> NeighbourGraph:
    """Build a nearest-neighbour graph from `(vec_id, embedding)` rows.

    Args:
        degree: number of neighbours to keep per node.
        tolerance: stop when a pass improves the score by at most this fraction of the total
            improvement over a random initialization.
    """
    valid = embeddings.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    dimension = valid.agg(mode(size("embedding"), True)).first()[0] or 1
    rows = materialize(
        valid.filter(size("embedding") == dimension)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("vector"))
    )
    return NeighbourGraph(
        rows, _run_nn_descent(rows, dimension, degree, tolerance, max_passes)
    )


@stored_result
def _run_nn_descent(
    rows: DataFrame, dimension: int, degree: int, tolerance: float, max_passes: int
) -> DataFrame:
    deduped = materialize(rows.groupBy("vector").agg(F.min("vec_id").alias("node")))
    n_nodes = deduped.count()
    slotted_nodes = with_slots(deduped, n_nodes, dimension)
    nodes = slotted_nodes.select(col("slot").alias("node"), "vector")
    neighbourhood_bytes = 8 * (2 * degree + 1) * max(dimension, 2 * degree)
    blocks = block_count(
        rows.sparkSession, n_nodes, _BLOCK_BYTES // neighbourhood_bytes
    )

    n_pivots = min(
        max(n_nodes * _CELLS_PER_NODE // _CELL_ROWS, _MIN_PIVOTS), _MAX_PIVOTS
    )
    sampled_nodes = deduped.orderBy(xxhash64("node")).limit(
        max(n_pivots, _RANDOM_GROUP_SIZE)
    )
    sample = (
        to_matrix(sampled_nodes.toArrow()["vector"])
        .astype(np.float64)
        .reshape(-1, dimension)
    )
    knn_lists = _select_top_neighbours(
        _seed_edges(nodes, sample[:n_pivots], degree, blocks), degree
    )
    total_score = _total_score(knn_lists)
    baseline = min(
        total_score,
        n_nodes * _random_baseline_score(sample[:_RANDOM_GROUP_SIZE], degree),
    )
    for _ in range(max_passes):
        knn_lists = _select_top_neighbours(
            _local_join(nodes, knn_lists, degree, blocks), degree
        )
        prev_score = total_score
        total_score = _total_score(knn_lists)
        if not total_score - prev_score > tolerance * (total_score - baseline):
            break
    graph = slotted_nodes.join(
        _build_neighbourhoods(knn_lists, degree).toDF("slot", "circle"), "slot", "left"
    )
    neighbourhood = coalesce("circle", array("slot")).alias("circle")
    return graph.select("node", "slot", "vector", neighbourhood)


def _random_baseline_score(group: np.ndarray, degree: int) -> float:
    """Estimate the mean total score of a randomly initialized neighbour list.

    Assumes each half of the list holds the nearest neighbours from a random sample like `group`.
    """
    _, _, scores = _local_knn_edges(group, math.ceil(degree / 2))
    return 2 * float(scores.sum()) / max(len(group), 1)


def _assign_cells(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Assign each node to the cells of its nearest pivots, salting oversized cells with `part`."""
    unit_pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(unit_pivots)
    k = min(_CELLS_PER_NODE, len(pivots))

    def find_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                scores = (
                    to_matrix(chunk["vector"]).astype(np.float64)
                    @ broadcast_pivots.value.T
                )
                nearest = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
                cells = list_array(nearest, np.arange(len(chunk) + 1) * k)
                columns = {
                    "node": chunk["node"],
                    "vector": as_bytes(chunk["vector"]),
                    "cells": cells,
                }
                yield pa.record_batch(columns)

    schema = "node bigint, vector binary, cells array<bigint>"
    assignments = materialize(nodes.mapInArrow(find_nearest_cells, schema))
    members = assignments.select("node", "vector", explode("cells").alias("cell"))
    salt_counts = members.groupBy("cell").agg(
        ceil(count("*") / (2 * _CELL_ROWS)).alias("parts")
    )
    salt = pmod(xxhash64("node", "cell"), "parts").alias("part")
    return members.join(broadcast(salt_counts), "cell").select(
        "cell", salt, "node", "vector"
    )


def _seed_edges(
    nodes: DataFrame, pivots: np.ndarray, degree: int, blocks: int
) -> DataFrame:
    """Generate initial edges to each node's `ceil(degree / 2)` nearest neighbours per cell."""
    dtype = numpy_type(nodes.schema["vector"].dataType)

    def find_cell_neighbours(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        ids = cell["node"].to_numpy()
        vectors = bytes_to_matrix(cell["vector"], dtype).astype(np.float64)
        src_idx, dst_idx, scores = _local_knn_edges(vectors, math.ceil(degree / 2))
        return _pack_edges_by_block(
            _make_edges(ids[src_idx], ids[dst_idx], scores), blocks
        )

    cells = _assign_cells(nodes, pivots).groupBy("cell", "part")
    return cells.applyInArrow(find_cell_neighbours, packed_schema(_EDGE_DTYPES))


def _local_knn_edges(
    vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return k-NN edges as source indices, neighbour indices and scores, excluding self-loops."""
    k = max(min(k, len(vectors) - 1), 0)
    top_k = np.empty((len(vectors), k), np.int64)
    scores = np.empty((len(vectors), k))
    for start in range(0, len(vectors) if k else 0, _ROWS_PER_BATCH):
        chunk = slice(start, start + _ROWS_PER_BATCH)
        products = vectors[chunk] @ vectors.T
        np.fill_diagonal(products[:, chunk], -np.inf)
        top_k[chunk] = np.argpartition(products, -k, axis=1)[:, -k:]
        scores[chunk] = np.take_along_axis(products, top_k[chunk], axis=1)
    return np.repeat(np.arange(len(vectors)), k), top_k.ravel(), scores.ravel()


def _build_neighbourhoods(lists: DataFrame, degree: int) -> DataFrame:
    """Return `(node, circle)`: each node, its neighbours and its top reverse neighbours.

    The reverse edges of a high in-degree node are ranked within each task before the shuffle.
    """
    edges = lists.selectExpr("node AS member", "inline(arrays_zip(neighbours, scores))")
    rank_window = Window.partitionBy("neighbours").orderBy(desc("scores"), "member")
    reverse_neighbours = (
        edges.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= degree)
        .groupBy(col("neighbours").alias("node"))
        .agg(collect_list("member").alias("reverse"))
    )
    members = concat(array("node"), "neighbours", coalesce("reverse", array()))
    neighbourhood = array_distinct(members).alias("circle")
    return lists.join(reverse_neighbours, "node", "left").select("node", neighbourhood)


def _local_join(
    nodes: DataFrame, lists: DataFrame, degree: int, blocks: int
) -> DataFrame:
    """Generate candidate edges within each neighbourhood.

    A candidate must score at least its source node's `floor`, so all existing edges qualify.
    """

    def score_block(neighbourhoods: pa.Table, members: Nodes) -> pa.Table:
        ids = members["node"]
        min_scores = members["floor"]
        vectors = members["vector"]
        sizes = pc.list_value_length(neighbourhoods["wanted"]).to_numpy()
        width = int(sizes.max())
        member_idx = np.full((len(sizes), width), -1)
        off_diagonal = ~np.eye(width, dtype=bool)
        member_idx[
            np.repeat(np.arange(len(sizes)), sizes), positions_from_lengths(sizes)
        ] = np.searchsorted(ids, pc.list_flatten(neighbourhoods["wanted"]).to_numpy())

        def generate_candidates() -> Iterator[Edges]:
            for start in range(0, len(member_idx), _NEIGHBOURHOODS_PER_BATCH):
                chunk = member_idx[start : start + _NEIGHBOURHOODS_PER_BATCH]
                chunk_vectors = vectors[chunk].astype(np.float64)
                scores = _round_scores(chunk_vectors @ chunk_vectors.transpose(0, 2, 1))
                is_member = chunk >= 0
                is_valid_pair = (
                    is_member[:, :, None] & is_member[:, None, :] & off_diagonal
                )
                edge_idx = np.flatnonzero(
                    is_valid_pair & (scores >= min_scores[chunk][:, :, None])
                )
                i, j = np.divmod(edge_idx, width)
                node_ids = ids[chunk].ravel()
                yield _make_edges(
                    node_ids[i],
                    node_ids[i // width * width + j],
                    scores.ravel()[edge_idx],
                )

        return _pack_edges_by_block(
            _select_top_edges(generate_candidates(), degree), blocks
        )

    requests = _build_neighbourhoods(lists, degree).select(
        hash_to_block("node", blocks), "circle"
    )
    members = nodes.join(lists.select("node", "floor"), "node", "left").fillna(
        {"floor": -math.inf}
    )
    return map_blocks_with_nodes(
        requests.toDF("block", "wanted"),
        members,
        score_block,
        packed_schema(_EDGE_DTYPES),
    )


def _select_top_neighbours(candidates: DataFrame, degree: int) -> DataFrame:
    """Materialize each node's top `degree` neighbours as `(node, neighbours, scores, floor)`.

    `floor` is the lowest score in the list, or null if the list is not full.
    """

    def merge_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = _select_top_edges(
            (unpack_columns(batch, _EDGE_DTYPES) for batch in batches), degree
        )
        starts = run_starts(edges["node"])
        offsets = np.append(starts, len(edges["node"]))
        yield pa.record_batch(
            {
                "node": edges["node"][starts],
                "neighbours": list_array(edges["neighbour"], offsets),
                "scores": list_array(edges["score"], offsets),
                "floor": pa.array(
                    edges["score"][offsets[1:] - 1], mask=np.diff(offsets) < degree
                ),
            }
        )

    schema = "node bigint, neighbours array<bigint>, scores array<float>, floor float"
    return materialize(
        candidates.groupBy("bucket").applyInArrow(merge_candidates, schema)
    )


def _total_score(lists: DataFrame) -> float:
    return (
        lists.select(explode("scores").alias("score")).agg(F.sum("score")).first()[0]
        or 0.0
    )


def _select_top_edges(batches: Iterator[Edges], degree: int) -> Edges:
    """Return each node's top `degree` distinct edges, sorted. The buffer is compacted when full."""

    def compact(buffer: list[Edges]) -> Edges:
        node, neighbour, score = (
            np.concatenate([b[name] for b in buffer]) for name in _EDGE_DTYPES
        )
        order = _argsort_edges(node, neighbour, score)
        order = order[run_starts(node[order], neighbour[order])]
        order = order[run_positions(node[order]) < degree]
        return _make_edges(node[order], neighbour[order], score[order])

    buffer, n_buffered = [], 0
    for batch in batches:
        if n_buffered >= _MAX_BUFFERED_EDGES:
            buffer, n_buffered = [compact(buffer)], 0
        buffer.append(batch)
        n_buffered += len(batch["node"])
    return compact(buffer)


def _argsort_edges(
    node: np.ndarray, neighbour: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return indices that group edges by node, then sort by descending score, ascending neighbour.

    Node and score are packed into one integer key, which is several times faster than a
    multi-column sort.
    """
    codes = pa.array(node).dictionary_encode().indices.to_numpy().astype(np.int64)
    bits = (score + np.float32(0)).view(np.uint32)
    keys = codes << 32 | np.where(score < 0, bits, bits ^ 0x7FFFFFFF)
    order = np.argsort(keys)
    keys, neighbour = keys[order], neighbour[order]
    tied_keys = keys[1:][(keys[1:] == keys[:-1]) & (neighbour[1:] != neighbour[:-1])]
    tied_idx = np.flatnonzero(
        pc.is_in(keys, pa.array(tied_keys)).to_numpy(zero_copy_only=False)
    )
    order[tied_idx] = order[tied_idx][np.lexsort((neighbour[tied_idx], keys[tied_idx]))]
    return order


def _make_edges(node: np.ndarray, neighbour: np.ndarray, score: np.ndarray) -> Edges:
    return {"node": node, "neighbour": neighbour, "score": _round_scores(score)}


def _round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to float32 so that an edge gets the same score in every neighbourhood."""
    limit = np.finfo(np.float32).max
    return scores.clip(-limit, limit).astype(np.float32)


def _pack_edges_by_block(edges: Edges, blocks: int) -> pa.Table:
    block_ids = mix_hash(edges["node"].view(np.uint64)) % np.uint64(blocks)
    return pa.table(pack_by_bucket(block_ids, edges))
