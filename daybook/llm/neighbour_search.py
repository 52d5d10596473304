"""Batched greedy beam search over a nearest-neighbour graph, with recall measurement.

Each query keeps a beam of the best nodes seen so far. A hop joins the best unvisited nodes to their
adjacency lists (`circle`) and scores the neighbours. A query ends once its whole beam is visited.

Neighbours are scored in the shards that hold their vectors. A query sends a four-byte position per
neighbour, and gets back only the candidates that score high enough to enter its beam.

Queries are rows `(query_id, embedding)`, filtered by the same validity rules as indexed rows.
A query never returns the row whose `vec_id` is its own id. Results are `(query_id, rank, vec_id,
score)`, where the score is the double-precision inner product and ties go to the lower id.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    concat,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm.batches import run_starts
from daybook.llm.frames import stored_result
from daybook.llm.neighbour_graph import NeighbourGraph
from daybook.llm.vectors import (
    POSITION_BITS,
    as_bytes,
    top_k_inner_products,
    block_count,
    hash_to_block,
    bytes_to_matrix,
    approximate_inner_products,
    to_matrix,
    prefilter_by_score,
    numpy_type,
    is_valid_vector,
)
from daybook.scratch import materialize, create_scratch_folder
from daybook.stores.versioned import VersionedTable

log = logging.getLogger(__name__)

BEAM_WIDTH = 256
STRIDE = 128

_BLOCK_BYTES = 32 << 20
_EXACT_BLOCK_ROWS = 2_048
# `due` holds the slots to visit on the next hop, and `best` the candidates for the final top k.
_BEAM_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.binary(),
        "slots": pa.binary(),
        "scores": pa.binary(),
        "unvisited": pa.binary(),
        "due": pa.list_(pa.int64()),
        "best": pa.list_(pa.int64()),
        "best_scores": pa.list_(pa.float64()),
    }
)
_REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "query_id": pa.int64(),
        "query": pa.binary(),
        "floor": pa.float64(),
        "positions": pa.binary(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "slots": pa.binary(), "scores": pa.binary()}
)


@stored_result
def search_with_recall(
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int = 20,
    min_recall: float = 0.93,
    beam: int = BEAM_WIDTH,
) -> DataFrame:
    """Search the graph, doubling the beam width until recall on a sample reaches `min_recall`.

    Larger and less clustered datasets need a wider beam. Each wider search resumes from the state
    of the previous one.
    """
    search = _BeamSearch(graph, k, beam, STRIDE)
    search.start(queries)
    while True:
        results = materialize(search.finish())
        recall = measure_recall(results, queries, graph, k)
        log.info("A beam of %d has a recall of %.3f", search.beam, recall)
        if recall >= min_recall or search.beam >= graph.nodes.count():
            return results
        search.widen()


@stored_result
def search_graph(
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int = 20,
    beam: int = BEAM_WIDTH,
    stride: int = STRIDE,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The search starts from the query's own vector, if it is indexed, and `beam` fixed entry nodes.

    Args:
        beam: number of nodes kept per query. A wider beam improves recall at proportional cost.
        stride: maximum number of beam nodes visited per hop.
    """
    search = _BeamSearch(graph, k, beam, stride)
    search.start(queries)
    return search.finish()


def find_exact_neighbours(
    queries: DataFrame, graph: NeighbourGraph, k: int = 20
) -> DataFrame:
    """Return the exact `k` nearest neighbours by scoring every pair of query and node blocks."""

    def score_tile(query_block: pa.Table, node_block: pa.Table) -> pa.Table:
        results = []
        if len(query_block) and len(node_block):
            node_block = node_block.sort_by("node")
            ids = node_block["node"].to_numpy()
            vectors = to_matrix(node_block["vector"])
            for query_id, query in zip(
                query_block["query_id"], to_matrix(query_block["query"])
            ):
                for index, score in zip(*top_k_inner_products(vectors, query, k + 2)):
                    results.append(
                        {"query_id": query_id, "node": ids[index], "score": score}
                    )
        schema = pa.schema(
            {"query_id": pa.int64(), "node": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_pylist(results, schema)

    valid_queries = _filter_valid_queries(queries, graph)
    nodes = graph.nodes.select("node", "vector")
    n_rows, n_columns = (
        df.count() // _EXACT_BLOCK_ROWS + 1 for df in (valid_queries, nodes)
    )
    left = valid_queries.withColumn(
        "row", hash_to_block("query_id", n_rows)
    ).withColumn("column", explode(sequence(lit(0).cast("long"), lit(n_columns - 1))))
    right = nodes.withColumn("column", hash_to_block("node", n_columns)).withColumn(
        "row", explode(sequence(lit(0).cast("long"), lit(n_rows - 1)))
    )
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    scored = tiles.applyInArrow(
        score_tile, "query_id bigint, node bigint, score double"
    )
    return _rank_results(scored, graph, k)


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int = 20,
    sample_size: int = 200,
) -> float:
    """Return the recall@k of `results` against exact search, on up to `sample_size` queries."""
    exact = find_exact_neighbours(
        queries.orderBy(xxhash64("query_id")).limit(sample_size), graph, k
    )
    matched = exact.select("query_id", "vec_id").join(
        results, ["query_id", "vec_id"], "left"
    )
    n_found, n_expected = matched.agg(count("rank"), count("*")).first()
    return n_found / n_expected if n_expected else 1.0


def _filter_valid_queries(queries: DataFrame, graph: NeighbourGraph) -> DataFrame:
    dimensions = [row[0] for row in graph.nodes.select(F.size("vector")).take(1)]
    return materialize(
        queries.where(col("query_id").isNotNull() & is_valid_vector(col("embedding")))
        .where(F.size("embedding").isin(dimensions))
        .groupBy(col("query_id").cast("long").alias("query_id"))
        .agg(F.max("embedding").alias("query"))
    )


def _pack_list_columns(df: DataFrame, key: str, *list_cols: str) -> DataFrame:
    """Select `key` and the numeric array columns `list_cols`, packing each array into bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {key: batch[key], **{c: as_bytes(batch[c]) for c in list_cols}}
            )

    schema = ", ".join([f"{key} bigint", *(f"{name} binary" for name in list_cols)])
    return df.select(key, *list_cols).mapInArrow(pack, schema)


class _BeamSearch:
    """Persisted beam search state. Each query stores `2 * beam` candidates to allow widening."""

    def __init__(self, graph: NeighbourGraph, k: int, beam: int, stride: int) -> None:
        self.beam = max(beam, k + 1)
        self._graph = graph
        self._k = k
        self._stride = stride
        self._nodes = materialize(
            _pack_list_columns(graph.nodes, "slot", "vector", "circle")
        )
        sizes = self._nodes.selectExpr(
            "max(slot)", "max(length(circle))", "max(length(vector))"
        )
        max_slot, self._circle_bytes, self._vector_bytes = (
            size or 0 for size in sizes.first()
        )
        self._shards = (max_slot >> POSITION_BITS) + 1
        spark = graph.nodes.sparkSession
        schema = from_arrow_schema(_BEAM_SCHEMA)
        self._beams = VersionedTable(
            spark, create_scratch_folder(spark, "beams"), schema
        )

    def start(self, queries: DataFrame) -> None:
        """Initialise each beam with the entry nodes and the query's own node, if indexed."""
        valid_queries = _filter_valid_queries(queries, self._graph)
        seeds = valid_queries.join(
            self._graph.nodes, col("query") == col("vector"), "left"
        ).select(
            "query_id",
            col("query").cast("array<double>").alias("query"),
            array_compact(array("slot")).alias("own"),
        )
        seeds = materialize(_pack_list_columns(seeds, "query_id", "query", "own"))
        empty_beams = seeds.withColumns(
            dict.fromkeys(["slots", "scores", "unvisited"], lit(b""))
        )
        requested_slots = seeds.select(
            "query_id", concat("own", self._entries()).alias("wanted")
        )
        self._beams.replace(self._hop(empty_beams, requested_slots, seeds.count()))

    def widen(self) -> None:
        """Double the beam width and the number of entry nodes."""
        self.beam *= 2
        beams = self._beams.read()
        requested_slots = beams.select("query_id", self._entries().alias("wanted"))
        self._beams.replace(self._hop(beams, requested_slots, beams.count()))

    def finish(self) -> DataFrame:
        """Run hops until every beam is fully visited, then return the top-k rows per query."""
        while True:
            beams = self._beams.read()
            active_beams = beams.where(F.size("due") > 0)
            n_queries, n_visits = active_beams.agg(
                count("*"), F.sum(F.size("due"))
            ).first()
            if not n_queries:
                break
            frontier = active_beams.select("query_id", explode("due").alias("slot"))
            requested_slots = frontier.join(self._nodes, "slot").selectExpr(
                "query_id", "circle AS wanted"
            )
            updated_beams = self._hop(
                active_beams, requested_slots, n_queries, n_visits
            )
            self._beams.replace(updated_beams.union(beams.where(F.size("due") == 0)))
        top_hits = arrays_zip(
            col("best").alias("slot"), col("best_scores").alias("score")
        )
        slot_to_node = self._graph.nodes.select("slot", "node")
        scored = beams.select("query_id", inline(top_hits)).join(slot_to_node, "slot")
        return _rank_results(scored, self._graph, self._k)

    def _entries(self) -> Column:
        sample = (
            self._graph.nodes.select("slot", "node")
            .orderBy(xxhash64("node"))
            .take(self.beam)
        )
        return lit(np.array([row.slot for row in sample], np.int64).tobytes())

    def _hop(
        self,
        beams: DataFrame,
        requested_slots: DataFrame,
        n_queries: int,
        n_visits: int = 0,
    ) -> DataFrame:
        """Score `requested_slots (query_id, wanted)` and merge the candidates into `beams`."""
        query_bytes = 32 * self.beam + 2 * self._vector_bytes * self._shards
        estimated_bytes = n_visits * self._circle_bytes + n_queries * query_bytes
        n_blocks = block_count(beams.sparkSession, estimated_bytes, _BLOCK_BYTES)
        return self._merge(
            beams,
            self._score(self._route(beams, requested_slots, n_blocks), n_blocks),
            n_blocks,
        )

    def _route(
        self, beams: DataFrame, requested_slots: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Build a request per query and shard for the distinct positions not yet in the beam."""
        capacity = 2 * self.beam

        def build_requests(block: pa.Table) -> pa.Table:
            requests = []
            for beam, slot_rows in _group_by_query(block):
                slots = np.sort(_concat_buffers(slot_rows, "wanted"))
                scores = np.frombuffer(beam["scores"])
                slots = slots[run_starts(slots)]
                beam_slots = _concat_buffers([beam], "slots")
                indices = slots.searchsorted(beam_slots).clip(max=len(slots) - 1)
                slots = np.delete(slots, indices[slots[indices] == beam_slots])
                min_score = scores[-1] if len(scores) == capacity else -math.inf
                starts = run_starts(slots >> POSITION_BITS).tolist()
                for start, end in zip(starts, [*starts[1:], len(slots)]):
                    shard = slots[start] >> POSITION_BITS
                    positions = slots[start:end].astype("u4")
                    requests.append(
                        (
                            shard,
                            beam["query_id"],
                            beam["query"],
                            min_score,
                            positions.tobytes(),
                        )
                    )
            return _to_arrow_table(requests, _REQUEST_SCHEMA)

        combined = beams.select(*_BEAM_SCHEMA.names[:4]).unionByName(
            requested_slots, allowMissingColumns=True
        )
        grouped = combined.select("*", hash_to_block("query_id", n_blocks)).groupBy(
            "block"
        )
        return grouped.applyInArrow(build_requests, from_arrow_schema(_REQUEST_SCHEMA))

    def _score(self, requests: DataFrame, n_blocks: int) -> DataFrame:
        """Score request blocks against their shards and return candidates that may enter a beam."""
        capacity = 2 * self.beam
        top_n = self._k + 2
        blocks_per_shard = math.ceil(n_blocks / self._shards)
        dtype = numpy_type(self._graph.nodes.schema["vector"].dataType)

        def score_requests(request_block: pa.Table, shard: pa.Table) -> pa.Table:
            vectors = bytes_to_matrix(shard.sort_by("slot")["vector"], dtype)
            candidates = []
            max_abs = float(np.abs(vectors).max())
            for request in _rows(request_block):
                positions = _concat_buffers([request], "positions", "u4")
                query = np.frombuffer(request["query"])
                requested_vectors = vectors.take(positions, axis=0)
                eligible = prefilter_by_score(
                    requested_vectors, query, request["floor"], max_abs
                )
                if len(eligible):
                    scores = approximate_inner_products(
                        requested_vectors[eligible], query, top_n
                    )
                    order = np.argsort(-scores)[:capacity]
                    slots = (
                        positions[eligible[order]].astype(np.int64)
                        | request["shard"] << POSITION_BITS
                    )
                    candidates.append(
                        (request["query_id"], slots.tobytes(), scores[order].tobytes())
                    )
            return _to_arrow_table(candidates, _CANDIDATE_SCHEMA)

        replicated_nodes = self._nodes.select(
            shiftright("slot", POSITION_BITS).alias("shard"),
            explode(sequence(lit(0).cast("long"), lit(blocks_per_shard - 1))).alias(
                "block"
            ),
            "slot",
            "vector",
        )
        grouped = requests.select(
            "*", hash_to_block("query_id", blocks_per_shard)
        ).groupBy("shard", "block")
        tiles = grouped.cogroup(replicated_nodes.groupBy("shard", "block"))
        return tiles.applyInArrow(score_requests, from_arrow_schema(_CANDIDATE_SCHEMA))

    def _merge(
        self, beams: DataFrame, candidates: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Merge candidates into each beam, keep the best, and select the slots to visit next."""
        capacity = 2 * self.beam
        stride = self._stride
        top_n = self._k + 2

        def merge_block(block: pa.Table) -> pa.Table:
            merged = []
            for beam, candidate_rows in _group_by_query(block):
                slots = _concat_buffers([beam, *candidate_rows], "slots")
                scores = _concat_buffers([beam, *candidate_rows], "scores", "f8")
                unvisited = np.frombuffer(
                    beam["unvisited"].ljust(len(slots), b"\1"), bool
                )
                order = np.lexsort((slots, -scores))[:capacity]
                slots = slots[order]
                scores = scores[order]
                unvisited = unvisited[order]
                frontier = np.flatnonzero(unvisited[: capacity // 2])[:stride]
                unvisited[frontier] = False
                state = (
                    beam["query"],
                    slots.tobytes(),
                    scores.tobytes(),
                    unvisited.tobytes(),
                )
                merged.append(
                    (
                        beam["query_id"],
                        *state,
                        slots[frontier],
                        slots[:top_n],
                        scores[:top_n],
                    )
                )
            return _to_arrow_table(merged, _BEAM_SCHEMA)

        combined = beams.select(*_BEAM_SCHEMA.names[:5]).unionByName(
            candidates, allowMissingColumns=True
        )
        grouped = combined.select("*", hash_to_block("query_id", n_blocks)).groupBy(
            "block"
        )
        return grouped.applyInArrow(merge_block, from_arrow_schema(_BEAM_SCHEMA))


def _group_by_query(block: pa.Table) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each query's beam row (the one with a non-null `query`) and its remaining rows."""
    ordered = block.sort_by([("query_id", "ascending"), ("query", "ascending")])
    for _, (beam, *other_rows) in groupby(_rows(ordered), itemgetter("query_id")):
        yield beam, other_rows


def _rows(table: pa.Table) -> Iterator[dict]:
    """Yield the rows of a table of numeric and binary columns as dicts, converting in batches."""
    names = table.schema.names
    for batch in table.to_batches(4_096):
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from (dict(zip(names, values)) for values in zip(*columns))


def _concat_buffers(rows: list[dict], column: str, dtype: str = "i8") -> np.ndarray:
    return np.frombuffer(b"".join([row[column] for row in rows]), dtype)


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(map(list, zip(*rows))), schema=schema)
        if rows
        else schema.empty_table()
    )


def _rank_results(scored: DataFrame, graph: NeighbourGraph, k: int) -> DataFrame:
    """Expand `(query_id, node, score)` to the top-k rows, using at most `k + 1` rows per node."""
    duplicate_window = Window.partitionBy("vector").orderBy("vec_id")
    node_rows = (
        graph.rows.withColumn("copy", row_number().over(duplicate_window))
        .where(col("copy") <= k + 1)
        .select("vec_id", first("vec_id").over(duplicate_window).alias("node"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        scored.join(node_rows, "node")
        .where("vec_id <> query_id")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )
