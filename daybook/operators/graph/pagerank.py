"""PageRank for a graph made of groups that have no edges between them.

In each iteration every node receives the same base score (teleportation plus the score of dangling
nodes) and propagates its score along its outgoing edges. A score is therefore a weighted sum of
*inflows*: inflow `k` is what a node receives after `k` steps if every node starts with 1. Inflows
do not depend on other groups, and the weights are derived from their totals. No iteration needs a
global aggregation, so a group within the size limit can run all its iterations in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, pmod, struct, xxhash64

from daybook.operators.graph.chunks import apply_kernel, renumber
from daybook.operators.partitioning import lookup_join
from daybook.scratch import materialize

# Smaller than other chunk sizes because a task keeps the inflows of all iterations in memory.
_EDGES_PER_TASK = 500_000


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    chunk_size: int = _EDGES_PER_TASK,
) -> DataFrame:
    """Return `(node, in_links, out_links, score)` after exactly `iterations`. Scores sum to 1.

    Args:
        nodes: distinct `(node)` rows. This DataFrame is read twice.
        edges: distinct `(src, dst, group)` rows, where both endpoints belong to that group only.
    """
    edges = materialize(edges)
    inflows = _compute_inflows(edges, iterations, damping, chunk_size)
    totals = {0: nodes.count(), **dict(inflows.groupBy("step").sum("inflow").collect())}
    weights = _step_weights(totals, iterations)

    contributions = [
        nodes.select("node", lit(weights[0]).alias("score")),
        inflows.select(
            "node", (col("inflow") * get(lit(weights), "step")).alias("score")
        ),
        edges.selectExpr("src AS node", "true AS outgoing"),
        edges.selectExpr("dst AS node", "true AS incoming"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), contributions)
        .groupBy("node")
        .agg(
            count("incoming").alias("in_links"),
            count("outgoing").alias("out_links"),
            F.sum("score").alias("score"),
        )
    )


def _step_weights(totals: Mapping[int, float], iterations: int) -> list[float]:
    """Return the inflow weight for each step `k`: the base score `k` iterations before the end."""
    bases: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            base * totals.get(step, 0.0) for step, base in enumerate(bases, start=1)
        )
        bases.insert(0, (1 - propagated) / max(totals[0], 1))
    return bases


def _compute_inflows(
    edges: DataFrame, iterations: int, damping: float, chunk_size: int
) -> DataFrame:
    """Return materialized `(node, step, inflow)` rows from step 1 on, omitting zero inflows."""
    group_sizes = edges.groupBy("group").count()
    num_edges, max_group_size = group_sizes.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_buckets = max(
        math.ceil(num_edges / chunk_size),
        edges.sparkSession.sparkContext.defaultParallelism,
    )

    def compute_bucket_inflows(bucket: pa.Table) -> pa.Table:
        return apply_kernel(partial(_inflows_within_chunk, iterations, damping), bucket)

    def compute_small_group_inflows(group_edges: DataFrame) -> DataFrame:
        by_bucket = group_edges.withColumn(
            "group", pmod(xxhash64("group"), num_buckets)
        ).groupBy("group")
        schema = "node bigint, step int, inflow double"
        return materialize(by_bucket.applyInArrow(compute_bucket_inflows, schema))

    if max_group_size <= chunk_size:
        return compute_small_group_inflows(edges)
    large_groups = materialize(
        group_sizes.filter(col("count") > chunk_size).select("group")
    )
    join_large_groups = partial(
        lookup_join, edges, large_groups, ["group"], split_by=struct("src", "dst")
    )
    return compute_small_group_inflows(join_large_groups("left_anti")).union(
        _inflows_by_joins(join_large_groups("left_semi"), iterations, damping)
    )


def _inflows_by_joins(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    src_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    weighted_edges = materialize(
        lookup_join(edges.select("src", "dst"), src_weights, ["src"], split_by="dst")
    )
    messages = weighted_edges.withColumn("inflow", lit(1.0))
    step_inflows = []
    for step in range(1, iterations + 1):
        weighted_sum = F.sum(col("inflow") * col("share")).alias("inflow")
        inflow = materialize(
            messages.groupBy(col("dst").alias("node")).agg(weighted_sum)
        )
        step_inflows.append(inflow.select("node", lit(step).alias("step"), "inflow"))
        if step == iterations or inflow.isEmpty():
            break
        messages = lookup_join(
            weighted_edges, inflow.toDF("src", "inflow"), ["src"], split_by="dst"
        )
    return reduce(DataFrame.union, step_inflows)


def _inflows_within_chunk(
    iterations: int, damping: float, src: np.ndarray, dst: np.ndarray
) -> dict[str, np.ndarray]:
    nodes, src_idx, dst_idx = renumber(src, dst)
    edge_weights = damping / np.bincount(src_idx)[src_idx]
    inflow = np.ones(len(nodes))
    step_nodes = []
    step_inflows = []
    for _ in range(iterations):
        inflow = np.bincount(
            dst_idx, weights=inflow[src_idx] * edge_weights, minlength=len(nodes)
        )
        step_nodes.append(nodes[inflow > 0])
        step_inflows.append(inflow[inflow > 0])
    steps = np.repeat(
        np.arange(1, iterations + 1, dtype=np.int32), list(map(len, step_nodes))
    )
    return {
        "node": np.concatenate(step_nodes),
        "step": steps,
        "inflow": np.concatenate(step_inflows),
    }
