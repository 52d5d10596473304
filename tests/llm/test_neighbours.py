"""Test graph-based nearest neighbour search against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from daybook.llm import neighbour_graph
from daybook.llm.neighbour_graph import build_graph
from daybook.llm.neighbour_search import (
    measure_recall,
    search_graph,
    search_with_recall,
)
from daybook.llm.queries import nearest_embeddings
from daybook.llm.tables import EMBEDDINGS
from daybook.llm.vectors import (
    POSITION_BITS,
    top_k_inner_products,
    inner_products,
    approximate_inner_products,
    prefilter_by_score,
    with_slots,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.compare import as_tuples


def compute_recall(results, vectors: np.ndarray) -> float:
    """Validate the ranks and scores for query IDs 0, 20, ... and return recall@20."""
    rows, hits = as_tuples(results), 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            i for i in np.argsort(-scores, kind="stable")[:21] if i != query_id
        ][:20]
        top_k = [row for row in rows if row[0] == query_id]
        assert [row[1] for row in top_k] == list(range(1, 21))
        assert top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in top_k] == pytest.approx(
            scores[[row[2] for row in top_k]], rel=1e-12
        )
        hits += len({row[2] for row in top_k} & set(expected_ids))
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    vectors = np.array(
        [row[1] for row in as_tuples(EMBEDDINGS.read(spark, large_sample_dir))]
    )
    assert compute_recall(nearest_embeddings(spark, large_sample_dir), vectors) >= 0.9


def test_recall_with_clusters_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 16))
    vectors = centroids[rng.integers(30, size=4_500)] + rng.normal(0, 0.1, (4_500, 16))
    vectors = (
        (vectors * rng.uniform(0.5, 2, (4_500, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors[::3] = vectors[np.argmax(np.linalg.norm(vectors, axis=1))]
    df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS.schema)
    queries = df.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    graph = build_graph(df)
    results = search_graph(queries, graph)
    assert graph.rows.count() == len(vectors)
    assert (
        measure_recall(results, queries, graph)
        == compute_recall(results, vectors)
        >= 0.9
    )


@pytest.mark.parametrize("n_rows", [0, 5, 3_000])
def test_top_k_inner_products_match_full_sort_with_ties_and_rounding(n_rows):
    rng = np.random.default_rng(2)
    vectors = rng.permuted(np.tile(rng.normal(size=24), (n_rows, 1)), axis=1)
    vectors[::2] = rng.integers(-1, 1, vectors[::2].shape)
    scores = inner_products(vectors, np.ones(24))
    expected = np.argsort(-scores, kind="stable")[:20]
    positions, values = top_k_inner_products(vectors, np.ones(24), 20)
    assert (positions.tolist(), values.tolist()) == (
        expected.tolist(),
        scores[expected].tolist(),
    )


def test_multi_shard_graph_builds_in_few_passes_and_search_widens_beam(
    spark, monkeypatch, caplog
):
    passes = []
    local_join = neighbour_graph._local_join
    monkeypatch.setattr(
        neighbour_graph,
        "_local_join",
        lambda *args: passes.append(1) or local_join(*args),
    )
    monkeypatch.setattr("daybook.llm.vectors._SHARD_COMPONENTS", 50_000)
    vectors = (
        np.random.default_rng(3)
        .normal(size=(3_000, 48))
        .astype(np.float32)
        .astype(float)
    )
    df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS.schema)
    graph = build_graph(df, degree=12)
    assert len(passes) <= 2
    assert (
        len({row.slot >> POSITION_BITS for row in graph.nodes.select("slot").collect()})
        == 3
    )

    queries = df.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    with caplog.at_level("INFO", "daybook.llm.neighbour_search"):
        results = search_with_recall(queries, graph, beam=21)
    assert "A beam of 42" in caplog.text
    assert compute_recall(results, vectors) >= 0.93


@pytest.mark.parametrize("n_ranges", [1, 40])
def test_shards_are_full_regardless_of_partitioning(spark, monkeypatch, n_ranges):
    nodes = spark.range(30).selectExpr(
        "id * id - 50 AS node", "array(float(id)) AS vector"
    )
    repartition = type(nodes).repartitionByRange
    monkeypatch.setattr(
        type(nodes),
        "repartitionByRange",
        lambda df, _, key: repartition(df, n_ranges, key),
    )
    monkeypatch.setattr("daybook.llm.vectors._SHARD_COMPONENTS", 11)
    assert as_tuples(with_slots(nodes, 30, 1), "node", "slot") == [
        (n * n - 50, n // 10 << POSITION_BITS | n % 10) for n in range(30)
    ]


@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e25])
def test_approximate_scoring_preserves_top_k(scale):
    rng = np.random.default_rng(4)
    vectors = rng.permuted(
        np.tile(scale * rng.normal(size=24), (500, 1)), axis=1
    ).astype(np.float32)
    query = np.full(24, scale / 3)
    exact_top_k, exact_scores = top_k_inner_products(vectors, query, 20)
    assert set(exact_top_k) <= set(
        prefilter_by_score(
            vectors, query, exact_scores[-1], float(np.abs(vectors).max())
        )
    )
    scores = approximate_inner_products(vectors, query, 20)
    top_k = np.argsort(-scores, kind="stable")[:20]
    assert (top_k.tolist(), scores[top_k].tolist()) == (
        exact_top_k.tolist(),
        exact_scores.tolist(),
    )


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [1.0, 0.0]),
        (4, [1.0, -1.0]),
    ]
    df = create_df(
        spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)], EMBEDDINGS.schema
    )
    df = with_conflicting_columns(df, "node", "vector", "score", "rank")
    queries = df.filter("vec_id NOT IN (2, 3, 4)").withColumnRenamed(
        "vec_id", "query_id"
    )
    assert as_tuples(search_graph(queries, build_graph(df))) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    create_df(spark, rows, EMBEDDINGS.schema).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert nearest_embeddings(spark, str(tmp_path)).collect() == []
