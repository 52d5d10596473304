"""Test generic operators against brute-force results, sized to exercise large-data code paths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.operators.checks import (
    AcceptedValues,
    NotNull,
    Unique,
    find_null_cells,
    run_checks,
)
from daybook.operators.graph import chain_roots, connected_components, page_rank
from daybook.operators.latest import Descending, latest_per_key
from daybook.operators.ordering import exact_distribution
from daybook.operators.partitioning import lookup_join
from daybook.operators.ranges import range_join
from tests.support.compare import as_tuples
from tests.support.frames import create_df

EDGE_SCHEMA = "src long, dst long, block long"


def test_latest_per_key_keeps_null_keys_and_respects_null_ordering(spark):
    df = create_df(
        spark,
        "key string, loaded int, updated int",
        [("a", 1, 9), ("a", None, 1), (None, 2, None), (None, 2, 3), ("A", 5, 5)],
    )
    order_by = [Descending("loaded", null_highest=True), Descending("updated")]
    latest_df = latest_per_key(df, ["key"], order_by)
    assert as_tuples(latest_df) == [(None, 2, 3), ("A", 5, 5), ("a", None, 1)]


def test_latest_per_key_breaks_ties_independently_of_input_order(spark):
    tied_rows = [(1, 1, "x", None), (1, 1, None, "x"), (1, 1, "y", "z")]
    schema = "key int, time int, a string, b string"
    selected_rows = {
        as_tuples(
            latest_per_key(
                create_df(spark, schema, rows), ["key"], [Descending("time")]
            )
        )[0]
        for rows in (tied_rows, tied_rows[::-1], tied_rows[1:] + tied_rows)
    }
    assert len(selected_rows) == 1 and selected_rows < set(tied_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_null_safe_join(spark, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    )
    lookup_df = create_df(
        spark, "key long, name string", [(7, "a"), (7, "b"), (None, "c"), (8, "d")]
    )
    expected_df = df.join(lookup_df, df["key"].eqNullSafe(lookup_df["key"]), how).drop(
        lookup_df["key"]
    )
    assert as_tuples(
        lookup_join(df, lookup_df, ["key"], how, split_by="id")
    ) == as_tuples(expected_df)


def test_lookup_join_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    joined_df = lookup_join(
        skewed_df, skewed_df.select("key").distinct(), ["key"], split_by="id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


@pytest.mark.parametrize("chunk_size", [1_000, 7])
def test_chain_roots(spark, chunk_size):
    rng = random.Random(4)
    node_ids = rng.sample(range(-(2**40), 2**40), 200)
    parents = {node_ids[n]: node_ids[n + 1] for n in range(70)}
    parents |= {node_ids[n]: node_ids[80 + (n + 1) % 4] for n in range(76, 84)}
    parents |= {node_ids[n]: rng.choice(node_ids[:n]) for n in range(100, 200)}
    expected = []
    for child, parent in parents.items():
        root, depth = child, 0
        while root in parents and depth <= len(parents):
            root, depth = parents[root], depth + 1
        expected.append(
            (child, parent, *((None, None) if root in parents else (root, depth)))
        )
    edges_df = create_df(
        spark, EDGE_SCHEMA, [(*edge, rng.randrange(9)) for edge in parents.items()]
    )
    assert as_tuples(chain_roots(edges_df, chunk_size)) == sorted(expected)


@pytest.mark.parametrize("chunk_size", [1_000, 16])
def test_connected_components(spark, chunk_size):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 430))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in component_ids:
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    edges_df = create_df(
        spark, EDGE_SCHEMA, [(*edge, rng.randrange(9)) for edge in edges]
    )
    assert as_tuples(connected_components(edges_df, chunk_size)) == sorted(
        component_ids.items()
    )


@pytest.mark.parametrize("chunk_size", [1_000, 10])
def test_page_rank(spark, chunk_size):
    rng = random.Random(6)
    iterations = 6
    nodes = range(50)
    edges = {(rng.randrange(30), rng.randrange(30), 0) for _ in range(50)}
    edges |= {(40, 41, 1), (41, 40, 1), (42, 41, 1), (45, 46, 2)}
    out_degrees = Counter(src for src, _, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degrees[node]
        )
        contributions = defaultdict(float)
        for src, dst, _ in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            n: (0.15 + 0.85 * dangling_mass) / len(nodes) + 0.85 * contributions[n]
            for n in nodes
        }
    ranked = page_rank(
        create_df(spark, "node long", zip(nodes)),
        create_df(spark, "src long, dst long, group long", edges),
        iterations,
        chunk_size=chunk_size,
    ).collect()
    assert {row.node: row.score for row in ranked} == pytest.approx(scores, rel=1e-12)
    assert Counter({row.node: row.out_links for row in ranked}) == out_degrees


def test_exact_distribution_across_many_blocks(spark):
    rng = random.Random(7)
    groups = {
        None: [rng.randrange(-500, 5_000) for _ in range(999)],
        "ties": [rng.choice([1, 1, 1, 250]) for _ in range(40)],
        "pair": [10, 700],
        "single": [42],
    }
    df = create_df(
        spark,
        "key string, v long",
        [(k, v) for k, values in groups.items() for v in values],
    )
    result_df = exact_distribution(
        df, ["key"], "v", {"p50": 0.5, "p90": 0.9}, block_width=100
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        key: pytest.approx(
            (
                len(values),
                np.mean(values),
                max(values),
                *np.quantile(values, [0.5, 0.9]),
            )
        )
        for key, values in groups.items()
    }


def test_checks_count_failing_rows_or_distinct_values_by_rule(spark):
    df = create_df(
        spark,
        "id long, state string",
        [
            (None, None),
            (None, "OPEN"),
            (1, "OPEN"),
            (1, " open"),
            (1, "open"),
            (2, "closed"),
        ],
    )
    checks = [NotNull("id"), Unique("id"), AcceptedValues("state", ("open", "closed"))]
    assert as_tuples(run_checks(df, checks)) == [
        ("id", "not_null", 2, False),
        ("id", "unique", 1, False),
        ("state", "accepted_values", 2, False),
    ]
    assert (
        as_tuples(run_checks(df.limit(0), checks), "failures", "passed")
        == [(0, True)] * 3
    )


def test_missing_user_column_does_not_resolve_to_session_user(spark):
    with pytest.raises(ValueError, match="missing columns: user"):
        find_null_cells(spark.range(1), ["id", "user"], [])


def test_range_join(spark):
    rng = random.Random(6)
    numbers = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**n), 2**n) for n in [4, 9, 40] * 30),
    ]
    points = [(n % 2, number) for n, number in enumerate(numbers)]
    ranges = [
        (n % 2, rng.choice([None, *numbers]), rng.choice(numbers)) for n in range(400)
    ]
    joined_df = range_join(
        create_df(spark, "key int, value long", points),
        create_df(spark, "key int, low long, high long", ranges),
        ["key"],
        "value",
    )
    expected = [
        (key, value, low, high)
        for key, value in points
        for range_key, low, high in ranges
        if key == range_key and value < high and (low is None or low < value)
    ]
    assert sorted(as_tuples(joined_df), key=repr) == sorted(expected, key=repr)
