"""Extract mentions from issue bodies, resolve them within each repository and analyse the graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from daybook.operators.graph import chain_roots, connected_components, page_rank
from daybook.operators.partitioning import lookup_join
from daybook.plans.snapshots import current_rows, is_pull_request, nested
from daybook.scratch import materialize

# Group 1 captures the issue number. Java's `\w` and `(?i)` are ASCII-only, which is intended here.
_MENTION_PATTERN = r"#(?<!\w#)([0-9]{1,18})(?!\w)"
_DUPLICATE_OF_PATTERN = rf"(?i)duplicate of {_MENTION_PATTERN}"
_FIXES_PATTERN = rf"(?i)(?<!\w)(?:fixes|closes|resolves) {_MENTION_PATTERN}"

# Issues mostly mention others of a similar age, so edges are bucketed by issue number range.
_NUMBERS_PER_BLOCK = 250_000


def find_fix_links(history: DataFrame) -> DataFrame:
    """Link pull requests to the issues they reference with a closing keyword.

    Flags issues that are still open after the fix was merged. Pull requests are never targets.
    """
    fixed_issue_numbers = when(
        is_pull_request(), _extract_issue_numbers(_FIXES_PATTERN)
    ).alias("numbers")
    current = current_rows(
        history,
        "repository_url",
        "number",
        "state",
        "pull_request",
        fixed_issue_numbers,
    )
    items = materialize(
        current.select(
            "id",
            "repository_url",
            "number",
            "numbers",
            col("state").alias("issue_state"),
            is_pull_request(),
            nested("pull_request.merged_at").isNotNull().alias("merged"),
        )
    )
    links = _resolve_links(
        items, items.filter("NOT is_pull_request"), ["merged"], ["issue_state"]
    )
    return links.selectExpr(
        "src AS pull_request_id",
        "dst AS issue_id",
        "merged",
        "issue_state",
        "merged AND issue_state <=> 'open' AS left_open",
    )


def find_duplicate_roots(history: DataFrame) -> DataFrame:
    """Resolve each issue marked as a duplicate to the root of its duplicate chain."""
    items = _materialize_mentions(
        history, F.slice(_extract_issue_numbers(_DUPLICATE_OF_PATTERN), 1, 1)
    )
    return chain_roots(_resolve_links(items, items)).selectExpr(
        "src AS issue_id",
        "dst AS parent_id",
        "root AS root_id",
        "cast(depth AS int) AS depth",
        "root IS NULL AS cyclic",
    )


def find_mention_components(history: DataFrame) -> DataFrame:
    """Find connected components of the undirected mention graph, labelled by minimum issue ID."""
    items = _materialize_mentions(history, _extract_issue_numbers(_MENTION_PATTERN))
    components = connected_components(_resolve_links(items, items))
    members = materialize(
        components.union(items.select("id", "id"))
        .groupBy(col("node").alias("issue_id"))
        .agg(F.min("component").alias("component_id"))
    )
    component_sizes = members.groupBy("component_id").agg(
        count("*").alias("component_size")
    )
    return lookup_join(members, component_sizes, ["component_id"], split_by="issue_id")


def compute_mention_pagerank(history: DataFrame) -> DataFrame:
    """Compute each issue's PageRank in the mention graph."""
    items = _materialize_mentions(history, _extract_issue_numbers(_MENTION_PATTERN))
    edges = _resolve_links(items, items).selectExpr(
        "src", "dst", "xxhash64(repository_url) AS group"
    )
    return page_rank(items.selectExpr("id AS node"), edges).withColumnRenamed(
        "node", "issue_id"
    )


def _extract_issue_numbers(pattern: str) -> Column:
    """Extract distinct issue numbers matching `pattern` from the full body, preserving order."""
    return array_distinct(
        regexp_extract_all("body", lit(pattern)).cast("array<bigint>")
    )


def _materialize_mentions(history: DataFrame, issue_numbers: Column) -> DataFrame:
    """Materialize current rows with their mentioned issue numbers, extracted before the shuffle."""
    current = current_rows(
        history, "repository_url", "number", issue_numbers.alias("numbers")
    )
    return materialize(current.select("id", "repository_url", "number", "numbers"))


def _resolve_links(
    sources: DataFrame,
    targets: DataFrame,
    source_columns: Sequence[str] = (),
    target_columns: Sequence[str] = (),
) -> DataFrame:
    """Resolve mentions to distinct `(src, dst, repository_url, block)` edges.

    If several targets share a repository and issue number, the one with the lowest ID is used.
    """
    join_keys = ["repository_url", "number"]
    mentions = sources.filter("repository_url IS NOT NULL").selectExpr(
        "id AS src",
        "repository_url",
        f"xxhash64(repository_url, number div {_NUMBERS_PER_BLOCK}) AS block",
        *source_columns,
        "explode(numbers) AS number",
    )
    min_id_target = F.min(struct(col("id").alias("dst"), *target_columns))
    target_lookup = (
        targets.groupBy(*join_keys)
        .agg(min_id_target.alias("target"))
        .select(*join_keys, "target.*")
    )
    return lookup_join(mentions, target_lookup, join_keys, split_by="src").filter(
        "src <> dst"
    )
