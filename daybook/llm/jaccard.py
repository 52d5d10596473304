"""Exact Jaccard self-join on word shingles, with prefix filtering under several token orders.

Two documents form a candidate pair if they share a prefix token under the first global order, at
positions that allow enough overlap (the positional filter). They must also share a prefix token
under every other order. Only pairs that pass all filters are verified against the full texts.

Text is split on ASCII whitespace, with only ASCII letters lowercased. A text shorter than the
shingle size yields one shingle. Null or blank texts have no shingles and never match, and rows
with a null id never match either. Rows with the same id are treated as one document, which gets
the matches of all their texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
)

from daybook.llm.batches import byte_view, chunk_slices, positions_from_lengths
from daybook.llm.frames import broadcast_if_small, stored_result
from daybook.llm.repeated_keys import Records, find_duplicate_key_records
from daybook.llm.shingles import TokenOrders, exact_shingles
from daybook.operators.graph import connected_components
from daybook.scratch import materialize

# Prefix token, document id, shingle set size, and number of remaining tokens including this one.
_POSTING_DTYPES = {
    "key": np.int64,
    "doc_id": np.int64,
    "size": np.int32,
    "rest": np.int32,
}
# Up to this many unresolved pairs per posting, comparing them is cheaper than another leader pass.
_PAIRS_PER_POSTING = 8
_POSTINGS_PER_TILE = 256
_PAIRS_PER_BLOCK = 256
_SCORED_PAIR_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: documents match if their `n`-word shingle sets have Jaccard >= `threshold`."""

    n: int = 5
    threshold: float = 0.75
    orders: int = 3

    def __post_init__(self) -> None:
        if self.n < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n and orders must be positive, and the threshold in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


@stored_result
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `(doc_id, n_shingles, component_id)` for each row.

    `component_id` is the smallest id in the connected component. To avoid enumerating all pairs in
    a large group, identical shingle sets are joined on their digest. The remaining documents for
    each token are first compared with one leader, which connects most of a near-duplicate group.
    Only pairs that are still in different components are then compared individually.
    """
    join = _SimilarityJoin(docs, similarity)
    edges = join.copies
    postings = join.postings
    prev_n_pairs = math.inf
    for iteration in count():
        # A token appears earliest in the set with the fewest rare tokens: the duplicates' original.
        leader_order = (
            F.hash("doc_id", lit(iteration)) if iteration else col("size") / col("rest")
        )
        tokens = join.open_tokens(postings, leader_order)
        n_postings, n_pairs = tokens.agg(F.sum("members"), F.sum("open_pairs")).first()
        if not n_postings:
            break
        token_postings = join.place(postings, tokens)
        if (
            iteration
            and not _PAIRS_PER_POSTING * n_postings < n_pairs <= 0.75 * prev_n_pairs
        ):
            edges = edges.union(
                join.verify(join.open_pairs(token_postings)).select("src", "dst")
            )
            break
        followers = materialize(
            token_postings.filter(_posting_struct() != col("leader")).select(
                *_POSTING_DTYPES, "leader"
            )
        )
        edges = edges.union(
            join.verify(join.leader_pairs(followers)).select("src", "dst")
        )
        postings = materialize(
            _with_component(followers.select(*_POSTING_DTYPES), edges)
        )
        prev_n_pairs = n_pairs
    labelled = _with_component(join.profiles.select("doc_id", "size"), edges)
    return labelled.selectExpr(
        "doc_id", "bigint(size) AS n_shingles", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group and all rows with a null id."""
    groups = near_duplicate_groups(docs, similarity)
    duplicates = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


@stored_result
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(src, dst, jaccard)` for all matches between distinct sets, with `dst` < `src`.

    Documents with identical shingle sets are represented by the smallest id, and the rest are
    paired only with it. Unlike `near_duplicate_groups`, the output is quadratic in group size.
    """
    join = _SimilarityJoin(docs, similarity)
    token_postings = join.place(join.postings, join.open_tokens(join.postings, lit(0)))
    exact_duplicates = join.copies.withColumn("jaccard", lit(1.0))
    edges = join.verify(join.open_pairs(token_postings)).union(exact_duplicates)
    ordered_ids = {"src": greatest("src", "dst"), "dst": least("src", "dst")}
    return edges.withColumns(ordered_ids).distinct()


class _SimilarityJoin:
    """Materialized intermediate tables for one similarity self-join.

    Attributes:
        copies: `(src, dst)` edges from each duplicate to its canonical document, the one with the
            smallest id for that shingle set.
        postings: prefix tokens that occur at least twice among the canonical documents. Each
            document starts in its own component.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self._docs = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        self._n = similarity.n
        self._threshold = similarity.fraction
        self._orders = TokenOrders.count(
            self._docs, self._n, self._threshold, similarity.orders
        )
        profiled = self._docs.withColumn("profile", self._orders.profile("text"))
        self.profiles = materialize(profiled.select("doc_id", "profile.*"))
        valid_docs = self.profiles.filter("doc_id IS NOT NULL AND size > 0")
        canonical_ids = valid_docs.groupBy("digest").agg(
            F.min("doc_id").alias("dst"), F.count("*").alias("n")
        )
        canonical_ids = broadcast_if_small(
            materialize(canonical_ids.filter("n > 1").drop("n"))
        )
        doc_digests = valid_docs.select("doc_id", "digest")
        duplicates = materialize(
            doc_digests.join(canonical_ids, "digest").filter("doc_id <> dst")
        )
        self.copies = duplicates.select(col("doc_id").alias("src"), "dst")

        deduped = valid_docs.join(
            broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
        )
        n_tokens = valid_docs.agg(
            F.sum(col("size") * float(1 - self._threshold) + 1)
        ).first()[0]
        shared_postings = find_duplicate_key_records(
            deduped.select("doc_id", "size", "prefix"),
            _emit_postings,
            _POSTING_DTYPES,
            n_tokens or 0,
        )
        self.postings = materialize(shared_postings).withColumn(
            "component", col("doc_id")
        )

    def open_tokens(self, postings: DataFrame, leader_order: Column) -> DataFrame:
        """Materialize tokens spanning several components, with the `largest` one and a `leader`."""
        component_stats = postings.groupBy("key", "component").agg(
            F.count("*").alias("n"),
            F.min(struct(leader_order, _posting_struct().alias("posting"))).alias(
                "first"
            ),
            F.min("size").alias("size"),
            F.max(self._reach(_posting_struct())).alias("reach"),
        )
        n_postings = F.sum("n")
        tokens = component_stats.groupBy("key").agg(
            n_postings.alias("members"),
            ((n_postings - F.max("n")) * n_postings.cast("double")).alias("open_pairs"),
            max_by("component", "n").alias("largest"),
            F.min("first")["posting"].alias("leader"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        return materialize(tokens.filter("open_pairs > 0 AND least_size <= most_reach"))

    def place(self, postings: DataFrame, tokens: DataFrame) -> DataFrame:
        """Join postings to their tokens, dropping sets too small or large to match on the token."""
        return postings.join(tokens, "key").filter(
            (self._reach(_posting_struct()) >= col("least_size"))
            & expr("size <= most_reach")
        )

    def leader_pairs(self, followers: DataFrame) -> DataFrame:
        candidates = followers.filter(self._fit(_posting_struct(), col("leader")))
        return candidates.select("doc_id", "leader.doc_id")

    def open_pairs(self, token_postings: DataFrame) -> DataFrame:
        """Pair each posting outside its token's largest component with those in other components.

        The join key is salted with `tile` to spread frequent tokens across tasks.
        """
        n_tiles = ceil(col("members") / _POSTINGS_PER_TILE)
        in_largest = col("component") == col("largest")
        posting = struct(
            "doc_id", "size", "rest", "component", in_largest.alias("inside")
        )
        salted = token_postings.select(
            "key", pmod(F.hash("doc_id"), n_tiles).alias("tile"), posting.alias("one")
        )
        replicated = token_postings.filter(~in_largest).select(
            "key",
            explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
            posting.alias("other"),
        )
        return (
            salted.join(replicated, ["key", "tile"])
            .filter("one.inside OR one.component > other.component")
            .filter(self._fit(col("one"), col("other")))
            .select("one.doc_id", "other.doc_id")
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Materialize `(src, dst, jaccard)` for the candidate id pairs that meet the threshold."""
        n, threshold = self._n, self._threshold

        def check_prefix_overlap(
            prefixes: list[bytes], src_prefixes: list[list[bytes]]
        ) -> Iterator:
            prefix_sets = [set(memoryview(prefix).cast("I")) for prefix in prefixes]
            for others in src_prefixes:
                disjoint = map(
                    set.isdisjoint,
                    prefix_sets,
                    (memoryview(p).cast("I") for p in others),
                )
                yield None if any(disjoint) else 1.0

        def score_jaccard(text: str | None, src_texts: list[str | None]) -> Iterator:
            shingles = exact_shingles(text, n)
            for src_shingles in (exact_shingles(src_text, n) for src_text in src_texts):
                overlap = len(shingles & src_shingles)
                union = len(shingles) + len(src_shingles) - overlap
                yield (
                    overlap / union
                    if overlap and overlap >= threshold * union
                    else None
                )

        pairs = materialize(
            candidates.toDF("src", "dst").filter("src <> dst").distinct()
        )
        pairs = _score_pairs(
            pairs, self._docs, self._orders.other_prefixes("text"), check_prefix_overlap
        )
        return _score_pairs(pairs, self._docs, col("text"), score_jaccard).toDF(
            "src", "dst", "jaccard"
        )

    def _reach(self, posting: Column) -> Column:
        """Return the maximum size of a matching set, assuming this is the first shared token."""
        numerator, denominator = self._threshold.as_integer_ratio()
        scaled_size_bound = (numerator + denominator) * posting["rest"].cast("long")
        return call_function("div", scaled_size_bound, lit(numerator)) - posting["size"]

    def _fit(self, left: Column, right: Column) -> Column:
        return (left["size"] <= self._reach(right)) & (
            right["size"] <= self._reach(left)
        )


def _emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    for batch in batches:
        for chunk in chunk_slices(batch["prefix"]):
            data, offsets = byte_view(batch["prefix"][chunk])
            lengths = np.diff(offsets) // 8
            sizes = np.repeat(batch["size"][chunk].to_numpy(), lengths)
            yield {
                "key": data.view(np.int64),
                "doc_id": np.repeat(batch["doc_id"][chunk].to_numpy(), lengths),
                "size": sizes,
                "rest": sizes - positions_from_lengths(lengths),
            }


def _posting_struct() -> Column:
    return struct("doc_id", "size", "rest")


def _score_pairs(
    pairs: DataFrame, docs: DataFrame, value: Column, score: Callable[..., Iterator]
) -> DataFrame:
    """Score `pairs` and materialize `(src, dst, score)`, dropping pairs that score None.

    `pairs` should already be materialized. `score` receives the `value` of a `dst` document and
    the values of the `src` documents paired with it. Pairs are hash-partitioned into small blocks,
    and each value is sent once per block that needs it. This spreads a document with many pairs
    across tasks to avoid skew.
    """

    def score_block(block: pa.Table) -> pa.Table:
        values_by_id, sources_by_dst, matches = defaultdict(list), {}, []
        for row in block.to_pylist():
            sources_by_dst[row["doc_id"]] = row["partners"]
            if row["value"] not in values_by_id[row["doc_id"]]:
                values_by_id[row["doc_id"]].append(row["value"])
        for dst, sources in sources_by_dst.items():
            candidates = [
                (src, value) for src in sources for value in values_by_id[src]
            ]
            for dst_value in values_by_id[dst] if candidates else ():
                scores = score(dst_value, [src_value for _, src_value in candidates])
                matches += [
                    (src, dst, s)
                    for (src, _), s in zip(candidates, scores)
                    if s is not None
                ]
        return pa.Table.from_pylist(
            [dict(zip(_SCORED_PAIR_SCHEMA.names, row)) for row in matches],
            _SCORED_PAIR_SCHEMA,
        )

    n_blocks = pairs.count() // _PAIRS_PER_BLOCK + 1
    endpoints_expr = "inline(array((dst AS doc_id, src), (src AS doc_id, NULL AS src)))"
    requests = materialize(
        pairs.selectExpr(
            f"pmod(xxhash64(src, dst), {n_blocks}) AS block", endpoints_expr
        )
        .groupBy("block", "doc_id")
        .agg(collect_set("src").alias("partners"))
    )
    requests = broadcast_if_small(requests, 8 * size("partners"))
    doc_values = docs.join(requests, "doc_id").select(
        *requests.columns, value.alias("value")
    )
    by_block = doc_values.groupBy("block")
    return materialize(
        by_block.applyInArrow(score_block, "src bigint, dst bigint, score double")
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = materialize(
        connected_components(edges.withColumn("block", col("dst")))
    )
    labels = broadcast_if_small(components.withColumnRenamed("node", "doc_id"))
    labelled = df.join(labels, "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))
