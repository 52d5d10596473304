"""Build word shingle sets and their prefixes under multiple global token orderings."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from daybook.llm.batches import (
    chunked_udf,
    hash_strings,
    mix_hash,
    lengths_to_offsets,
    positions_from_lengths,
    run_starts,
    split_words,
    iter_text_chunks,
)

_COUNTER_BITS = 20
_SKETCH_SLICES = 64


def exact_shingles(text: str | None, n: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased `n`-word shingles. Fewer than `n` words form a single shingle."""
    words = (text or "").encode().lower().split()
    return set(zip(*(words[i:] for i in range(min(n, len(words))))))


def hashed_shingles(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's `exact_shingles`."""
    words, rows = split_words(pc.ascii_lower(texts))
    counts = np.bincount(rows, minlength=len(texts))
    remaining = counts[rows] - positions_from_lengths(counts)
    word_hashes = np.append(hash_strings(words), np.zeros(n, np.uint64))
    shingle_hashes = np.zeros(len(rows), np.uint64)
    for i in range(n):
        shingle_hashes = mix_hash(
            shingle_hashes ^ word_hashes[i : i + len(rows)] * (remaining > i)
        )

    shingle_sets = []
    for start, count in zip(lengths_to_offsets(counts).tolist(), counts.tolist()):
        tokens = np.sort(
            shingle_hashes[start : start + max(count - n + 1, min(count, 1))]
        )
        shingle_sets.append(tokens[run_starts(tokens)])
    return shingle_sets


@dataclass(frozen=True)
class TokenOrders:
    """Global orderings of a corpus's hashed shingles, used for prefix filtering.

    Under any ordering, two sets with a similarity of at least `threshold` share a token among their
    first size - ceil(threshold * size) + 1 tokens. Each ordering sorts tokens by their count in one
    row of a count-min sketch of the corpus, so the orderings differ but all put boilerplate last.
    """

    n: int
    threshold: Fraction
    sketch: Broadcast

    @classmethod
    def count(
        cls, docs: DataFrame, n: int, threshold: Fraction, n_orders: int
    ) -> TokenOrders:
        sc = docs.sparkSession.sparkContext
        return cls(n, threshold, sc.broadcast(_build_count_sketch(docs, n, n_orders)))

    def profile(self, text_col: str) -> Column:
        """Return the shingle set's `size` and `digest`, and its `prefix` in the first ordering."""

        def compute_profiles(texts: pa.Array) -> pa.Array:
            shingle_sets = hashed_shingles(texts, self.n)
            columns = {
                "size": pa.array(map(len, shingle_sets), pa.int32()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
                "prefix": pa.array(
                    self._prefix(tokens, 0).tobytes() for tokens in shingle_sets
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        return chunked_udf(
            compute_profiles, "struct<size: int, digest: binary, prefix: binary>"
        )(text_col)

    def other_prefixes(self, text_col: str) -> Column:
        """Return a text's prefix under each ordering after the first.

        These prefixes are only used for filtering, so tokens are truncated to 32 bits.
        """

        def encode_prefixes(tokens: np.ndarray) -> list[bytes]:
            orders = range(1, len(self.sketch.value))
            return [
                self._prefix(tokens, order).astype(np.uint32).tobytes()
                for order in orders
            ]

        def compute_prefixes(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(encode_prefixes, hashed_shingles(texts, self.n)),
                pa.list_(pa.binary()),
            )

        return chunked_udf(compute_prefixes, "array<binary>")(text_col)

    def _prefix(self, tokens: np.ndarray, order: int) -> np.ndarray:
        indices = _counter_indices(tokens, order)
        sort_keys = (
            self.sketch.value[order][indices].astype(np.int64) << _COUNTER_BITS
            | indices
        )
        prefix_length = len(tokens) - math.ceil(self.threshold * len(tokens)) + 1
        return tokens[np.argsort(sort_keys, kind="stable")[:prefix_length]]


def _counter_indices(tokens: np.ndarray, order: int) -> np.ndarray:
    return (
        mix_hash(mix_hash(tokens + np.uint64(order))) >> np.uint64(64 - _COUNTER_BITS)
    ).astype(np.int64)


def _build_count_sketch(docs: DataFrame, n: int, n_orders: int) -> np.ndarray:
    """Build a count-min sketch of all documents' shingles, with `n_orders` rows of 4 MB each."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_orders, 1 << _COUNTER_BITS), np.uint32)
        for chunk in iter_text_chunks(batches):
            tokens = np.concatenate(hashed_shingles(chunk["text"], n))
            for order in range(n_orders):
                np.add.at(counts[order], _counter_indices(tokens, order), np.uint32(1))
        if counts.any():
            slices = [part.tobytes() for part in counts.reshape(_SKETCH_SLICES, -1)]
            yield pa.record_batch({"slice": range(_SKETCH_SLICES), "counts": slices})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.int64(0)
        for batch in batches:
            for counts in batch["counts"]:
                total = total + np.frombuffer(counts.as_buffer(), np.uint32)
        saturated = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "counts": [saturated.tobytes()]}
        )

    schema = "slice bigint, counts binary"
    partial_counts = docs.select("text").mapInArrow(count_shingles, schema)
    sketch = np.zeros((n_orders, 1 << _COUNTER_BITS), np.uint32)
    for slice_id, counts in (
        partial_counts.groupBy("slice").applyInArrow(merge_counts, schema).collect()
    ):
        sketch.reshape(_SKETCH_SLICES, -1)[slice_id] = np.frombuffer(counts, np.uint32)
    return sketch
