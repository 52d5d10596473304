"""Exact substring deduplication: find and remove byte strings repeated anywhere in a corpus.

The corpus suffix array is partitioned by content. Texts are split into segments so that potential
repeats share an anchor (see `segments`). Only the anchors are shuffled at first, and only segments
with a duplicate anchor are extracted. These are deduplicated and partitioned into buckets of
bounded size, and each bucket's suffix array is scanned for maximal repeats. A hot anchor, one with
too many distinct segments, is re-segmented with longer n-grams, up to the window size.

Texts are treated as UTF-8 bytes, nulls as empty, and repeats never cross document boundaries.
Occurrences are ordered by id, then by offset. Rows with a null id are ignored. Duplicate rows count
as one document, and different texts with the same id are ordered by their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.batches import chunked_udf, iter_text_chunks
from daybook.llm.expressions import merge_spans
from daybook.llm.frames import (
    join_findings,
    broadcast_if_small,
    document_key,
    stored_result,
)
from daybook.llm.repeated_keys import Records, find_duplicate_key_records
from daybook.llm.segments import compute_segments
from daybook.llm.suffix_array import SuffixArray
from daybook.operators.partitioning import lookup_join
from daybook.scratch import materialize

MIN_LENGTH = 100
SEGMENTS_PER_BUCKET = 2_000

_LOCATION_COLUMNS = ["doc_id", "text_hash", "start"]
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, text binary"
_ANCHOR_DTYPES = {"key": np.int64, "doc_id": np.int64, "number": np.int32}


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_size: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that has an earlier occurrence.

    Adds `removed_spans`, the merged half-open byte ranges `(start, end)` that were removed, and
    `kept`, the remaining bytes. A span boundary may fall inside a multi-byte character.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"")
        results = []
        for text, removed in zip(encoded.to_pylist(), spans.to_pylist()):
            bounds = [
                0,
                *(pos for span in removed or () for pos in span.values()),
                None,
            ]
            results.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        return pa.array(results, pa.binary())

    spans = _find_duplicate_spans(docs, min_length, bucket_size)
    marked_df = join_findings(
        docs,
        broadcast_if_small(spans, 32 * size("spans")),
        removed_spans=coalesce("spans", array()),
    )
    return marked_df.withColumn(
        "kept", chunked_udf(remove_spans, "binary")("text", "removed_spans")
    )


@stored_result
def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_size: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Return `(group_id, length, n_occurrences, doc_id, start)` for each occurrence of a repeat.

    The suffix arrays find repeats that are maximal only within their segments. Matches that are
    adjacent in all their occurrences are merged here, so a group extends for as long as its set of
    occurrences stays the same.
    """

    def extract_matches(variants: pa.Table, suffixes: SuffixArray) -> pa.Table:
        texts, rows = variants["text"].to_pylist(), []
        for length, suffix_ids in suffixes.maximal_repeats():
            rows += [
                (suffixes.text_of[idx], suffixes.offset_of[idx], length)
                for idx in suffix_ids
            ]
        rows += [
            (i, 0, len(texts[i])) for i in np.flatnonzero(variants["copied"].to_numpy())
        ]
        digests = [
            xxhash.xxh3_128_digest(texts[i][pos : pos + length])
            for i, pos, length in rows
        ]
        variant_indices, offsets, lengths = np.array(rows, np.int32).reshape(-1, 3).T
        return pa.table(
            {
                "text": variants["text"].take(variant_indices),
                "piece": pa.array(digests, pa.binary()),
                "offset": offsets,
                "length": lengths,
            }
        )

    index = _SegmentIndex.build(docs, min_length, bucket_size)
    schema = "text binary, piece binary, offset int, length int"
    matches = materialize(
        index.scan(index.variants, extract_matches, schema).distinct()
    )
    joined_df = lookup_join(
        index.segments, matches, ["text"], split_by=struct(*_LOCATION_COLUMNS)
    )
    occurrences = joined_df.withColumn("start", col("start") + col("offset"))
    occurrences = materialize(
        occurrences.select("piece", "length", *_LOCATION_COLUMNS).distinct()
    )
    return _merge_adjacent_matches(occurrences, min_length)


@dataclass(frozen=True)
class _SegmentIndex:
    """Index of candidate segments that may contain a repeat.

    Attributes:
        segments: All candidate segments, with their locations.
        variants: The first occurrence of each distinct segment; `copied` flags duplicated ones.
        contested: The variants that share their anchor with another variant.
    """

    min_length: int
    bucket_size: int
    segments: DataFrame
    variants: DataFrame
    contested: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, min_length: int, bucket_size: int) -> _SegmentIndex:
        ngram_size = math.ceil(min_length / 3)
        texts = _mark_candidate_segments(docs, min_length, ngram_size)
        levels = []
        while True:
            segments = materialize(_split_into_segments(texts, min_length, ngram_size))
            variants = materialize(_deduplicate_segments(segments))
            anchor_counts = materialize(
                variants.groupBy("anchor").count().filter("count > 1")
            )
            hot_anchors = anchor_counts.filter(col("count") > bucket_size)
            regular_anchors = anchor_counts.filter(col("count") <= bucket_size)
            colliding_variants = materialize(
                _join_on_anchor(variants, regular_anchors, "left_semi")
            )
            if hot_anchors.isEmpty():
                levels.append((segments, variants, colliding_variants))
                return cls(
                    min_length,
                    bucket_size,
                    *(_union_by_name(dfs) for dfs in zip(*levels)),
                )
            regular_dfs = [
                _join_on_anchor(df, hot_anchors, "left_anti")
                for df in (segments, variants)
            ]
            levels.append((*regular_dfs, colliding_variants))
            texts = _join_on_anchor(segments, hot_anchors, "left_semi").select(
                *_LOCATION_COLUMNS, "text"
            )
            ngram_size = min(2 * ngram_size, min_length)

    def scan(
        self,
        variants: DataFrame,
        scan_fn: Callable[[pa.Table, SuffixArray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `scan_fn` to each bucket and its suffix array. Suffix ids follow corpus order."""
        min_length = self.min_length

        def scan_bucket(bucket: pa.Table) -> pa.Table:
            bucket = bucket.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
            return scan_fn(
                bucket, SuffixArray(bucket["text"].combine_chunks(), min_length)
            )

        n_buckets = lit(variants.count() // self.bucket_size + 1)
        bucketed_df = variants.withColumn("bucket", pmod("anchor", n_buckets)).drop(
            "anchor"
        )
        return bucketed_df.groupBy("bucket").applyInArrow(scan_bucket, schema)


@stored_result
def _find_duplicate_spans(
    docs: DataFrame, min_length: int, bucket_size: int
) -> DataFrame:
    """Return `(doc, spans)` with the merged spans of all repeats, excluding first occurrences."""

    def find_later_occurrences(variants: pa.Table, suffixes: SuffixArray) -> pa.Table:
        max_lengths: dict[int, int] = {}
        # Repeats are yielded bottom-up, so the first one seen for a suffix is its longest.
        for length, suffix_ids in suffixes.maximal_repeats():
            suffix_ids.remove(min(suffix_ids))
            for suffix_id in suffix_ids:
                max_lengths.setdefault(suffix_id, length)
        duplicate_ids, lengths = (
            np.array(list(max_lengths.items()), np.int32).reshape(-1, 2).T
        )
        locations = variants.select(_LOCATION_COLUMNS).take(
            suffixes.text_of[duplicate_ids]
        )
        starts = (
            locations["start"].to_numpy() + suffixes.offset_of[duplicate_ids]
        ).astype(np.int32)
        return pa.table(
            [*locations.columns[:2], starts, starts + lengths],
            [*_LOCATION_COLUMNS, "end"],
        )

    index = _SegmentIndex.build(docs, min_length, bucket_size)
    first_occurrences = index.variants.withColumn(
        "end", col("start") + F.length("text")
    )
    dfs_by_role = {
        "segment": index.segments,
        "first": first_occurrences,
        "repeat": index.scan(index.contested, find_later_occurrences, _SPAN_SCHEMA),
    }
    spans = _union_by_name(
        df.selectExpr(*_LOCATION_COLUMNS, "end", f"'{r}' AS role")
        for r, df in dfs_by_role.items()
    )

    def collect_packed(role: str) -> Column:
        # Pack (start, length): sets hash a long by XORing its halves, so (start, end) would
        # mostly collide.
        span = shiftleft(col("start").cast("long"), 32) + (col("end") - col("start"))
        return collect_set(when(col("role") == role, span))

    def unpack_span(span: Column) -> Column:
        start = shiftright(span, 32)
        length = span % (1 << 32)
        return struct(
            start.cast("int").alias("start"), (start + length).cast("int").alias("end")
        )

    # Every copy of a segment after its first occurrence is removed in full.
    duplicates = concat(
        array_except(collect_packed("segment"), collect_packed("first")),
        collect_packed("repeat"),
    )
    return (
        spans.repartition("doc_id")
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(duplicates).alias("later"))
        .filter(size("later") > 0)
        .select(
            struct("doc_id", "text_hash").alias("doc"),
            merge_spans(transform("later", unpack_span)).alias("spans"),
        )
    )


def _mark_candidate_segments(
    docs: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return candidate documents with `numbers`, the indices of segments with duplicate anchors."""

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for chunk in iter_text_chunks(batches):
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
            ):
                keys, _ = compute_segments(text, window_size, ngram_size)
                indices = np.arange(len(keys))
                yield {
                    "key": keys,
                    "doc_id": np.full_like(keys, doc_id),
                    "number": indices,
                }

    texts = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window_size)
    ).select(
        col("doc_id").cast("long").alias("doc_id"),
        document_key()["text_hash"].alias("text_hash"),
        lit(0).alias("start"),
        col("text").cast("binary").alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    expected_records = 2 * n_bytes // (window_size - ngram_size + 2)
    candidates = find_duplicate_key_records(
        texts.select("doc_id", "text"), emit_anchors, _ANCHOR_DTYPES, expected_records
    )
    # Most documents have candidates, so this table grows with the corpus and is never broadcast.
    by_document = candidates.repartition("doc_id").groupBy("doc_id")
    candidates = materialize(by_document.agg(collect_set("number").alias("numbers")))
    return texts.join(candidates, "doc_id")


def _split_into_segments(
    texts: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Split `texts` into segments, keeping only those listed in `numbers` if that column exists."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            metadata, segment_texts = [], []
            for row, text in enumerate(chunk["text"].to_pylist()):
                anchors, bounds = compute_segments(text, window_size, ngram_size)
                selected = np.arange(len(anchors))
                if "numbers" in chunk.column_names:
                    # Texts with the same id share segment indices, so some may be out of range.
                    indices = chunk["numbers"][row].values.to_numpy()
                    selected = np.sort(indices[indices < len(anchors)])
                starts, ends = bounds[selected], bounds[selected + 1] + window_size - 1
                metadata.append(
                    (np.full(len(selected), row), starts, ends, anchors[selected])
                )
                segment_texts += [
                    text[a:b] for a, b in zip(starts.tolist(), ends.tolist())
                ]
            rows, starts, ends, anchors = map(np.concatenate, zip(*metadata))
            doc_ids, hashes, base_offsets = (
                chunk.select(_LOCATION_COLUMNS).take(rows).columns
            )
            spans = [
                (base_offsets.to_numpy() + pos).astype(np.int32)
                for pos in (starts, ends)
            ]
            columns = [
                doc_ids,
                hashes,
                *spans,
                anchors,
                pa.array(segment_texts, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*_LOCATION_COLUMNS, "end", "anchor", "text"]
            )

    return texts.mapInArrow(extract_segments, _SEGMENT_SCHEMA)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    location = struct(*_LOCATION_COLUMNS)
    return (
        segments.groupBy("anchor", "text")
        .agg(
            F.min(location).alias("first"),
            (F.min(location) != F.max(location)).alias("copied"),
        )
        .select("anchor", "text", "first.*", "copied")
    )


def _join_on_anchor(df: DataFrame, anchors: DataFrame, how: str) -> DataFrame:
    return df.join(broadcast_if_small(anchors.select("anchor")), "anchor", how)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _merge_adjacent_matches(occurrences: DataFrame, min_length: int) -> DataFrame:
    """Merge matches with adjacent windows that share the same documents and relative offsets."""

    def add_match_aggregates(df: DataFrame, *agg_exprs: Column) -> DataFrame:
        agg_df = materialize(df.groupBy("piece").agg(*agg_exprs))
        return materialize(
            lookup_join(df, agg_df, ["piece"], split_by=struct(*_LOCATION_COLUMNS))
        )

    with_origin_df = add_match_aggregates(
        occurrences, F.min(struct(*_LOCATION_COLUMNS))["start"].alias("origin")
    )
    fingerprinted_df = add_match_aggregates(
        with_origin_df.withColumn("shift", col("start") - col("origin")),
        bit_xor(xxhash64("doc_id", "text_hash", "shift")).alias("shape"),
        count("*").alias("n_occurrences"),
    )
    window_range = struct(
        "start", (col("start") + col("length") - min_length + 1).alias("end")
    )
    return (
        fingerprinted_df.groupBy(
            "doc_id", "text_hash", "shape", "n_occurrences", "shift"
        )
        .agg(merge_spans(sort_array(collect_list(window_range))).alias("runs"))
        .select("*", inline("runs"))
        .select(
            xxhash64("shape", col("start") - col("shift")).alias("group_id"),
            (col("end") - col("start") + min_length - 1).alias("length"),
            "n_occurrences",
            "doc_id",
            "start",
        )
    )
