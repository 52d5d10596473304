"""Tokenization, n-gram and array scan expressions built only from native Spark functions."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm.frames import document_key

# A word consists of ASCII alphanumerics and any non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
SEPARATOR_PATTERN = r"[\p{ASCII}&&\P{Alnum}]*"


def tokenize_words(text: str | Column) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text yields an empty array."""
    lowered = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def word_count(text: str | Column) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def window_starts(words: str | Column, length: Column) -> Column:
    """Return the zero-based start of each window of `length` words, or null if none fits."""
    last_start = size(words) - length
    return when(last_start >= 0, sequence(lit(0), last_start))


def explode_ngrams(docs: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Return `(doc, start, gram, gram_hash)` for every word n-gram of the given `lengths`.

    When joined to a broadcast table, this compiles to a single loop over each document's words,
    so unmatched n-grams are never materialized as rows.
    """
    ngram_sizes = F.array(*map(lit, sorted(lengths))).cast("array<int>")

    def slice_window(array_col: str) -> Column:
        # Keep this non-nullable, or a join would infer a null filter that repeats every slice.
        return coalesce(F.slice(array_col, col("start") + 1, col("length")), F.array())

    return (
        docs.select(document_key().alias("doc"), tokenize_words("text").alias("words"))
        .withColumn("hashes", _word_hashes("words"))
        .withColumn("length", explode(ngram_sizes))
        .withColumn("start", explode(window_starts("words", col("length"))))
        .withColumns(
            {
                "gram": slice_window("words"),
                "gram_hash": xxhash64(slice_window("hashes")),
            }
        )
        .select("doc", "start", "gram", "gram_hash")
    )


def gram_hash(gram: str | Column) -> Column:
    """Hash an array of words the same way as `explode_ngrams`."""
    return xxhash64(_word_hashes(gram)).alias("gram_hash")


def _word_hashes(words: str | Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling in O(n log n). `combine` must be associative."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(array) + 1)))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `(start, end)` spans. The input must be sorted by start."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(sorted_spans, i)["start"] > get(max_ends, i - 1), lit(True)
            )

        return zip_with(
            F.filter(sorted_spans["start"], lambda _, i: has_gap_before(i)),
            F.filter(max_ends, lambda _, i: has_gap_before(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        spans,
        lambda arr: let(
            prefix_scan(arr["end"], greatest), lambda ends: merge(arr, ends)
        ),
    )
