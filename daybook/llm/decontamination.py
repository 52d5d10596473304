"""Detect and remove benchmark contamination in training documents.

The word n-grams of the benchmark items are hashed into a broadcast set. Every document n-gram is
looked up in that set, and the few candidates are verified against the actual n-grams to rule out
hash collisions. Only matches are shuffled, and no Python runs on the executors.

Matching ignores ASCII case and punctuation. An item shorter than the window is a single n-gram.
Null and empty texts have no words and never match, on either side. Each row is evaluated on its
own text, even if its ID is null or duplicated. An item with a null ID still matches, but is
omitted from `item_ids`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from daybook.llm.expressions import (
    SEPARATOR_PATTERN,
    WORD_PATTERN,
    gram_hash,
    let,
    window_starts,
    explode_ngrams,
    tokenize_words,
)
from daybook.llm.frames import (
    join_findings,
    broadcast_if_small,
    document_key,
    replace_text,
)
from daybook.scratch import materialize

WINDOW = 10
# Broadcast threshold for two million n-grams. Larger sets use a shuffle join, with the same result.
HASH_SET_BYTES = 128 << 20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    hash_set_bytes: int = HASH_SET_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `(item_id, text)` rows of `benchmark`.

    `n_hit` counts the words covered by any benchmark n-gram, `hit_spans` lists their maximal spans
    as half-open `(start, end)` word positions, and `item_ids` lists the matching items.
    """
    matches = _find_ngram_matches(docs, benchmark, window, hash_set_bytes)
    hit_words = coalesce("hit_words", array())
    return join_findings(
        docs,
        broadcast_if_small(matches, 4 * size("hit_words") + 16 * size("item_ids")),
        n_hit=size(hit_words).cast("long"),
        hit_spans=let(hit_words, _consecutive_spans),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    contaminated_keys = broadcast_if_small(
        _find_ngram_matches(docs, benchmark, window, HASH_SET_BYTES).select("doc")
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("document"))
    return keyed_docs.join(contaminated_keys, "doc", "left_anti").select("document.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all rows."""
    matches = _find_ngram_matches(docs, benchmark, window, HASH_SET_BYTES).drop(
        "item_ids"
    )
    # Longer than every column name in `docs`, so it cannot collide with one.
    temp_column = "_" + max(docs.columns, key=len)
    annotated_docs = join_findings(
        docs,
        broadcast_if_small(matches, 4 * size("hit_words")),
        **{temp_column: col("hit_words")},
    )

    def remove_matches(tokens: Column) -> Column:
        clean_positions = array_except(
            sequence(lit(0), size(tokens) - 1), annotated_docs[-1]
        )
        return array_join(
            transform(clean_positions, lambda position: tokens[position]), ""
        )

    remaining_text = let(
        regexp_extract_all("text", lit(WORD_PATTERN + SEPARATOR_PATTERN), 0),
        remove_matches,
    )
    clean_text = concat(
        regexp_extract("text", f"^{SEPARATOR_PATTERN}", 0), remaining_text
    )
    return replace_text(
        annotated_docs, when(annotated_docs[-1].isNotNull(), clean_text)
    ).drop(temp_column)


def benchmark_ngrams(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return `(gram, item_ids)` for each distinct normalized n-gram in the benchmark."""
    ngram_size = least(size("words"), lit(window))
    return (
        benchmark.select("item_id", tokenize_words("text").alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(window_starts("words", ngram_size)))
        .groupBy(F.slice("words", col("start") + 1, ngram_size).alias("gram"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, hash_set_bytes: int
) -> DataFrame:
    """Materialize `(doc, hit_words, item_ids)` for matching documents, with both arrays sorted."""
    ngrams = materialize(benchmark_ngrams(benchmark, window))
    ngram_sizes = [row[0] for row in ngrams.select(size("gram")).distinct().collect()]
    ngram_hashes = ngrams.select(gram_hash("gram"))
    ngram_bytes = (
        octet_length(array_join("gram", "")) + 16 * size("gram") + 16 * size("item_ids")
    )
    verified_matches = (
        explode_ngrams(docs, ngram_sizes)
        .join(
            broadcast_if_small(ngram_hashes, limit=hash_set_bytes),
            "gram_hash",
            "left_semi",
        )
        .join(broadcast_if_small(ngrams, ngram_bytes), "gram")
    )
    matched_positions = sequence("start", col("start") + size("gram") - 1)
    return materialize(
        verified_matches.groupBy("doc").agg(
            _collect_sorted_union(matched_positions).alias("hit_words"),
            _collect_sorted_union(col("item_ids")).alias("item_ids"),
        )
    )


def _collect_sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _consecutive_spans(positions: Column) -> Column:
    """Merge consecutive values in a sorted array into half-open `(start, end)` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
