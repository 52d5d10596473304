"""Detect license names and notices using k-gram matching and diagonal voting.

Each word k-gram in a document is joined by hash to its positions in the templates. Each match
votes for a diagonal: its document position minus its template position. All matches for a
verbatim notice fall on one diagonal. An inserted or deleted word shifts later matches to an
adjacent diagonal, so nearby diagonals are merged. A span is accepted if exactly matching k-grams
cover enough of the template. No Python runs on the executors.

Matching lowercases ASCII letters and ignores ASCII punctuation. Null or empty text has no
licenses. Each row is evaluated on its own text, even if its id is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from daybook.llm.expressions import (
    gram_hash,
    window_starts,
    explode_ngrams,
    tokenize_words,
)
from daybook.llm.frames import join_findings, broadcast_if_small
from daybook.llm.license_templates import TEMPLATES, Template
from daybook.scratch import materialize


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 4,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Add a `licenses` array of `(start, end, label, exact, coverage)`, sorted by position.

    Positions are zero-based word offsets, and `end` is exclusive. `coverage` is the fraction of
    the template's words that matched.

    Args:
        k: words per k-gram; a shorter template is treated as a single k-gram.
        max_drift: maximum number of words inserted or deleted at any one position in a notice.
        min_coverage: minimum coverage required to match a non-exact template.
    """
    index = _build_template_index(docs.sparkSession, templates, k)
    lengths = [
        row[0] for row in index.select(size("template_gram")).distinct().collect()
    ]
    # Safe to broadcast: the index comes from an in-memory list and does not grow with the corpus.
    matches = explode_ngrams(docs, lengths).join(broadcast(index), "gram_hash")
    # Every later step groups within a document, so this is the only shuffle.
    spans = _merge_nearby_diagonals(
        _compute_diagonal_coverage(matches.repartition("doc")), max_drift
    )
    verified = spans.filter(
        col("coverage") >= when(col("exact"), 1).otherwise(min_coverage)
    )
    occurrence = struct("start", "end", "label", "exact", "coverage")
    licenses_by_doc = materialize(
        verified.groupBy("doc").agg(
            sort_array(collect_list(occurrence)).alias("licenses")
        )
    )
    return join_findings(
        docs,
        broadcast_if_small(licenses_by_doc, 96 * size("licenses")),
        licenses=coalesce("licenses", array()),
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Return `(gram_hash, template, position, template_gram)` for every template k-gram."""
    rows = [(i, tmpl.label, tmpl.exact, tmpl.text) for i, tmpl in enumerate(templates)]
    literal = array(*(struct(*map(lit, row)) for row in rows))
    template_array = literal.cast(
        "array<struct<id int, label string, exact boolean, text string>>"
    )
    length = least(size("words"), lit(k))
    gram = F.slice("words", col("position") + 1, length)
    return (
        spark.range(1, numPartitions=1)
        .select(inline(template_array))
        .withColumn("words", tokenize_words("text"))
        .filter(size("words") > 0)
        .withColumn("position", explode(window_starts("words", length)))
        .select(
            gram_hash(gram),
            struct("id", "label", "exact", size("words").alias("size")).alias(
                "template"
            ),
            "position",
            gram.alias("template_gram"),
        )
    )


def _compute_diagonal_coverage(matches: DataFrame) -> DataFrame:
    """Collect the template positions of exactly matching k-grams into `cover`, per diagonal."""
    positions = sequence("position", col("position") + size("gram") - 1)
    matched_positions = when(col("gram") == col("template_gram"), positions)
    return (
        matches.groupBy(
            "doc", "template", (col("start") - col("position")).alias("diagonal")
        )
        .agg(_union(matched_positions).alias("cover"))
        .filter(size("cover") > 0)
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge each run of nearby diagonals into a single span."""
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    # Back-to-back occurrences are one template length apart and must remain separate spans.
    allowed_drift = when(col("template.exact"), 0).otherwise(
        least(lit(max_drift), col("template.size") - 1)
    )
    is_new_span = col("diagonal") - lag("diagonal").over(window) > allowed_drift
    return (
        diagonals.withColumn("opens", is_new_span)
        .withColumn("span", count_if("opens").over(window))
        .groupBy("doc", "template", "span")
        .agg(
            F.min(col("diagonal") + array_min("cover")).alias("start"),
            F.max(col("diagonal") + array_max("cover") + 1).alias("end"),
            (size(_union(col("cover"))) / col("template.size")).alias("coverage"),
        )
        .select("doc", "start", "end", "template.label", "template.exact", "coverage")
    )


def _union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))
