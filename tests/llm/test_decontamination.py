"""Test benchmark decontamination against a brute-force scan and hand-computed results."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import array_repeat, lit, size

from daybook.llm import expressions
from daybook.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from daybook.llm.queries import benchmark_contamination
from daybook.llm.tables import BENCHMARK
from tests.llm.support import create_df, plain_words, sha256, with_conflicting_columns
from tests.support.compare import as_tuples

BENCHMARK_ITEMS = [
    (10, "One two three four"),
    (9, "two THREE four"),
    (3, "École"),
    (4, "?!"),
    (5, None),
    (None, "no id"),
]
DOCS = [
    (1, "zero ONE, two-three; four five"),
    (2, "one two x three four école"),
    (3, "École! and no_id"),
    (4, None),
    (5, ""),
    (None, "a one two three"),
    (1, "another text under a used id"),
    (3, "École! and no_id"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, BENCHMARK.schema)


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    ngram_index = defaultdict(set)
    for item_id, text in BENCHMARK.read(spark, sample_dir).collect():
        words = plain_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        words = plain_words(text)
        hits = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)))
        expected.append(
            (doc_id, len(words), len(hits), len(item_ids), digest, bool(hits))
        )
    assert any(row[-1] for row in expected)
    assert as_tuples(benchmark_contamination(spark, sample_dir)) == expected


@pytest.mark.parametrize("variant", ["broadcast", "shuffled", "colliding"])
def test_marks_expected_contaminated_spans(
    documents, benchmark, monkeypatch, settings, variant
):
    options = {}
    if variant == "shuffled":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        options["hash_set_bytes"] = 0
    if variant == "colliding":
        monkeypatch.setattr(
            expressions, "_word_hashes", lambda w: array_repeat(lit(0), size(w))
        )
    docs = with_conflicting_columns(
        documents(DOCS), "doc", "hit_words", "n_hit", "_document"
    )
    marked = mark_contamination(docs, benchmark, window=3, **options)
    assert as_tuples(marked, "doc_id", "n_hit", "hit_spans", "item_ids", "doc") == [
        (None, 3, [(1, 4)], [10], "mine"),
        (1, 0, [], [], "mine"),
        (1, 4, [(1, 5)], [9, 10], "mine"),
        (2, 0, [], [], "mine"),
        (3, 3, [(0, 1), (2, 4)], [3], "mine"),
        (3, 3, [(0, 1), (2, 4)], [3], "mine"),
        (4, 0, [], [], "mine"),
        (5, 0, [], [], "mine"),
    ]


def test_drop_contaminated_keeps_clean_rows(documents, benchmark):
    clean_docs = drop_contaminated(
        with_conflicting_columns(documents(DOCS), "doc"), benchmark, window=3
    )
    assert as_tuples(clean_docs) == [(*DOCS[i], "mine") for i in (6, 1, 3, 4)]


def test_span_removal_preserves_uncontaminated_text(documents, benchmark):
    docs = documents([*DOCS[:5], (6, "- x " + "one two three " * 20_000)])
    cleaned = cut_contaminated_spans(
        docs.withColumn("n_chars", lit(-1)), benchmark, window=3
    )
    assert as_tuples(cleaned) == [
        (1, "zero five", 9),
        (2, DOCS[1][1], -1),
        (3, "and ", 4),
        (4, None, -1),
        (5, "", -1),
        (6, "- x ", 4),
    ]


def test_handles_empty_tables(documents, benchmark):
    assert mark_contamination(documents([]), benchmark).collect() == []
    assert drop_contaminated(documents(DOCS), benchmark.limit(0)).count() == len(DOCS)
