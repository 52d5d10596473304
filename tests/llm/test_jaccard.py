"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from daybook.llm import jaccard
from daybook.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from daybook.llm.queries import jaccard_components
from tests.llm.support import generate_random_text, with_conflicting_columns
from tests.support.compare import as_tuples


def get_shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    return frozenset(
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_edges(texts: dict[int, str], n: int, threshold: float) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text, n) for doc_id, text in sorted(texts.items())
    }
    min_similarity = Fraction(str(threshold))
    return sorted(
        (src, dst, overlap / union)
        for (dst, left), (src, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and overlap >= min_similarity * (union := len(left | right))
    )


def brute_force_components(
    texts: dict[int, str], n: int = 5, threshold: float = 0.75
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in texts}
    for src, dst, _ in brute_force_edges(texts, n, threshold):
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(get_shingles(texts[i], n)), min(components[i])) for i in sorted(texts)
    ]


def generate_near_duplicates(seed: int, count: int) -> dict[int, str]:
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [generate_random_text(rng, rng.randint(3, 60)).split() for _ in range(8)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = generate_random_text(
                rng, rng.randint(0, 2)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    assert as_tuples(jaccard_components(spark, sample_dir)) == brute_force_components(
        sample_texts
    )


@pytest.mark.parametrize("n, threshold, orders", [(5, 0.75, 3), (2, 0.9, 1)])
def test_leader_passes_preserve_connected_components(
    documents, monkeypatch, n, threshold, orders
):
    monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", 0)
    texts = generate_near_duplicates(n, 400)
    groups = near_duplicate_groups(
        documents(texts.items()), SimilarityConfig(n, threshold, orders)
    )
    assert as_tuples(groups) == brute_force_components(texts, n, threshold)


def test_similar_pairs_match_brute_force(documents):
    texts = dict(enumerate(sorted(set(generate_near_duplicates(1, 300).values()))))
    assert as_tuples(similar_pairs(documents(texts.items()))) == brute_force_edges(
        texts, 5, 0.75
    )


def test_large_near_duplicate_group_avoids_quadratic_comparisons(
    documents, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard._SimilarityJoin.verify

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verify", verify_spy)
    words = generate_random_text(random.Random(1), 150).split()
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 :]])
        for i in range(2_000)
    ]
    groups = near_duplicate_groups(documents(texts))
    assert as_tuples(groups.select("component_id").distinct()) == [(0,)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_edge_case_rows(documents):
    long_text = generate_random_text(random.Random(1), 60_000)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t"), (None, "a b")],
        *[(5, "A  b"), (6, "a\nB"), (6, "a\nB"), (7, "a\xa0b"), (8, "É"), (9, "é")],
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "a b c d e x")],
        *[(13, long_text), (14, long_text + " end"), (14, "é")],
    ]
    docs = with_conflicting_columns(
        documents(rows), "size", "key", "component_id", "profile"
    )
    assert as_tuples(near_duplicate_groups(docs)) == [
        *[(None, 1, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4)],
        *[(5, 1, 5), (6, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8), (9, 1, 9)],
        *[(10, 3, 10), (11, 4, 10), (12, 2, 12)],
        *[(13, 59_996, 9), (14, 1, 9), (14, 59_997, 9)],
    ]
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [row[0] for row in as_tuples(deduped, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        12,
    ]


def test_handles_empty_table(documents):
    assert drop_near_duplicates(documents([])).collect() == []
