"""Test substring deduplication and the suffix array against brute-force implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.queries import repeat_removal
from daybook.llm.repeats import remove_repeats, repeat_groups
from daybook.llm.suffix_array import SuffixArray
from tests.llm.support import generate_random_text, sha256, with_conflicting_columns
from tests.support.compare import as_tuples


def brute_force_remove_repeats(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[int, bytes]]:
    """Return the number of removed spans and the retained bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = ((b"\0" + removal_mask).count(b"\0\1"), retained)
    return result


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size := len(sample_texts[doc_id].encode()),
            size - len(retained),
            n_spans,
            sha256(retained),
        )
        for doc_id, (n_spans, retained) in brute_force_remove_repeats(
            sample_texts, 100
        ).items()
    ]
    assert as_tuples(repeat_removal(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "window, bucket_size", [(100, 2_000), (12, 2_000), (20, 4), (1, 50)]
)
def test_periodic_and_overlapping_repeats_match_brute_force(
    documents, window, bucket_size
):
    rng = random.Random(window)
    source_texts = [
        generate_random_text(rng, 60),
        "a" * 300,
        "ab\0" * 100,
        "é" * 200,
        "".join(rng.choices("ab", k=400)),
    ]

    def sample_substring() -> str:
        start = rng.randrange(200)
        return rng.choice(source_texts)[start : start + rng.randint(0, 2 * window + 5)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randint(0, 5)))
        for _ in range(150)
    ]
    long_text = generate_random_text(rng, 15_000)
    texts += [None, "z" * (window + 1), long_text + long_text[50_000:70_000]]
    deduped = remove_repeats(documents(texts), window, bucket_size)
    actual = {
        row.doc_id: (len(row.removed_spans), bytes(row.kept))
        for row in deduped.collect()
    }
    assert actual == brute_force_remove_repeats(dict(enumerate(texts)), window)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=12).map(str.encode), max_size=5),
    st.integers(1, 4),
)
def test_maximal_repeats_match_brute_force(texts, min_length):
    substring_index = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                substring_index[text[start:end]].append((text_index, start))

    def blocks_extension(adjacent_bytes: list[bytes]) -> bool:
        return b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1

    expected = [
        (len(repeat), occurrences)
        for repeat, occurrences in substring_index.items()
        if len(occurrences) > 1
        and blocks_extension(
            [texts[n][max(pos - 1, 0) : pos] for n, pos in occurrences]
        )
        and blocks_extension(
            [texts[n][pos + len(repeat) :][:1] for n, pos in occurrences]
        )
    ]
    suffixes = SuffixArray(pa.array(texts, pa.binary()), min_length)
    actual = [
        (length, sorted((suffixes.text_of[i], suffixes.offset_of[i]) for i in members))
        for length, members in suffixes.maximal_repeats()
    ]
    assert sorted(actual) == sorted(expected)


def test_groups_list_every_occurrence_of_maximal_repeats(documents):
    rng = random.Random(1)
    passage_a, passage_b = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (700, 120)
    )
    texts = [
        f"<{passage_a}>",
        f"[[{passage_a}]]{passage_b}!",
        f"{passage_a}.{passage_b}",
        "(" + passage_b[:99],
    ]
    groups = defaultdict(list)
    for group_id, *rest in as_tuples(repeat_groups(documents(texts))):
        groups[group_id].append(tuple(rest))
    assert sorted(groups.values()) == [
        [(120, 2, 1, 704), (120, 2, 2, 701)],
        [(700, 3, 0, 1), (700, 3, 1, 2), (700, 3, 2, 0)],
    ]


def test_handles_edge_case_rows(documents):
    rows = [
        (None, "abcde"),
        (1, "abcde"),
        (1, "abcde"),
        (2, "-abcde-"),
        (2, "other"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(rows), "start", "spans", "kept", "doc")
    assert as_tuples(
        remove_repeats(docs, 4), "doc_id", "kept", "removed_spans", "spans"
    ) == [
        (None, b"abcde", [], "mine"),
        (1, b"abcde", [], "mine"),
        (1, b"abcde", [], "mine"),
        (2, b"--", [(1, 6)], "mine"),
        (2, b"other", [], "mine"),
        (3, b"", [], "mine"),
    ]


def test_handles_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []
