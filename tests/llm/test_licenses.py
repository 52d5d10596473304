"""Test license detection against a brute-force phrase search and on edited notices."""

from __future__ import annotations

import random

from daybook.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from daybook.llm.licenses import find_licenses
from daybook.llm.queries import license_findings
from tests.llm.support import plain_words, with_conflicting_columns
from tests.support.compare import as_tuples


def test_license_name_findings_match_brute_force(
    spark, documents, sample_texts, tmp_path
):
    rng = random.Random(1)
    parts = [
        "CC",
        "by",
        "-",
        "MIT",
        "Apache",
        "license",
        "GNU general",
        "public",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(parts, k=30)) for _ in range(300)] + list(
        sample_texts.values()
    )
    texts += [None, "", "cc by " * 5_000]
    texts += ["gnu general public x general public license", "mit licenseé"]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = license_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, words in zip(rows, map(plain_words, texts), strict=True):
        matches = [
            (start, name.label)
            for name in LICENSE_NAMES
            for phrase in [name.text.split()]
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels) and row.score <= 1


def test_merges_nearby_alignment_diagonals_into_one_span(documents):
    words = [f"w{i}" for i in range(20)]
    variants = [
        ["before", *words, "after"],
        [*words[:7], "two", "more", *words[7:13], *words[14:]],
        [*words[:10], *["far"] * 9, *words[10:]],
        words[:12],
        words * 2,
    ]
    findings = find_licenses(
        documents(map(" ".join, variants)), [Template("own", " ".join(words))]
    )
    assert as_tuples(findings, "doc_id", "licenses") == [
        (0, [(1, 21, "own", False, 1.0)]),
        (1, [(0, 21, "own", False, 0.95)]),
        (2, []),
        (3, []),
        (4, [(0, 20, "own", False, 1.0), (20, 40, "own", False, 1.0)]),
    ]


def test_detects_each_notice_formatted_as_comment(documents):
    texts = [
        "# " + notice.text.upper().replace(" ", "\n# ") for notice in LICENSE_NOTICES
    ]
    rows = find_licenses(documents(texts)).orderBy("doc_id").collect()
    for row, notice in zip(rows, LICENSE_NOTICES, strict=True):
        assert notice.label in {finding.label for finding in row.licenses}


def test_handles_edge_case_rows(documents):
    docs = documents(
        [(None, "cc by"), (1, "cc by"), (1, "cc by"), (1, "other"), (2, None)]
    )
    findings = find_licenses(with_conflicting_columns(docs, "licenses", "doc", "start"))
    assert as_tuples(findings, "doc_id", "licenses.label", "start") == [
        (None, ["cc-by"], "mine"),
        (1, [], "mine"),
        (1, ["cc-by"], "mine"),
        (1, ["cc-by"], "mine"),
        (2, [], "mine"),
    ]
    assert find_licenses(documents([])).collect() == []
    assert find_licenses(docs, templates=[]).filter("size(licenses) = 0").count() == 5
