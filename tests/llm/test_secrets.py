"""Test secret detection against reference regex and entropy implementations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, size

from daybook.llm.queries import secret_findings
from daybook.llm.secrets import SecretRules, find_secrets, peak_entropy, redact_secrets
from tests.llm.support import get_executed_plan, sha256, with_conflicting_columns

# All credentials in this file are synthetic test data.
HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKd4TfB8wRy1NcH6sJg"
HEX_TOKEN = "9f86d081884c7d659a2feaa0c55ad015"
AWS_ACCESS_KEY_ID = "AKIA" + "Z7Q2" * 4
FRAGMENTS = [*"  \n=:\"'é😀", "ToKeN", "api_key", "passwd", "abc", "AKIA", "ſecret"]
FRAGMENTS += [HIGH_ENTROPY_TOKEN, HEX_TOKEN, AWS_ACCESS_KEY_ID]


def find_reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_known_formats_match_reference_regexes(
    spark, documents, sample_texts, tmp_path
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    texts += sample_texts.values()
    texts += [None, "", "token=token = abcdefgh", f"é{HEX_TOKEN} " * 3_000]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = secret_findings(spark, str(tmp_path))
    for row, text in zip(findings.orderBy("doc_id").collect(), texts, strict=True):
        spans = find_reference_spans(text or "")
        counts = Counter(span.split(":")[0] for span in spans)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(spans))
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("entropy")
        ] == spans
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(findings))


def test_incremental_entropy_matches_per_window_computation(documents):
    def compute_entropy(window: str) -> float:
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdef"[: 1 + i % 6], k=8 + i)) for i in range(60)]
    peaks = documents(texts).select("text", peak_entropy(col("text"), "abcdef", 8))
    for text, peak in peaks.collect():
        expected = max(compute_entropy(text[i : i + 8]) for i in range(len(text) - 7))
        assert peak == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted(documents):
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "3f2b8c1e-9a4d-4e7f-b6c0-5d1a2e8f7c93",
        f"sha512-{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "A1" * 30,
    ]
    docs = documents(
        [
            f"é {HIGH_ENTROPY_TOKEN}.",
            "X" * 200 + HIGH_ENTROPY_TOKEN + "X" * 200,
            HEX_TOKEN.upper(),
            *benign_texts,
        ]
    )
    findings = [
        [span[:3] for span in row.secrets] for row in find_secrets(docs).collect()
    ]
    assert findings[:3] == [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, 428)],
        [("entropy_hex", 0, 32)],
    ]
    assert not any(findings[3:])
    unsuppressed = find_secrets(documents(benign_texts), SecretRules(allow_list=()))
    assert unsuppressed.filter(size("secrets") > 0).count() >= 3


def test_redaction_merges_overlapping_spans_and_preserves_other_text(documents):
    texts = [
        f'😀 token = "{HEX_TOKEN}" and {AWS_ACCESS_KEY_ID}',
        f"{HIGH_ENTROPY_TOKEN} ends",
        "clean",
        "",
        None,
    ]
    docs = with_conflicting_columns(documents(texts), "old", "new").withColumn(
        "n_chars", lit(-1)
    )
    redacted = redact_secrets(docs, placeholder="#")
    assert redacted.dtypes == docs.dtypes
    assert [(row.text, row.n_chars, row.new) for row in redacted.collect()] == [
        ('😀 #" and #', 10, "mine"),
        ("# ends", 6, "mine"),
        ("clean", -1, "mine"),
        ("", -1, "mine"),
        (None, -1, "mine"),
    ]
    assert redact_secrets(documents([])).collect() == []
