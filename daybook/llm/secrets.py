"""Detect and redact credentials using known formats and entropy.

Candidates are long runs of a single character class. Shannon entropy is computed over a sliding
window, updating the character counts incrementally at each step. A candidate is a secret if its
peak entropy reaches the threshold and it does not match the allow-list.

Detection is a single column expression, so there is no shuffle and no Python on the executors.
Rows are processed independently, so ids do not matter. Null or empty text yields no secrets.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from daybook.llm.expressions import let, merge_spans, prefix_scan
from daybook.llm.frames import replace_text


@dataclass(frozen=True)
class SecretFormat:
    """A regex rule for a known secret format. `group` must match at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: flag runs of `alphabet` where a `window` reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", "[0-9a-f]{24,}"),
)

# Random windows of these sizes have about 3.6 (hex) and 4.25 (base64) bits per character.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9
    ),
)

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Words, identifiers and paths: no digit is followed by a letter.
    r"^(?!.*[0-9][A-Za-z])",
    # UUIDs.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Integrity digests of packages and scripts.
    r"^sha(1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|sample|dummy|placeholder|0123456789|abcdefghij",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. `allow_list` patterns apply only to `classes`, never to `formats`."""

    formats: Sequence[SecretFormat] = FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a `secrets` column with the spans that `secret_spans` finds in each text."""
    return docs.withColumn("secrets", secret_spans(col("text"), rules))


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret with `placeholder`, merging overlapping or adjacent spans first."""

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            array_join(_text_outside_spans(col("text"), spans), placeholder),
        )

    return replace_text(
        docs, let(merge_spans(secret_spans(col("text"), rules)), redact)
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return `(kind, start, end, entropy)` for each secret, sorted by start and then rule order.

    Offsets are zero-based code point positions with an exclusive end. For format rules, the span
    covers the whole match and the entropy is null.
    """
    text = coalesce(text, lit(""))
    findings = [(rule.kind, _find_format_matches(text, rule)) for rule in rules.formats]
    findings += [
        (rule.kind, _find_high_entropy_runs(text, rule, rules.allow_list))
        for rule in rules.classes
    ]

    def add_sort_keys(rank: int, kind: str, matches: Column) -> Column:
        def build_entry(match: Column) -> Column:
            fields = [match[name].alias(name) for name in ("start", "end", "entropy")]
            span = struct(lit(kind).alias("kind"), *fields)
            return struct(fields[0], lit(rank).alias("rank"), span.alias("span"))

        return transform(matches, build_entry)

    entries = concat(
        *(add_sort_keys(rank, *finding) for rank, finding in enumerate(findings))
    )
    return sort_array(entries)["span"]


def peak_entropy(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window entropy of `candidate`, in bits per character.

    Given character counts c, the entropy is log2(window_size) - sum(c log2 c) / window_size. Each
    step changes two counts, so only two terms of the sum are updated. `candidate` must have at
    least `window_size` characters, all from `alphabet`.
    """
    terms = [0.0] + [count * math.log2(count) for count in range(1, window_size + 1)]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = acc["counts"]
        decrement = when(outgoing >= 0, deltas[counts[outgoing] - 1]).otherwise(0.0)
        total = (
            acc["total"]
            + deltas[counts[incoming] - (incoming == outgoing).cast("int")]
            - decrement
        )
        return build_state(
            transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            ),
            total,
            when(step["full"], least(acc["least"], total)),
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - window_size), lit(-1)).alias("leaves"),
                (i >= window_size - 1).alias("full"),
            ),
        )

    codes = transform(
        split(candidate, ""), lambda char: position(char, lit(alphabet)) - 1
    )
    initial = build_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
    )
    min_total = aggregate(
        let(codes, build_steps), initial, slide_window, lambda acc: acc["least"]
    )
    return math.log2(window_size) - min_total / window_size


def _find_format_matches(text: Column, rule: SecretFormat) -> Column:
    def is_long_enough(match: Column) -> Column:
        value = regexp_extract(match["text"], rule.pattern, rule.group)
        return length(value) >= rule.min_length

    matches = F.filter(_matches(text, rule.pattern), is_long_enough)
    return transform(
        matches, lambda match: match.withField("entropy", lit(None).cast("double"))
    )


def _find_high_entropy_runs(
    text: Column, rule: CharacterClass, allow_list: Sequence[str]
) -> Column:
    candidates = _matches(text, f"[{re.escape(rule.alphabet)}]{{{rule.window},}}")
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(candidates, lambda run: ~run["text"].rlike(allow_pattern))
    scored = transform(
        candidates,
        lambda run: run.withField(
            "entropy", peak_entropy(run["text"], rule.alphabet, rule.window)
        ),
    )
    return F.filter(scored, lambda run: run["entropy"] >= rule.min_bits)


def _matches(text: Column, pattern: str) -> Column:
    """Return `(text, start, end)` for each leftmost non-overlapping match.

    Spark does not return match offsets, so they are computed as a prefix sum of gap and match
    lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(match.alias("text"), start.alias("start"), end.alias("end"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_scan(strides, lambda a, b: a + b), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings of `text` before, between and after the sorted, disjoint `spans`."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    # Slicing a character array is linear, whereas `substring` rescans the text on every call.
    return let(
        split(text, ""),
        lambda chars: zip_with(
            starts,
            ends,
            lambda start, end: array_join(F.slice(chars, start + 1, end - start), ""),
        ),
    )
