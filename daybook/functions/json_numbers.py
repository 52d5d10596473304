"""Preserve the precision of JSON numbers that Spark would parse as doubles.

Spark parses a number with an exponent, or with more than 38 digits, as a double. Before parsing,
such numbers are rewritten as decimals where that is lossless, and otherwise as strings prefixed
with a tag. The tag and quotes are stripped when serializing back to JSON.
"""

from __future__ import annotations

import json
import re
import secrets

from daybook.functions.sql_text import let_sql, string_sql

# Random to avoid collisions with input. Uses control characters, which a cast to double ignores.
_TAG = "".join(chr(1 + secrets.randbelow(7)) for _ in range(32))
_ESCAPED_TAG = json.dumps(_TAG).strip('"')
TAG_PATTERN = f"^{_ESCAPED_TAG}"

_VALUE_END_PATTERN = r"(?=\s*+[,\]}])"
_UNSAFE_NUMBER_HINT_PATTERN = (
    rf"[0-9](?:[eE][-+]?[0-9]++|[0-9.]{{37}}){_VALUE_END_PATTERN}"
)
_UNSAFE_NUMBER_PATTERN = (
    r"(?=[-0-9.]{39}|[-0-9.]++[eE])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
    + _VALUE_END_PATTERN
)
# Group 1 matches strings and other tokens up to the next unsafe number, which group 2 captures.
_SEGMENT_PATTERN = rf'(?s)\G((?:"(?:[^"\\]++|\\.?)*+"?|[^-"0-9]++|(?!{_UNSAFE_NUMBER_PATTERN})[-+.0-9eE]++)*+)({_UNSAFE_NUMBER_PATTERN})?'


def protect_numbers_sql(text: str) -> str:
    """Rewrite a JSON array or object so that its numbers parse without precision loss."""
    prefixes, numbers = (
        f"regexp_extract_all(_json, {string_sql(_SEGMENT_PATTERN)}, {group})"
        for group in (1, 2)
    )
    segments = f"zip_with({prefixes}, {numbers}, (_before, _number) -> _before || {_lossless_number_sql('_number')})"
    rewritten = f"if(_json RLIKE {string_sql(_UNSAFE_NUMBER_HINT_PATTERN)}, array_join({segments}, ''), _json)"
    return let_sql("_json", text, rewritten)


def restore_numbers_sql(text: str) -> str:
    """Restore tagged numbers to their original literals in JSON text or a value cast to string."""
    pattern = f'"{re.escape(_ESCAPED_TAG)}([^"]*)"|{TAG_PATTERN}'
    return f"regexp_replace({text}, {string_sql(pattern)}, '$1')"


def _lossless_number_sql(number: str) -> str:
    def significant_digits(text: str) -> str:
        return f"btrim(regexp_replace({text}, '[-.]|[eE].*', ''), '0')"

    # Invalidate exponents of four or more digits so the cast does not allocate a huge number.
    bounded_number = f"regexp_replace({number}, '[eE][-+]?0*+[0-9]{{4}}', '?')"
    decimal = f"try_cast(try_cast({bounded_number} AS decimal(38, 18)) AS string)"
    tagged = f"concat({string_sql(f'"{_ESCAPED_TAG}')}, {number}, '\"')"
    return (
        f"CASE {significant_digits(number)} WHEN '' THEN if({number} = '', '', '0')"
        f" WHEN {significant_digits(decimal)} THEN {decimal} ELSE {tagged} END"
    )
