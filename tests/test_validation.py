"""Tests that Spark validation matches the pure-Python reference implementation."""

from __future__ import annotations

import copy
import json
import random

import pytest
from pyspark.sql.functions import col, when

from daybook.functions.json_columns import json_keys
from daybook.operators.forms import to_wire_json
from daybook.operators.validation import (
    validate_columns,
    validate_pages,
    validate_records,
    format_violations,
)
from daybook.plans.validation import reports
from daybook.records import EVENT, ISSUE, Field, Kind, Record
from daybook.sources.tables import EVENTS
from tests.support import plain_validation
from tests.support.compare import as_tuples
from tests.support.frames import make_timestamp, create_df, payloads
from tests.support.records import make_full_issue, make_issue, sample

# Synthetic raw JSON fragments that the tests substitute for valid values.
EDGE_CASE_VALUES = r"""
null | true | false | "true" | "false" | "True" | 0 | 1 | -0 | -0.0 | 12.0 | 100.0 | 1.5 | 1e2
1E-2 | 1e19 | 9223372036854775807 | 9223372036854775808 | -9223372036854775808
9007199254740993.0 | "12" | "-12" | "007" | "+12" | " 12" | "12\n" | "12.0" | "1e2" | "\u0661\u0662"
"9223372036854775808" | "" | "-" | "x" | "open" | "OPEN" | " open" | "closed" | "[]" | "{}" | "null"
1e400 | -1e-400 | 9007199254740993e0 | 0e99999 | 1200E-2 | 1e-99999 | "1e5, 2e5]" | [1e400, 2.5e-3]
123456789012345678901234567890123456789012 | {"a\"": 1.00000000000000000000000000000000000000001}
7.00000000000000000000000000000000000000000 | 01e5 | 1.e5 | 1e | {1e400: 1} | -1e+3
"[wip] title [x]" | "café 😀 \"q\" \\ \u0000"
[] | [null] | [1] | ["x"] | [{}] | [[]]
{} | {"id": 1} | "2026-02-30T00:00:00Z" | "2024-02-29T23:59:59" | "2026-03-08T02:30:00Z"
"2026-03-08T02:30:00.5-05:00" | "2026-01-01T00:00:00.000000+00:30" | "2026-01-01T00:00:00-00:30"
"2026-01-01T00:00:00.1234567Z" | "2026-01-01T24:00:00Z" | "2026-01-01T00:00:60Z" | "2026-01-01"
"2026-01-01 00:00:00" | "2026-01-01T00:00:00z" | "2026-01-01T00:00:00Z\n" | "now" | "2026"
"2026-01-01T00:00:00+23:59" | "2026-01-01T00:00:00+24:00" | "0000-01-01T00:00:00Z"
"0001-01-01T00:00:00+00:00" | "1582-10-10T00:00:00" | "9999-12-31T23:59:59.999999-01:00"
""".strip().replace("\n", " | ").split(" | ")


def _walk_json(value: object):
    """Recursively yield every `(container, key)` pair in a JSON value."""
    if isinstance(value, dict | list):
        for key in list(value) if isinstance(value, dict) else range(len(value)):
            yield value, key
            yield from _walk_json(value[key])


def _make_corrupted_json(document: dict, rng: random.Random, faults: int) -> str:
    document = copy.deepcopy(document)
    for _ in range(faults):
        container, key = rng.choice(list(_walk_json(document)))
        if rng.random() < 0.15 and len(container) > 1:
            del container[key]
        else:
            container[key] = f"<odd {rng.randrange(len(EDGE_CASE_VALUES))}>"
    text = json.dumps(document)
    for index, value in enumerate(EDGE_CASE_VALUES):
        text = text.replace(f'"<odd {index}>"', value)
    return text


def _make_issue_json_with_raw_value(key: str, raw: str) -> str:
    return json.dumps(make_issue(**{key: "<raw>"})).replace('"<raw>"', raw)


def _assert_matches_reference(
    spark, texts: list[str | None], schema: Record
) -> list[bool]:
    validated_df = validate_records(
        create_df(spark, "text string", zip(texts)), "text", schema
    )
    rows = validated_df.withColumn(
        "wire", when(col("valid"), to_wire_json("record", schema))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_record, expected_violations = plain_validation.check(
            plain_validation.parse(row.text), schema
        )
        assert sorted(violation[:4] for violation in row.violations) == sorted(
            expected_violations
        ), row.text
        assert (
            row.wire and plain_validation.parse(row.wire)
        ) == expected_record, row.text
        assert (row.record is not None) == row.valid == (not expected_violations)
    return [row.valid for row in rows]


def test_edge_case_values_match_reference_for_each_field_type(spark):
    keys = "id title body state locked draft created_at closed_at user labels milestone".split()
    keys += ["issue_field_values", "performed_via_github_app", "unknown_key"]
    _assert_matches_reference(
        spark,
        [
            _make_issue_json_with_raw_value(key, raw)
            for key in keys
            for raw in EDGE_CASE_VALUES
        ],
        ISSUE,
    )


def test_randomly_corrupted_issues_match_reference(spark):
    rng = random.Random(1)
    texts = [
        _make_corrupted_json(make_full_issue(), rng, faults=n % 4) for n in range(1_200)
    ]
    assert 300 < sum(_assert_matches_reference(spark, texts, ISSUE)) < 900


def test_nested_arrays_and_special_field_names_match_reference(spark):
    leaf = Record.of(
        Field("when", Kind.TIMESTAMP, alias="it's time"), Field("a.b", Kind.LONG)
    )
    branch = Record.of(
        Field("leaves", Kind.ARRAY, leaf, required=False),
        Field("best", Kind.OBJECT, leaf, required=False),
    )
    tree = Record.of("select", Field("branches", Kind.ARRAY, branch))
    rng = random.Random(2)
    texts = [
        _make_corrupted_json(sample(tree, full=True), rng, faults=n % 3)
        for n in range(600)
    ]
    assert 200 <= sum(_assert_matches_reference(spark, texts, tree)) < 500


def test_document_must_be_a_single_strict_json_object(spark):
    valid_json = json.dumps(make_issue())
    # Synthetic, deliberately corrupted input.
    invalid_texts = [
        *(
            None,
            "",
            " ",
            "null",
            "12",
            '"text"',
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json[:200],
        ),
        *(
            valid_json + suffix
            for suffix in ("x", "{}", ",", "]", ',"a":1', '],"a":[1', "]}}", valid_json)
        ),
        *(
            valid_json + suffix
            for suffix in ('],"end":[]}} junk', '],"value":[1', ', 1e5, "\\')
        ),
        valid_json.replace('"title"', "'title'"),
        valid_json[:-1] + ",}",
        *(
            _make_issue_json_with_raw_value("extra", raw)
            for raw in ("NaN", "01", "'x'", '"\t"', r'"\q"', "/* c */ 1")
        ),
    ]
    assert not any(_assert_matches_reference(spark, invalid_texts, ISSUE))
    assert all(
        _assert_matches_reference(spark, [valid_json, f" \n{valid_json}\r\n"], ISSUE)
    )


def test_stored_names_are_not_accepted_as_wire_names(spark):
    document = make_issue()
    document["reactions"]["thumbs_up"] = document["reactions"].pop("+1")
    validated_df = validate_records(
        payloads(spark, {"payload": json.dumps(document)}), "payload", ISSUE
    )
    assert validated_df.select(format_violations()).first()[0] == [
        "reactions.+1:required"
    ]


def test_landed_record_uses_stored_names_and_declared_type(spark):
    document = make_full_issue(created_at="2026-03-08T04:30:00.5+02:00", comments="12")
    document["reactions"] |= {"+1": 5, "-1": 2}
    validated_df = validate_records(
        payloads(spark, {"payload": json.dumps(document)}), "payload", ISSUE
    )
    record = validated_df.first().record
    assert (record.reactions.thumbs_up, record.reactions.thumbs_down) == (5, 2)
    assert (record.created_at, record.comments) == ("2026-03-08T02:30:00.500000Z", 12)
    assert (
        validated_df.schema["record"].dataType.simpleString()
        == ISSUE.landed_type.simpleString()
    )


def test_page_is_valid_only_if_all_records_are_valid(spark):
    bodies = [
        json.dumps([make_issue(1), make_issue(2, comments="3"), make_issue(1)]),
        json.dumps([make_issue(1), make_issue(2, title="404")]),
        "[]",
        json.dumps([make_issue(1), {"id": 2}]),
        json.dumps([make_issue(1), None]),
        json.dumps([json.dumps(make_issue(1))]),
        json.dumps(make_issue(1)),
        "[] []",
        None,
    ]
    validated_df = validate_pages(
        create_df(spark, "n int, body string", enumerate(bodies)), "body", ISSUE
    )
    assert [
        row[1:]
        for row in as_tuples(validated_df, "n", "is_array", "valid", "records.id")
    ] == [
        (True, True, [1, 2, 1]),
        (True, True, [1, 2]),
        (True, True, []),
        *[(True, False, None)] * 3,
        *[(False, False, None)] * 3,
    ]


def test_validation_rules_apply_to_typed_columns(spark):
    events_df = create_df(
        spark,
        EVENTS.schema,
        [
            (
                1,
                make_timestamp(8, 2, 30),
                5,
                "view",
                0.1 + 0.2,
                '{"k": "4", "other": 1}',
            ),
            (2, make_timestamp(8), 5, "click", float("inf"), '{"k": 4.0}'),
            (3, None, None, "View", None, '{"k": 1} trailing'),
            (4, make_timestamp(8), 5, "view", 1e-300, '{"k": 1.5}'),
        ],
    )
    validated_df = validate_columns(events_df, EVENT)
    result_df = validated_df.select(
        "event_id", "record.ts", "record.value", format_violations()
    )
    assert as_tuples(result_df) == [
        (1, "2026-03-08T02:30:00Z", 0.1 + 0.2, []),
        (2, "2026-03-08T00:00:00Z", float("inf"), []),
        (
            3,
            None,
            None,
            ["event_type:enum", "props:type", "ts:required", "user_id:required"],
        ),
        (4, None, None, ["props.k:type"]),
    ]


def test_unknown_keys_are_counted_once_per_payload(spark):
    document = make_full_issue(triage={"hidden": 1}, user="no object")
    for label in document["labels"]:
        label["archived"] = None
    document["milestone"]["creator"]["Login"] = "x"
    payloads_df = payloads(
        spark, *[{"payload": json.dumps(document)}] * 2, {"payload": "[1]"}
    )
    assert as_tuples(
        reports.find_unknown_keys(payloads_df, ISSUE), "path", "kind", "payloads"
    ) == [
        ("labels[].archived", "null", 2),
        ("milestone.creator.Login", "string", 2),
        ("triage", "object", 2),
    ]


def test_explode_pages_returns_at_least_one_row_per_page(spark):
    bodies = [
        '[{"id": "5"}, {"id": 1.5}, null, "x"]',
        "[]",
        "null",
        '{"a": []}',
        "[1",
        None,
    ]
    pages_df = create_df(spark, "response_id long, body string", enumerate(bodies))
    assert as_tuples(reports.explode_pages(pages_df, "id")) == [
        (0, 0, "record", 5, '{"id":"5"}'),
        (0, 1, "record", None, '{"id":1.5}'),
        (0, 2, "record", None, "null"),
        (0, 3, "record", None, '"x"'),
        (1, None, "empty", None, None),
        (2, None, "not_array", None, None),
        (3, None, "not_array", None, None),
        (4, None, "malformed", None, None),
        (5, None, "malformed", None, None),
    ]


def test_inconsistent_field_definition_raises():
    with pytest.raises(ValueError, match="only an object or an array"):
        Field("count", Kind.LONG, ISSUE)
    with pytest.raises(ValueError, match="text only"):
        Field("count", Kind.LONG, allowed=("1",))


def test_input_cannot_escape_parser_json_wrapper(spark):
    # Synthetic, deliberately corrupted input.
    suffix = '],"end":[]}} junk'
    df = create_df(
        spark,
        "response_id long, body string, one string",
        [(1, "[{}]" + suffix, '{"id": 1}' + suffix)],
    )
    assert as_tuples(reports.explode_pages(df, "id"), "status") == [("malformed",)]
    assert as_tuples(df.select(json_keys("one", ISSUE, ["id"])["id"])) == [(None,)]


def test_numeric_edge_cases_are_preserved_in_pages_and_double_fields(spark):
    body = '[{"id": 9007199254740993e0, "x": [1e400]}, {"id": 1e-400}, -1E+400, %s]' % (
        "12" * 21
    )
    pages_df = create_df(spark, "response_id long, body string", [(1, body)])
    rows = reports.explode_pages(pages_df, "id").orderBy("position").collect()
    assert [row.record_id for row in rows] == [9007199254740993, None, None, None]
    assert [
        plain_validation.parse(row.record) for row in rows
    ] == plain_validation.parse(body)

    json_df = create_df(
        spark,
        "text string",
        [('{"x": -1e300}',), ('{"x": 25e-2}',), ('{"x": "1e300"}',)],
    )
    validated_df = validate_records(json_df, "text", Record.of(Field("x", Kind.DOUBLE)))
    assert as_tuples(validated_df, "record.x") == [(None,), (-1e300,), (0.25,)]
