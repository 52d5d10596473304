"""End-to-end tests for the daily job through the library API and the CLI."""

from __future__ import annotations

import json

import pytest

from daybook.cli import main
from daybook.plans.ingest import queries
from daybook.plans.validation.queries import json_roundtrip
from daybook.records import DAY, ISSUE
from tests.support import plain_validation
from tests.support.compare import as_dicts, as_tuples, assert_same_rows, run_sql
from tests.support.frames import (
    make_timestamp,
    create_history_df,
    responses,
    run,
    runs,
    snapshot,
)


def test_cli_writes_query_result(spark, tmp_path):
    create_history_df(spark, snapshot(1), snapshot(1)).write.parquet(
        str(tmp_path / "issue_history.parquet")
    )
    path_args = ["--data-dir", str(tmp_path), "--output", str(tmp_path / "result")]
    assert main(["query", "quality.check_unique", *path_args]) == 0
    assert as_tuples(spark.read.parquet(path_args[-1]), "id", "row_count") == [(1, 2)]
    with pytest.raises(SystemExit):
        main(["query", "quality.unheard_of", *path_args])


def test_landed_records_roundtrip_to_wire_json(spark, data_dir):
    expected = []
    for row in run_sql("FROM landed_issues", data_dir):
        record = {
            field.name: (
                row[field.name] and json.loads(row[field.name])
                if field.untyped
                else row[field.name]
            )
            for field in ISSUE.fields
        }
        reactions = record["reactions"]
        reactions["+1"], reactions["-1"] = reactions.pop("thumbs_up"), reactions.pop(
            "thumbs_down"
        )
        expected.append(
            {
                DAY: row[DAY],
                "id": row["id"],
                "record": json.dumps(record),
                "valid": not plain_validation.check(record, ISSUE)[1],
                "title": row["title"],
                "body": row["body"],
                "plus_one": reactions["+1"],
                "minus_one": reactions["-1"],
            }
        )
    assert {row["valid"] for row in expected} == {True, False}
    assert_same_rows(as_dicts(json_roundtrip(spark, data_dir)), expected, ["record"])
