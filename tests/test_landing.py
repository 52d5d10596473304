"""Test the landing layer, its quality checks and its schema migration."""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from daybook.plans.ingest.migrate import migrate_landing
from daybook.records import DAY, ISSUE
from daybook.records.issue import LABEL, MILESTONE
from tests.support.compare import as_dicts, as_tuples, assert_same_rows
from tests.support.frames import (
    day,
    inject_task_failure,
    landed,
    make_landing_row,
    payloads,
)
from tests.support.records import sample


def test_partial_write_failure_preserves_existing_partition(spark, layers):
    layers.landing.replace_days(landed(spark, make_landing_row(1)))
    rerun_df = landed(
        spark, make_landing_row(2), make_landing_row(3, 2), make_landing_row(4, 2)
    )
    with pytest.raises(Exception, match="made-up failure"):
        layers.landing.replace_days(inject_task_failure(rerun_df, 4))
    assert as_tuples(layers.landing.read(), DAY, "id") == [(day(1), 1)]


def test_read_scans_only_requested_partitions(spark, layers):
    layers.landing.replace_days(
        landed(spark, make_landing_row(1, 1), make_landing_row(2, 2))
    )
    files = layers.landing.read([day(2), day(9)]).inputFiles()
    assert files and all("ingestion_date=2026-03-02" in name for name in files)


def _write_with_inferred_types(root: Path, row: dict) -> None:
    partition_dir = root / f"{DAY}={row[DAY]}"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist([row]).drop_columns(DAY), partition_dir / "part-0.parquet"
    )


def test_migration_unifies_schemas_across_partitions(spark, layers, tmp_path):
    minimal_row = dict.fromkeys(ISSUE.names) | make_landing_row(1, 1)
    populated_row = make_landing_row(
        2, 2, labels=[sample(LABEL)], milestone=sample(MILESTONE) | {"due_on": None}
    )
    untyped_fields = {
        "issue_field_values": [{"effort": 4}],
        "performed_via_github_app": {"id": 1},
    }
    _write_with_inferred_types(
        tmp_path / "old", minimal_row | {"issue_field_values": []}
    )
    _write_with_inferred_types(
        tmp_path / "old", populated_row | untyped_fields | {"retired_column": 1}
    )

    migrate_landing([str(tmp_path / "old")], layers.landing, ISSUE)
    expected_df = landed(
        spark,
        minimal_row,
        populated_row | {name: json.dumps(v) for name, v in untyped_fields.items()},
    )
    assert_same_rows(
        as_dicts(layers.landing.read()), as_dicts(expected_df), list(untyped_fields)
    )


def test_migration_rejects_lossy_casts(layers, tmp_path):
    _write_with_inferred_types(tmp_path / "old", make_landing_row(1, comments=1.5))
    with pytest.raises(Exception, match="comments holds double values"):
        migrate_landing([str(tmp_path / "old")], layers.landing, ISSUE)
    assert layers.landing.days() == []
