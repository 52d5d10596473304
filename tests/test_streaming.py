"""Tests for how the streaming jobs handle late data, duplicates and replayed batches."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from daybook.sources.tables import HISTORY, PAYLOADS
from daybook.stores.batch_log import BATCH_COLUMN, BatchLog
from daybook.streaming import duckdb_sql, issues, queries
from daybook.streaming.runner import start
from tests.support.compare import as_tuples, run_sql
from tests.support.frames import (
    make_timestamp,
    create_history_df,
    payloads,
    responses,
    run,
    runs,
    snapshot,
)
from tests.support.records import make_issue


class FileStreamHarness:
    """Manages a job's source directories. Each delivery restarts the job from its checkpoint."""

    def __init__(self, spark, root: Path) -> None:
        self._spark, self._root = spark, root

    def stream(self, table):
        (self._root / table.name).mkdir(exist_ok=True)
        return self._spark.readStream.schema(table.schema).parquet(
            str(self._root / table.name)
        )

    def deliver(self, writer, **dfs_by_table) -> None:
        for name, df in dfs_by_table.items():
            df.write.mode("append").parquet(str(self._root / name))
        checkpoint_dir = str(self._root / "progress")
        start(
            self._spark, writer.trigger(availableNow=True), checkpoint_dir
        ).awaitTermination()

    def lose_commit(self, batch_id: int) -> None:
        """Simulate a crash after a batch is written but before it is committed."""
        for commit_file in (self._root / "progress/commits").glob(f"*{batch_id}*"):
            commit_file.unlink()


@pytest.fixture
def inboxes(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)


def test_late_snapshots_are_ordered_by_event_time(spark, inboxes, tmp_path):
    observation_log = BatchLog(spark, str(tmp_path / "seen"), issues.OBSERVATION_SCHEMA)
    transition_log = BatchLog(
        spark, str(tmp_path / "changes"), issues.TRANSITION_SCHEMA
    )
    writer = issues.track_transitions(
        inboxes.stream(HISTORY), observation_log, transition_log
    )
    early_rows = [
        snapshot(1, updated_at=make_timestamp(1)),
        snapshot(1, updated_at=make_timestamp(5)),
        snapshot(2),
    ]
    late_rows = [
        snapshot(1, updated_at=make_timestamp(n), state="closed") for n in (3, 5)
    ]
    inboxes.deliver(writer, issue_history=create_history_df(spark, *early_rows))
    inboxes.deliver(
        writer, issue_history=create_history_df(spark, *early_rows, *late_rows)
    )
    inboxes.lose_commit(1)
    inboxes.deliver(writer)
    assert as_tuples(transition_log.latest(["issue_id"])) == [
        (1, 4, 2, 1, "closed", make_timestamp(5)),
        (2, 1, 0, 0, "open", None),
    ]
    assert as_tuples(transition_log.read(), BATCH_COLUMN, "issue_id") == [
        (0, 1),
        (0, 2),
        (1, 1),
    ]


def test_deduplicates_versions_across_json_representations(spark, inboxes, tmp_path):
    output_path = str(tmp_path / "versions")
    writer = issues.pass_new_versions(inboxes.stream(PAYLOADS), output_path)
    original = make_issue(12, updated_at="2026-03-01T00:00:00Z")
    duplicate = original | {"id": "12", "updated_at": "2026-03-01T02:00:00.0+02:00"}
    older = make_issue(12, updated_at="2020-03-01T00:00:00Z")
    first_payload = {"payload_id": 9, "payload": json.dumps(original)}
    inboxes.deliver(writer, issue_payloads=payloads(spark, first_payload))
    later_payloads = [
        {"payload": json.dumps(document)} for document in (duplicate, older, {"id": 13})
    ]
    inboxes.deliver(writer, issue_payloads=payloads(spark, *later_payloads))
    assert as_tuples(spark.read.parquet(output_path), "issue_id", "payload_id") == [
        (12, 1),
        (12, 9),
    ]


def test_emits_each_version_once_with_one_of_its_payload_ids(spark, data_dir):
    version_rows = run_sql(duckdb_sql.PAYLOADS_BY_VERSION, data_dir)
    expected = {
        (row["issue_id"], row["updated_at"]): row["payload_ids"] for row in version_rows
    }
    emitted_rows = as_tuples(queries.stream_distinct_versions(spark, data_dir))
    assert [row[:2] for row in emitted_rows] == sorted(expected)
    assert all(row[2] in expected[row[:2]] for row in emitted_rows)
