"""Tests for the staging model, staging view, current-state table and snapshot retention."""

from __future__ import annotations

import shutil

import pytest

from daybook.plans.feeds import ISSUES
from daybook.plans.history.retention import expire_snapshots
from daybook.plans.staging.current_state import CurrentIssues
from daybook.records import DAY, LOADED_AT
from daybook.stores.daily import DailyPartitionedTable
from tests.support.compare import as_tuples
from tests.support.frames import (
    make_timestamp,
    day,
    inject_task_failure,
    create_history_df,
    snapshot,
)


def test_staging_keeps_latest_loaded_row_per_issue(spark):
    df = create_history_df(
        spark,
        snapshot(1, 2, title="newer day"),
        snapshot(1, 1, title="reloaded", **{LOADED_AT: make_timestamp(9)}),
        snapshot(2, 1, title="no load time", **{LOADED_AT: None}),
        snapshot(2, 2, title="loaded"),
        snapshot(3, 1, title="edited", updated_at=make_timestamp(1, 1)),
        snapshot(3, 1, title="unknown update", updated_at=None),
        snapshot(None, 1, title="first without id"),
        snapshot(None, 2, title="second without id"),
    )
    assert as_tuples(ISSUES.model.stage(df), "issue_id", "title") == [
        (None, "second without id"),
        (1, "reloaded"),
        (2, "no load time"),
        (3, "edited"),
    ]


def test_json_fields_are_cast_to_declared_type_or_null(spark):
    df = create_history_df(
        spark,
        snapshot(1, user={"id": "5000000000", "login": "someone"}, pull_request="null"),
        snapshot(2, user={"id": None, "login": {"odd": True}}),
        snapshot(3, user='{"id": 5, "login": "cut'),
        snapshot(4, user=[{"id": 5}]),
    )
    model = ISSUES.model.only(
        "issue_id", "author_id", "author_login", "is_pull_request"
    )
    assert as_tuples(model.stage(df)) == [
        (1, 5_000_000_000, "someone", True),
        (2, None, '{"odd":true}', False),
        (3, None, None, False),
        (4, None, None, False),
    ]


@pytest.mark.parametrize("bad_id", [1.5, True, "12x", {}])
def test_invalid_id_raises_only_in_latest_row(spark, bad_id):
    invalid_row = snapshot(1, 1, milestone={"id": bad_id})
    assert (
        len(
            ISSUES.model.stage(
                create_history_df(spark, invalid_row, snapshot(1, 2))
            ).collect()
        )
        == 1
    )
    with pytest.raises(Exception, match="milestone.id is no long"):
        ISSUES.model.stage(create_history_df(spark, invalid_row)).collect()


def test_staging_view_reflects_each_load_and_matches_model(spark, layers):
    layers.publish()
    assert layers.staged().count() == 0
    for minute, (day_number, title) in enumerate(
        [(2, "new day"), (1, "old day"), (2, "again")]
    ):
        row = snapshot(
            1,
            day_number,
            title=title,
            user={"id": 7},
            **{LOADED_AT: make_timestamp(9, 0, minute)},
        )
        layers.warehouse.replace_days(create_history_df(spark, row))
        assert as_tuples(layers.staged(), "title") == [(title,)]
    assert (
        layers.staged().collect()
        == ISSUES.model.stage(layers.warehouse.read()).collect()
    )
    assert len(layers.staged().columns) == 30


def test_merge_counts_writes_and_recovers_from_failure(spark, tmp_path):
    store = CurrentIssues(spark, str(tmp_path))
    first_df = create_history_df(
        spark,
        snapshot(1, 1, title="a"),
        snapshot(2, 1, title="b", _loaded_at=make_timestamp(9)),
    )
    second_df = create_history_df(
        spark, snapshot(1, 2, title="c"), snapshot(2, 2, title="d"), snapshot(None)
    )
    store.merge(first_df)
    with pytest.raises(Exception, match="made-up failure"):
        store.merge(inject_task_failure(second_df, 2))

    restarted_store = CurrentIssues(spark, str(tmp_path))
    assert as_tuples(restarted_store.read(), "title", "writes") == [("a", 1), ("b", 1)]
    for batch_df in (second_df, second_df, first_df):
        restarted_store.merge(batch_df)
        assert as_tuples(restarted_store.read(), "title", "writes") == [
            ("b", 1),
            ("c", 2),
        ]


@pytest.fixture
def aged(spark, layers):
    """Load history with no current row on day 1, and tied, null-ID and stale rows on day 2."""
    rows = [
        *(snapshot(1, n) for n in (1, 2, 4, 6)),
        *(snapshot(i, 2) for i in (2, 2, None)),
    ]
    layers.warehouse.replace_days(create_history_df(spark, *rows))
    layers.publish()
    return layers


RETAINED_ROWS = [(day(2), None), (day(2), 2), (day(2), 2), (day(4), 1), (day(6), 1)]


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_retention_preserves_staged_rows(aged, settings, overwrite_mode):
    settings({"spark.sql.sources.partitionOverwriteMode": overwrite_mode})
    staged_rows = as_tuples(aged.staged())
    recent_files = aged.warehouse.read([day(4)]).inputFiles()
    for _ in range(2):
        expire_snapshots(aged.warehouse, ISSUES.model, keep_days=3)
        assert as_tuples(aged.warehouse.read(), DAY, "id") == RETAINED_ROWS
    assert aged.warehouse.days() == [day(2), day(4), day(6)]
    assert aged.warehouse.read([day(4)]).inputFiles() == recent_files
    assert as_tuples(aged.staged()) == staged_rows


def test_retention_recovers_from_crash_during_partition_swap(aged, monkeypatch):
    def crash_during_swap(store, df):
        shutil.rmtree(store.folder(day(2)))
        raise SystemError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(DailyPartitionedTable, "_write", crash_during_swap)
        expire_snapshots(aged.warehouse, ISSUES.model, keep_days=3)
    expire_snapshots(aged.warehouse, ISSUES.model, keep_days=3)
    assert as_tuples(aged.warehouse.read(), DAY, "id") == RETAINED_ROWS


def test_small_merge_avoids_full_table_read_and_rewrite(spark, tmp_path, monkeypatch):
    store = CurrentIssues(spark, str(tmp_path))
    store.merge(create_history_df(spark, *map(snapshot, range(2_000))))
    files_before = set(store.read().inputFiles())
    with monkeypatch.context() as patch:
        patch.delattr(CurrentIssues, "read")
        store.merge(create_history_df(spark, snapshot(7, 2, title="new")))
    files_after = set(store.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )

    merged_rows = as_tuples(store.read(), "issue_id", "title", "writes")
    assert len(merged_rows) == 2_000 and merged_rows[7] == (7, "new", 2)
    store.compact()
    assert as_tuples(store.read(), "issue_id", "title", "writes") == merged_rows
    assert files_after.isdisjoint(store.read().inputFiles())
