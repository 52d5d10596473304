"""Test audits and point-in-time queries against hand-computed results."""

from __future__ import annotations
from daybook.plans.quality import audits, completeness
from daybook.plans.staging.past_states import find_stale_rows, get_state_as_of
from daybook.records import DAY, ISSUE
from daybook.records.issue import REACTIONS
from tests.support.compare import as_tuples
from tests.support.frames import (
    make_timestamp,
    day,
    create_history_df,
    landed,
    make_landing_row,
    responses,
    run,
    runs,
    snapshot,
)


def test_snapshot_is_visible_from_its_load_time(spark):
    history_df = create_history_df(
        spark,
        snapshot(1, 2, title="on time", _loaded_at=make_timestamp(2)),
        snapshot(1, 1, title="reloaded", _loaded_at=make_timestamp(5)),
        snapshot(2, _loaded_at=None),
        snapshot(None),
    )
    assert as_tuples(
        get_state_as_of(
            history_df, [make_timestamp(1), make_timestamp(2), make_timestamp(5)]
        ),
        "as_of",
        "issue_id",
        "title",
    ) == [
        (make_timestamp(2), 1, "on time"),
        (make_timestamp(5), 1, "reloaded"),
    ]


def test_staged_row_is_stale_if_updated_at_is_older_or_null(spark):
    history_df = create_history_df(
        spark,
        snapshot(1, 1, _loaded_at=make_timestamp(9)),
        *(snapshot(1, n, updated_at=make_timestamp(2), state="closed") for n in (2, 3)),
        *(
            snapshot(2, n, updated_at=ts, state=None)
            for n, ts in ((1, make_timestamp(1)), (2, None))
        ),
        *(snapshot(3, n) for n in (1, 2)),
        snapshot(4, updated_at=None),
    )
    assert as_tuples(find_stale_rows(history_df)) == [
        (
            1,
            day(1),
            "open",
            make_timestamp(1),
            day(3),
            "closed",
            make_timestamp(2),
            True,
        ),
        (2, day(2), None, None, day(1), None, make_timestamp(1), False),
    ]


def test_freshness_counts_gaps_and_lag(spark):
    history_df = create_history_df(
        spark,
        *(snapshot(1, n) for n in (1, 3, 7, 7)),
        snapshot(None, 7),
        snapshot(2, 9, repository_url=None),
    )
    assert as_tuples(audits.compute_freshness(history_df).drop("repository_url")) == [
        (day(1), day(7), 3, 4, 3, 2, 3)
    ]


def test_consistency_checks_ignore_null_comparisons(spark):
    reaction_counts = dict.fromkeys(REACTIONS.names, 1)
    history_df = create_history_df(
        spark,
        *(snapshot(issue_id, state="closed") for issue_id in (1, 1, None)),
        snapshot(
            2,
            closed_at=make_timestamp(1),
            updated_at=make_timestamp(1, 3),
            reactions=reaction_counts,
        ),
        snapshot(
            3, state=None, created_at=make_timestamp(2), closed_at=make_timestamp(1)
        ),
        snapshot(3, reactions=reaction_counts | {"eyes": None}),
        snapshot(4, updated_at=make_timestamp(9), _loaded_at=None, assignee={"id": 5}),
        snapshot(5, assignee={"id": 5}, assignees=[{"id": "5"}]),
    )
    assert as_tuples(audits.count_inconsistencies(history_df).drop(DAY)) == [
        ("assignee_not_listed", 1, 1),
        ("closed_before_created", 1, 1),
        ("closed_without_time", 3, 1),
        ("open_with_time", 1, 1),
        ("reaction_total", 1, 1),
        ("updated_after_load", 0, 0),
    ]


def test_reconciliation_compares_content_before_counts(spark):
    shared_fields = {"title": "t", "comments": 0, "user": {"login": "someone"}}
    timestamps = {
        1: "2026-03-01T02:00:00+02:00",
        2: "unreadable",
        3: "unreadable",
        4: "unreadable",
    }
    landing_df = landed(
        spark,
        *(
            make_landing_row(n, updated_at=ts, **shared_fields)
            for n, ts in timestamps.items()
        ),
    )
    warehouse_df = create_history_df(
        spark,
        *(snapshot(n, **shared_fields) for n in (1, 3, 3, 5, None)),
        *[snapshot(2, updated_at=None, **shared_fields)] * 2,
        snapshot(6, 2),
    )
    assert as_tuples(
        audits.reconcile_layers(landing_df, warehouse_df, [day(1)]).drop(DAY)
    ) == [
        (1, 1, 1, "same"),
        (2, 1, 2, "count_differs"),
        (3, 1, 2, "content_differs"),
        (4, 1, 0, "only_landed"),
        (5, 0, 1, "only_warehouse"),
    ]


def test_daily_counts_compare_with_previous_available_day(spark):
    history_df = create_history_df(
        spark,
        *[snapshot(1)] * 2,
        snapshot(None, _loaded_at=make_timestamp(9)),
        snapshot(None, 4, repository_url=None, _loaded_at=None),
    )
    assert as_tuples(audits.compute_daily_counts(history_df)) == [
        (day(1), 3, 1, 1, 2, None),
        (day(4), 1, 0, 0, 0, -2),
    ]


def test_repository_move_is_detected_across_null_repository_url(spark):
    locations = [
        (1, 1, "a"),
        (1, 2, None),
        (1, 3, "b"),
        (1, 4, "a"),
        (2, 1, "a"),
        (2, 5, "b"),
    ]
    history_df = create_history_df(
        spark, *(snapshot(i, n, repository_url=url) for i, n, url in locations)
    )
    assert as_tuples(completeness.find_repository_moves(history_df)) == [
        ("a", "b", day(3), 2),
        ("b", "a", day(4), 1),
    ]


def test_null_timestamp_is_not_reported_as_invalid(spark):
    landing_df = landed(
        spark,
        make_landing_row(1),
        make_landing_row(2, created_at="", closed_at="2026-02-30T00:00:00"),
    )
    assert as_tuples(
        completeness.find_invalid_timestamps(landing_df, ISSUE, ["id"])
    ) == [
        (day(1), 2, "closed_at", "2026-02-30T00:00:00"),
        (day(1), 2, "created_at", ""),
    ]
