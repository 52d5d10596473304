"""Test the marts against hand-computed results, covering nulls, ties and boundary values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from daybook.plans.marts import backlog, flow, labels, people
from tests.support.compare import as_tuples
from tests.support.frames import make_timestamp, day, create_history_df, snapshot


def test_workload_is_split_among_distinct_assignees_of_open_items(spark):
    history_df = create_history_df(
        spark,
        snapshot(
            1, assignee={"id": 5}, assignees=[{"id": "5"}, {"id": 6}, {"id": None}]
        ),
        snapshot(
            2, assignee={"id": 5}, pull_request={}, repository_url=None, created_at=None
        ),
        snapshot(3, assignee={"id": 7}, state="OPEN"),
        snapshot(4),
    )
    assert as_tuples(people.compute_assignee_workload(history_df)) == [
        (5, 1, 1, 1, 1.5, make_timestamp(1)),
        (6, 1, 0, 1, 0.5, make_timestamp(1)),
    ]


def test_cohorts_use_calendar_months_and_exclude_bots(spark):
    new_year = datetime(2026, 1, 1)
    history_df = create_history_df(
        spark,
        *(
            snapshot(n, user={"id": n}, created_at=new_year - timedelta(seconds=1))
            for n in (1, 2)
        ),
        *(
            snapshot(n, user={"id": 1, "type": "User"}, created_at=new_year)
            for n in (3, 4)
        ),
        snapshot(5, user={"id": 2, "type": "Bot"}),
        snapshot(6, user={"id": 2}, created_at=None),
        snapshot(7),
    )
    assert as_tuples(people.build_author_cohorts(history_df)) == [
        (date(2025, 12, 1), 0, 2, 2, 2, 1.0),
        (date(2025, 12, 1), 1, 2, 1, 2, 0.5),
    ]


def test_label_bridge_keeps_first_occurrence_of_duplicate_label(spark):
    raw_labels = [
        7,
        {"id": "1", "name": "a", "default": "true"},
        {"id": 1},
        {"id": 1.5},
        {"id": 2},
    ]
    history_df = create_history_df(
        spark,
        snapshot(1, labels=raw_labels, repository_url=None),
        snapshot(2, labels="["),
    )
    assert as_tuples(labels.build_label_bridge(history_df)) == [
        (1, 1, None, 1, "a", None, True),
        (1, 2, None, 4, None, None, None),
    ]


def test_label_cooccurrence_lowercases_only_ascii(spark):
    label_sets = [["Bug", "É", "bug"], ["é", "BUG"], ["bug", None], ["ui"], []]
    rows = (
        snapshot(n, labels=[{"name": name} for name in names])
        for n, names in enumerate(label_sets)
    )
    assert as_tuples(
        labels.compute_label_cooccurrence(create_history_df(spark, *rows))
    ) == [
        ("bug", "É", 1, 3, 1, 4 / 3),
        ("bug", "é", 1, 3, 1, 4 / 3),
    ]


def test_backlog_is_stale_only_after_ninety_full_days(spark):
    stale_cutoff = make_timestamp(9) - timedelta(days=90)
    history_df = create_history_df(
        spark,
        snapshot(1, 9, updated_at=stale_cutoff, assignee={"id": 5}),
        snapshot(
            2, 9, updated_at=stale_cutoff - timedelta(microseconds=1), pull_request={}
        ),
        *[snapshot(3, 9, updated_at=None)] * 2,
        snapshot(1, 12, state="closed"),
        snapshot(4, 12, repository_url=None),
    )
    assert as_tuples(
        backlog.compute_daily_backlog(history_df).drop("repository_url")
    ) == [
        (day(9), 2, 1, 2, 1, None),
        (day(12), 0, 0, 0, 0, -3),
    ]


def test_vote_ranking_breaks_ties_by_comments_then_id(spark):
    history_df = create_history_df(
        spark,
        snapshot(1, reactions={"thumbs_down": 1}, comments=99),
        snapshot(2, comments=None),
        *(snapshot(n, comments=0) for n in range(3, 11)),
        snapshot(11, reactions={"thumbs_up": 3, "thumbs_down": 1}),
        snapshot(12, reactions={"thumbs_up": 9}, pull_request={}),
    )
    ranked = as_tuples(
        backlog.rank_issues_by_votes(history_df), "rank", "issue_id", "score"
    )
    assert ranked == [(1, 11, 2), *((n - 1, n, 0) for n in range(3, 11)), (10, 2, 0)]


def test_milestone_is_overdue_only_if_due_before_latest_snapshot_date(spark):
    overdue = "2026-03-05T01:59:00+02:00"
    on_time = "2026-03-05T00:00:00Z"
    history_df = create_history_df(
        spark,
        snapshot(1, 5, milestone={"id": 1, "title": "lesser id"}, state="closed"),
        snapshot(2, 5, milestone={"id": 1, "due_on": overdue}),
        snapshot(3, 5, milestone={"id": 2, "title": "new", "due_on": on_time}),
        snapshot(4, 4, milestone={"id": 2, "title": "old"}, state=None),
        snapshot(5, 4, milestone={"title": "no id"}),
    )
    assert as_tuples(backlog.compute_milestone_progress(history_df)) == [
        (1, None, make_timestamp(4, 23, 59), 2, 1, 1, 0.5, True),
        (2, "new", make_timestamp(5), 2, 1, 0, 0.0, False),
    ]


def test_weekly_flow_starts_on_monday_and_treats_invalid_closures_as_open(spark):
    history_df = create_history_df(
        spark,
        snapshot(
            1,
            created_at=make_timestamp(8, 23, 59),
            state="closed",
            closed_at=make_timestamp(23),
        ),
        snapshot(
            2, created_at=make_timestamp(9), state="closed", closed_at=make_timestamp(9)
        ),
        snapshot(
            3, created_at=make_timestamp(9), state="closed", closed_at=make_timestamp(8)
        ),
        snapshot(4, created_at=make_timestamp(9), closed_at=make_timestamp(10)),
        snapshot(5, created_at=None),
        snapshot(6, pull_request={}),
    )
    assert as_tuples(flow.weekly_flow(history_df).drop("repository_url")) == [
        (day(2), 1, 0, 1),
        (day(9), 3, 1, 3),
        (day(23), 0, 1, 2),
    ]


def test_mean_time_to_merge_excludes_merges_before_creation(spark):
    history_df = create_history_df(
        spark,
        snapshot(1, pull_request={"merged_at": "2026-03-01T01:30:00Z"}, draft=True),
        snapshot(2, pull_request={"merged_at": "2026-02-01T00:00:00Z"}, state="closed"),
        *(snapshot(n, pull_request="null", state="closed") for n in (3, 4)),
        snapshot(5, pull_request={}, draft=True, author_association="OWNER"),
        snapshot(6),
    )
    assert as_tuples(flow.summarize_pull_request_outcomes(history_df)) == [
        (day(1), None, 4, 2, 2, 0, 0, 0.5, 1.5),
        (day(1), "OWNER", 1, 0, 0, 1, 1, None, None),
    ]
