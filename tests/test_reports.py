"""Tests for reports, using histories small enough to verify by hand."""

from __future__ import annotations

from daybook.plans.history.changes import (
    build_change_feed,
    find_missing_issues,
    versions,
)
from daybook.plans.marts.backlog import build_issue_rollup
from daybook.plans.marts.flow import compute_time_to_close
from daybook.plans.marts.people import accounts
from daybook.plans.mentions.links import find_duplicate_roots, find_fix_links
from daybook.plans.quality.completeness import find_number_gaps
from tests.support.compare import as_tuples
from tests.support.frames import make_timestamp, day, create_history_df, snapshot


def test_reverted_value_starts_new_version_but_missing_day_does_not(spark):
    titles = {1: "a", 3: "a", 4: None, 5: None, 6: "a"}
    df = create_history_df(
        spark, *(snapshot(1, n, title=title) for n, title in titles.items())
    )
    assert as_tuples(
        versions(df), "version", "title", "valid_from", "valid_to", "snapshots"
    ) == [
        (1, "a", day(1), day(4), 2),
        (2, None, day(4), day(6), 2),
        (3, "a", day(6), None, 1),
    ]


def test_change_feed_ignores_label_order_and_json_representation(spark):
    bug, ui, docs = ({"name": name} for name in ("bug", "ui", "docs"))
    df = create_history_df(
        spark,
        snapshot(1, 1, labels=[bug, ui], assignee={"id": 5}),
        snapshot(1, 2, labels=[ui, bug, bug], assignee={"login": "renamed", "id": "5"}),
        snapshot(1, 4, labels=[docs, ui]),
    )
    assert as_tuples(
        build_change_feed(df), "previous_date", "field", "old_value", "new_value"
    ) == [
        (day(2), "assignee", "5", None),
        (day(2), "label", None, "docs"),
        (day(2), "label", "bug", None),
    ]


def test_issue_is_missing_only_if_its_repository_was_fetched_later(spark):
    missing = snapshot(1, 1)
    not_refetched = snapshot(3, 1, repository_url="no longer fetched")
    df = create_history_df(
        spark, missing, not_refetched, snapshot(2, 1), snapshot(2, 5), snapshot(None, 3)
    )
    assert as_tuples(
        find_missing_issues(df), "issue_id", "missing_since", "missed_snapshots"
    ) == [(1, day(3), 2)]


def test_accounts_tracks_login_renames(spark):
    df = create_history_df(
        spark,
        snapshot(1, 1, user={"id": 5, "login": "old"}, assignees=[{"id": 5}, 7]),
        snapshot(1, 2, user={"id": 5, "login": "new"}, assignee={"id": 5}),
        snapshot(None, 3, milestone={"creator": {"id": "5"}}, closed_by={"id": 1.5}),
    )
    assert as_tuples(accounts(df)) == [(5, "new", 2, day(1), day(3), 1, 1, 0)]


def test_time_to_close_ignores_dst_in_session_timezone(spark):
    df = create_history_df(
        spark,
        *(
            snapshot(
                n,
                state="closed",
                created_at=make_timestamp(8),
                closed_at=make_timestamp(8, n),
            )
            for n in (2, 12)
        ),
        snapshot(
            3, state="closed", created_at=make_timestamp(8), closed_at=make_timestamp(7)
        ),
    )
    assert as_tuples(compute_time_to_close(df).drop("repository_url")) == [
        (False, 2, 7, 7, 11, 12)
    ]


def test_rollup_returns_grand_total_when_there_are_no_issues(spark):
    assert as_tuples(build_issue_rollup(create_history_df(spark, snapshot(None)))) == [
        ("all", None, None, 0, 0, 0, 0, 0)
    ]


def test_duplicate_chains_resolve_to_root_or_are_flagged_as_cycles(spark):
    bodies = {
        1: "duplicate of #1",
        2: "x" * 60_000 + " Duplicate of #1",
        3: "duplicate of #9x, duplicate of #2, duplicate of #1",
        4: "duplicate of #5",
        5: "duplicate of #4",
        6: "duplicate of #99, duplicate of #1",
    }
    df = create_history_df(
        spark, *(snapshot(n, body=body) for n, body in bodies.items())
    )
    assert as_tuples(find_duplicate_roots(df)) == [
        (2, 1, 1, 1, False),
        (3, 2, 1, 2, False),
        (4, 5, None, None, True),
        (5, 4, None, None, True),
    ]


def test_fix_links_target_only_non_pr_issues_in_same_repository(spark):
    merged_pr = {"merged_at": "2026-03-01T00:00:00Z"}
    df = create_history_df(
        spark,
        snapshot(
            9,
            pull_request=merged_pr,
            body="Fixes #1 closes #1 prefixes #2 fixes #3 fixes #9",
        ),
        snapshot(1),
        snapshot(2),
        snapshot(3, repository_url="another"),
    )
    assert as_tuples(find_fix_links(df)) == [(9, 1, True, "open", True)]


def test_finds_number_gaps_within_and_across_blocks(spark):
    numbers = [3, 3, 4, 7, 999, 1_000, 5_000_000, None]
    df = create_history_df(
        spark, *(snapshot(n, number=number) for n, number in enumerate(numbers))
    )
    assert as_tuples(find_number_gaps(df), "first_missing", "last_missing") == [
        (1, 2),
        (5, 6),
        (8, 998),
        (1_001, 4_999_999),
    ]
