"""Test account erasure in the landing and warehouse layers using synthetic accounts."""

from __future__ import annotations

import json

from daybook.plans.history.erasure import PLACEHOLDER, erase_accounts
from daybook.records.issue import MILESTONE, USER
from tests.support import plain_validation
from tests.support.compare import as_dicts
from tests.support.frames import (
    day,
    create_df,
    create_history_df,
    landed,
    make_landing_row,
    snapshot,
)
from tests.support.records import sample

GONE = sample(USER) | {"id": 5}
STAYS = sample(USER) | {"id": 6}


def test_landing_erasure_changes_only_requested_accounts(spark, layers):
    def make_rows(user: dict) -> list[dict]:
        milestone = sample(MILESTONE) | {"creator": user}
        first = make_landing_row(
            1, user=user, assignees=[STAYS, user], milestone=milestone
        )
        return [
            first,
            make_landing_row(2, closed_by=user, assignee=STAYS),
            make_landing_row(3, 2, user=STAYS),
        ]

    layers.landing.replace_days(landed(spark, *make_rows(GONE)))
    unaffected_files = layers.landing.read([day(2)]).inputFiles()
    erase_accounts(
        create_df(spark, "account_id long", [(5,), (5,), (None,)]), layers.landing
    )
    expected_df = landed(spark, *make_rows(PLACEHOLDER))
    assert as_dicts(layers.landing.read().orderBy("id")) == as_dicts(expected_df)
    assert layers.landing.read([day(2)]).inputFiles() == unaffected_files
    assert layers.landing.journal_entries() == []


def test_erasure_preserves_surrounding_json_values(spark, layers):
    def make_json_columns(user: str) -> dict[str, str]:
        return {
            "user": user,
            "assignees": f'[null, 3, {user}, {{"id": 5.5}}, {{"id": 6, "x": 1e400}}]',
            "milestone": f'{{"title": "by 5", "due_on": null, "creator": {user}}}',
        }

    unaffected_columns = {
        "assignee": '{"id": 5',
        "closed_by": '{ "id" : 6 }',
        "body": '{"id": 5}',
    }
    row = snapshot(
        None, **make_json_columns('{"id": "5", "login": "gone"}'), **unaffected_columns
    )
    layers.warehouse.replace_days(create_history_df(spark, row, row))
    for _ in range(2):
        erase_accounts(create_df(spark, "account_id long", [(5,)]), layers.warehouse)
    first, second = as_dicts(spark.table(layers.warehouse.table))
    assert first == second == first | unaffected_columns
    for name, expected in make_json_columns(json.dumps(PLACEHOLDER)).items():
        assert plain_validation.parse(first[name]) == plain_validation.parse(expected)
