"""Copy the sample tables and inject additional synthetic dirty data for testing."""

from __future__ import annotations

import json
import random
import shutil
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daybook.records import DAY, ISSUE
from daybook.sources.tables import EVENTS, HISTORY

_INVALID_OBJECTS = [
    "null",
    "",
    "[]",
    "12",
    '"text"',
    "{}",
    '{"id": null}',
    '{"id": 5',
    '{"id": 5} x',
]
_EDGE_CASE_ACCOUNTS = [
    '{"id": "-41", "login": 404}',
    '{"id": 41.0, "login": null}',
    '{"login": "no-id"}',
]
_EDGE_CASE_VALUES = {
    **{field.name: _INVALID_OBJECTS for field in ISSUE.fields if field.record},
    **dict.fromkeys(
        ["user", "assignee", "closed_by"], _INVALID_OBJECTS + _EDGE_CASE_ACCOUNTS
    ),
    "assignees": [
        *_INVALID_OBJECTS,
        f'[null, 3, {", ".join(_EDGE_CASE_ACCOUNTS)}, {{"id": 1.5}}, {{"id": 41}}]',
    ],
    "labels": [
        *_INVALID_OBJECTS,
        '[7, {"id": "1", "name": "BUG", "default": "true"}, null, {"id": 1, "name": "x"}]',
        json.dumps(
            [
                {"id": True, "name": "É"},
                {"id": 2, "name": "é", "default": 1},
                {"name": ""},
            ]
        ),
    ],
    "milestone": [
        *_INVALID_OBJECTS,
        '{"id": 9, "title": null, "due_on": "2026-03-10T01:00:00+02:00", "creator": {"id": "41"}}',
        '{"id": "8", "title": true, "due_on": "2026-02-30T00:00:00Z", "creator": "nobody"}',
    ],
    "pull_request": [
        *_INVALID_OBJECTS,
        '{"merged_at": "soon"}',
        '{"merged_at": "2020-01-01T00:00:00"}',
    ],
    "repository_url": [
        "",
        "/repos/a/b/",
        "/repos//b",
        "x/repos/repos/a/b",
        "/repos/a/b\n",
    ],
    "number": [1, 2, -1],
    "body": [
        "Duplicate of #0002x duplicate of #1, #2#3 (#004) a#5 _#6 é#7 #8é #1234567890123456789",
        "FIXES #1\nprefixes #2 closes  #3 Resolves #4. DUPLICATE OF #999999 duplicate of #2",
    ],
}

RowCorruptor = Callable[[list[dict], random.Random], list[dict]]


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    corruptors: dict[str, RowCorruptor] = {
        HISTORY.name: _corrupt_history,
        EVENTS.name: _corrupt_events,
    }
    for path in source_dir.glob("*.parquet"):
        if path.stem not in corruptors:
            shutil.copyfile(path, target_dir / path.name)
            continue
        source_table = pq.read_table(path)
        rows = corruptors[path.stem](source_table.to_pylist(), random.Random(0))
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), target_dir / path.name
        )


def _corrupt_history(rows: list[dict], chance: random.Random) -> list[dict]:
    for row in rows:
        for column in row:
            if column in _EDGE_CASE_VALUES and chance.random() < 0.08:
                row[column] = chance.choice(_EDGE_CASE_VALUES[column])
            if column != DAY and chance.random() < 0.02:
                row[column] = None
    # Deduplication may keep any tied row, so make ties identical for a deterministic result.
    first_row_by_key: dict[tuple, dict] = {}
    return [
        first_row_by_key.setdefault((row["id"], row[DAY], row["updated_at"]), row)
        for row in rows
    ]


def _corrupt_events(rows: list[dict], chance: random.Random) -> list[dict]:
    edge_case_values = {
        "ts": [None],
        "user_id": [None],
        "event_type": [None, "View", ""],
        "value": [None, -1e308],
        "props": [
            None,
            "",
            "[]",
            '{"k":"7"}',
            '{"k":7.0}',
            '{"k":7.5}',
            '{"K":7}',
            '{"k":7}}',
        ],
    }
    for row in rows:
        for column, values in edge_case_values.items():
            if chance.random() < 0.05:
                row[column] = chance.choice(values)
    return rows
