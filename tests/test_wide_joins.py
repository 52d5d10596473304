"""Tests that joins stream wide rows, even when the other side is too large to broadcast."""

from __future__ import annotations

import pytest

from daybook.operators.partitioning import lookup_join
from daybook.plans.feeds import ISSUES
from daybook.plans.history.retention import expire_snapshots
from daybook.records import DAY
from daybook.stores.daily import DailyPartitionedTable
from tests.support.compare import as_tuples
from tests.support.frames import day, create_history_df, snapshot


@pytest.fixture
def write_plans(capsys, settings, monkeypatch):
    """Disable auto-broadcast. Each call returns the partition write plans since the last call."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_conform = DailyPartitionedTable._conform
    monkeypatch.setattr(
        DailyPartitionedTable,
        "_conform",
        lambda store, df: df.explain() or original_conform(store, df),
    )
    return lambda: capsys.readouterr().out


def uses_hash_join_without_sort(plan: str) -> bool:
    return "ShuffledHashJoin" in plan and "Sort" not in plan


def test_lookup_too_large_to_hash_falls_back_to_spillable_join(spark, write_plans):
    df = spark.range(10)
    for n_keys, expect_hash_join in [(10, True), (10**9, False)]:
        lookup_join(df, spark.range(n_keys), ["id"], split_by="id", wide=True).explain()
        assert uses_hash_join_without_sort(write_plans()) == expect_hash_join


def test_retention_does_not_sort_snapshots(spark, layers, write_plans):
    df = create_history_df(spark, snapshot(1), snapshot(2), snapshot(2), snapshot(1, 9))
    layers.warehouse.replace_days(df)
    expire_snapshots(layers.warehouse, ISSUES.model, keep_days=3)
    assert uses_hash_join_without_sort(write_plans())
    assert as_tuples(layers.warehouse.read(), DAY, "id") == [
        (day(1), 2),
        (day(1), 2),
        (day(9), 1),
    ]
