"""Tests that day-partitioned writes stream rows, so task memory does not grow with split size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, date_add, lit

from daybook.plans.feeds import ISSUES, Layers
from daybook.records import DAY
from daybook.stores.daily import MAX_OPEN_DAYS, DailyPartitionedTable
from tests.support.compare import as_tuples
from tests.support.frames import day, create_history_df, snapshot


def measure_peak_task_memory(spark, job, job_group: str) -> int:
    """Run `job` and return its peak per-stage execution memory (sort, join, aggregate) in bytes."""
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    return max(
        status_store.lastStageAttempt(stage_id).peakExecutionMemory()
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )


@pytest.mark.parametrize("write", ["replace_days", "rewrite_days", "append"])
def test_interleaved_days_are_written_without_buffering_rows(spark, tmp_path, write):
    day_col = date_add(lit(day(1)), (col("id") % MAX_OPEN_DAYS).cast("int"))
    df = spark.range(0, 100, numPartitions=1).withColumn(DAY, day_col)
    table = DailyPartitionedTable(spark, str(tmp_path / "days"), df.schema.toNullable())
    assert (
        measure_peak_task_memory(spark, lambda: getattr(table, write)(df), write) == 0
    )
    assert as_tuples(table.read()) == as_tuples(df)


def test_long_history_is_repartitioned_by_day_before_copy(spark):
    n_days = MAX_OPEN_DAYS + 3
    df = create_history_df(
        spark, *(snapshot(n, 1 + n % n_days) for n in range(3 * n_days))
    )
    stored_df = Layers.temporary(
        spark, ISSUES, df.repartition(3, "id")
    ).warehouse.read()
    assert as_tuples(stored_df) == as_tuples(df)
    assert len(stored_df.inputFiles()) == n_days
