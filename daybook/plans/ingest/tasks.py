"""The daily ingestion job, split into four separately schedulable tasks with a status ledger.

Each task depends only on the date and the upstream task's persisted output, and is safe to rerun.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from daybook.plans.feeds import Layers
from daybook.plans.ingest.daily import runs_of_days
from daybook.plans.ingest.extract import OUTCOME_SCHEMA, extract
from daybook.plans.ingest.land import gate_batches, land_days
from daybook.plans.ingest.load import Outcome, load_day
from daybook.records import DAY
from daybook.scratch import scratch_scope
from daybook.sources.protocol import DEFAULT_BASE_URL, MAX_RETRIES
from daybook.sources.tables import PAYLOADS
from daybook.stores.daily import DailyPartitionedTable
from daybook.stores.versioned import VersionedTable

TASKS = ("fetch", "land", "load", "stage")
_LEDGER_SCHEMA = (
    f"{DAY} date, task string, status string, row_count bigint, failed_runs bigint"
)


class Status(StrEnum):
    SUCCEEDED = "succeeded"
    SKIPPED = "skipped"
    FAILED = "failed"


@dataclass(frozen=True)
class DailyTasks:
    """Daily ingestion tasks for one feed. Each records its status in the ledger and returns it."""

    layers: Layers
    loaded_at: datetime
    base_url: str = DEFAULT_BASE_URL
    max_retries: int = MAX_RETRIES

    @property
    def ledger(self) -> DailyPartitionedTable:
        """Table of the status and output row count from the latest execution per day and task."""
        return self._folder("ledger", _LEDGER_SCHEMA)

    @property
    def hand_over(self) -> DailyPartitionedTable:
        """Intermediate table that passes daily batches of raw JSON from `fetch` to `land`."""
        return self._folder("hand_over", f"{PAYLOADS.schema}, {DAY} date")

    def outcomes(self, day: date) -> VersionedTable:
        """Return the table of extraction run outcomes for `day`."""
        path = f"{self.layers.tasks_path}/run_outcomes/{day}"
        return VersionedTable(self.layers.landing.spark, path, OUTCOME_SCHEMA)

    def run_day(self, day: date, runs: DataFrame, responses: DataFrame) -> list[Status]:
        """Run all tasks in order. Successful extraction runs are loaded even if others failed."""
        return [
            self.fetch(day, runs, responses),
            self.land(day),
            self.load(day),
            self.stage(day),
        ]

    @scratch_scope()
    def fetch(self, day: date, runs: DataFrame, responses: DataFrame) -> Status:
        """Extract the day's batch into `hand_over`. The task fails if any run fails."""
        extraction = extract(
            runs_of_days(runs, [day]),
            responses,
            self.layers.feed.record,
            self.base_url,
            self.max_retries,
            self.outcomes(day).path,
        )
        latest_runs = extraction.latest_runs()
        if latest_runs.isEmpty():
            self.hand_over.clear_days([day])
        else:
            self.hand_over.replace_days(
                extraction.payloads(latest_runs).withColumn(DAY, lit(day))
            )
        failed_runs = sum(extraction.failed_runs.values())
        status = Status.FAILED if failed_runs else Status.SUCCEEDED
        return self._note(
            day, "fetch", status, self.hand_over.read([day]).count(), failed_runs
        )

    @scratch_scope()
    def land(self, day: date) -> Status:
        """Revalidate the fetched batch and write it to landing. A rejected batch fails the task."""
        landing = self.layers.landing
        payloads = self.hand_over.read([day])
        status = Status.SKIPPED
        if not payloads.isEmpty():
            validation_path = f"{self.layers.tasks_path}/batch_verdicts/{day}"
            batches = gate_batches(payloads, self.layers.feed.record, validation_path)
            land_days(batches.accepted, landing, [day])
            all_accepted = batches.verdicts.filter("NOT accepted").isEmpty()
            status = Status.SUCCEEDED if all_accepted else Status.FAILED
        return self._note(day, "land", status, landing.read([day]).count())

    def load(self, day: date) -> Status:
        """Overwrite the day's warehouse partition from the landing layer.

        Skipped if `land` was skipped, since any landed files would be from an earlier fetch.
        """
        layers, status = self.layers, Status.SKIPPED
        skipped_landing = (col("task") == "land") & (
            col("status") == Status.SKIPPED.value
        )
        if self.ledger.read([day]).filter(skipped_landing).isEmpty():
            landed_rows = layers.landing.read([day])
            result = load_day(
                landed_rows, day, layers.warehouse, layers.feed.record, self.loaded_at
            )
            status_by_outcome = {
                Outcome.LOADED: Status.SUCCEEDED,
                Outcome.ROLLED_BACK: Status.FAILED,
            }
            status = status_by_outcome.get(result.outcome, Status.SKIPPED)
        return self._note(
            day, "load", status, layers.warehouse.day_counts([day]).get(day, 0)
        )

    def stage(self, day: date) -> Status:
        """Publish the staging view."""
        self.layers.publish()
        return self._note(day, "stage", Status.SUCCEEDED, self.layers.staged().count())

    def _note(
        self, day: date, task: str, status: Status, row_count: int, failed_runs: int = 0
    ) -> Status:
        ledger = self.ledger
        values = map(lit, (day, task, status.value, row_count, failed_runs))
        entry = (
            ledger.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*ledger.schema.names)
        )
        ledger.replace_parts(entry, "task")
        return status

    def _folder(self, name: str, schema: str) -> DailyPartitionedTable:
        path = f"{self.layers.tasks_path}/{name}"
        return DailyPartitionedTable(
            self.layers.landing.spark, path, StructType.fromDDL(schema)
        )
