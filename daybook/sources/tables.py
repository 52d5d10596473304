"""Schemas of the input tables, each stored in a data directory as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.records import ISSUE


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType | str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


# One row per ingestion run, which fetches all issues of one repository.
RUNS = Table(
    "ingest_runs",
    "run_id bigint, owner string, repo string, per_page int, max_pages int,"
    " started_at timestamp_ntz",
)

# One row per HTTP exchange of a run; `response_id` gives their order.
RESPONSES = Table(
    "api_responses",
    "response_id bigint, run_id bigint, request_url string, requested_at timestamp_ntz,"
    " status_code int, link_header string, retry_after string, ratelimit_remaining string,"
    " ratelimit_reset string, body string",
)

# Runs and responses for repositories that are polled several times a day.
POLL_RUNS = Table("poll_runs", RUNS.schema)
POLL_RESPONSES = Table("poll_responses", RESPONSES.schema)

# One row per fetched record passed to the landing step, as raw, unvalidated JSON.
PAYLOADS = Table(
    "issue_payloads",
    "payload_id bigint, batch_id bigint, repository string, fetched_at timestamp_ntz,"
    " payload string",
)

# Issues in landed form, ready to be loaded into the warehouse.
LANDED = Table("landed_issues", ISSUE.landing_schema)

# One row per issue and daily snapshot, in warehouse form.
HISTORY = Table("issue_history", ISSUE.warehouse_schema)

EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
    " props string",
)
