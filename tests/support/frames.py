"""Build small test DataFrames from dictionaries, with defaults for omitted fields."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.records import DAY, ISSUE, LOADED_AT
from daybook.sources.tables import HISTORY, LANDED, PAYLOADS, RESPONSES, RUNS
from tests.support.records import make_issue


def day(day_number: int) -> date:
    return date(2026, 3, day_number)


def make_timestamp(day_number: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2026, 3, day_number, hour, minute)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def snapshot(issue_id: int | None, day_number: int = 1, **changes: object) -> dict:
    """Build a history row, serializing dict and list values in `changes` to JSON."""
    row = {
        "id": issue_id,
        "number": issue_id,
        "repository_url": "https://example.test/repos/acme/widgets",
        "state": "open",
        "created_at": make_timestamp(1),
        "updated_at": make_timestamp(1),
        DAY: day(day_number),
        LOADED_AT: make_timestamp(day_number, 3),
    }
    return {
        name: json.dumps(value) if isinstance(value, dict | list) else value
        for name, value in (row | changes).items()
    }


def create_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, HISTORY.schema, rows)


def make_landing_row(issue_id: int, day_number: int = 1, **changes: object) -> dict:
    row = make_issue(issue_id, issue_field_values="[]") | {DAY: day(day_number)}
    row["reactions"] = dict.fromkeys(ISSUE["reactions"].record.names, 0) | {
        "url": "some url"
    }
    return row | changes


def landed(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, LANDED.schema, rows)


def payloads(spark: SparkSession, *rows: dict) -> DataFrame:
    defaults = {
        "batch_id": 1,
        "repository": "acme/widgets",
        "fetched_at": make_timestamp(1, 9),
    }
    rows_with_ids = (defaults | {"payload_id": n} | row for n, row in enumerate(rows))
    return create_df(spark, PAYLOADS.schema, rows_with_ids)


def run(run_id: int = 1, **changes: object) -> dict:
    return {
        "run_id": run_id,
        "owner": "acme",
        "repo": "widgets",
        "started_at": make_timestamp(1, 9),
    } | changes


def runs(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, RUNS.schema, rows)


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(
        spark,
        RESPONSES.schema,
        ({"response_id": n} | row for n, row in enumerate(rows)),
    )


def inject_task_failure(df: DataFrame, issue_id: int) -> DataFrame:
    """Return a DataFrame whose task fails at `issue_id`, after writing the rows with lower IDs."""
    title = expr(f"if(id = {issue_id}, raise_error('made-up failure'), title)")
    return df.repartition(1).sortWithinPartitions(DAY, "id").withColumn("title", title)
