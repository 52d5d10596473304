"""Issue validation queries that run against a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from daybook.functions.json_columns import json_keys
from daybook.functions.json_values import parse_json_sql
from daybook.operators.forms import to_wire_json
from daybook.operators.partitioning import row_identity, rebalance_scan
from daybook.operators.validation import validate_records
from daybook.plans.feeds import ISSUES
from daybook.plans.validation import reports
from daybook.records import DAY, ISSUE
from daybook.records.issue import WIDENED_ISSUE
from daybook.scratch import create_scratch_folder
from daybook.sources.tables import LANDED, PAYLOADS, RESPONSES
from daybook.stores.daily import DailyPartitionedTable, landing_layer


def json_page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful responses into records, keeping one row for a response with none."""
    pages_df = rebalance_scan(
        RESPONSES.read(spark, data_dir).filter("status_code = 200"), "response_id"
    )
    return reports.explode_pages(pages_df, "id").withColumnRenamed(
        "record_id", "issue_id"
    )


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required fields that are missing or null."""
    violations_df = reports.find_violations(
        _read_payloads(spark, data_dir), ISSUE, "required"
    )
    return violations_df.selectExpr("payload_id", "path", "found AS problem")


def validate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that do not match their declared type."""
    violations_df = reports.find_violations(
        _read_payloads(spark, data_dir), ISSUE, "type"
    )
    return violations_df.select("payload_id", "path", "expected", "found")


def validate_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issue and milestone states other than `open` and `closed`."""
    violations_df = reports.find_violations(
        _read_payloads(spark, data_dir), ISSUE, "enum"
    )
    return violations_df.select("payload_id", "path", "value")


def timestamp_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of valid payloads as landed ISO strings and parsed UTC values."""
    return reports.extract_timestamps(_read_payloads(spark, data_dir), ISSUE)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys that are not declared in the issue schema."""
    return reports.find_unknown_keys(_read_payloads(spark, data_dir), ISSUE)


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize landed issues to wire JSON, then validate it and parse back selected fields."""
    scan_df = LANDED.read(spark, data_dir)
    landed_df = rebalance_scan(scan_df, row_identity(scan_df))
    wire_df = landed_df.select(DAY, struct(*ISSUE.names).alias("landed")).select(
        DAY, to_wire_json("landed", ISSUE).alias("json")
    )
    schema = StructType(
        [ISSUE.wire_type[name] for name in ("id", "title", "body", "reactions")]
    )
    return (
        validate_records(wire_df, "json", ISSUE)
        .selectExpr(DAY, "json", "valid", f"{parse_json_sql('json', schema)} AS reread")
        .selectExpr(
            DAY,
            "reread.id",
            "json AS record",
            "valid",
            "reread.title",
            "reread.body",
            "reread.reactions.`+1` AS plus_one",
            "reread.reactions.`-1` AS minus_one",
        )
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_scan(PAYLOADS.read(spark, data_dir), "payload_id")
