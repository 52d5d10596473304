"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.operators.partitioning import rebalance_scan
from daybook.operators.validation import validate_records
from daybook.plans.marts.people import accounts
from daybook.plans.marts.queries import top_reacted_issues
from daybook.plans.quality.queries import check_not_null
from daybook.plans.staging.queries import staging_issues
from daybook.records import ISSUE
from daybook.sources.tables import HISTORY, PAYLOADS
from tests.support.frames import create_history_df, snapshot


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_staging_shuffles_once_after_group_limit_and_parses_only_latest_rows(
    spark, sample_dir, plan_of
):
    post_shuffle, pre_shuffle = plan_of(staging_issues(spark, sample_dir)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle)
    assert "from_json" in post_shuffle and "from_json" not in pre_shuffle


def test_staging_view_prunes_unselected_wide_columns(spark, layers, plan_of):
    layers.warehouse.replace_days(create_history_df(spark, snapshot(1)))
    layers.publish()
    read_schema = plan_of(layers.staged().select("state")).partition("ReadSchema")[2]
    assert (
        "state:string" in read_schema
        and "body" not in read_schema
        and "user" not in read_schema
    )


def test_validation_avoids_redundant_parsing_shuffles_and_python_udfs(
    spark, sample_dir, plan_of
):
    validated_df = validate_records(PAYLOADS.read(spark, sample_dir), "payload", ISSUE)
    plan = plan_of(validated_df.filter("valid AND record.id > 0").select("record.*"))
    assert plan.count("from_json(") == 2
    assert "Exchange" not in plan and "Python" not in plan


def test_accounts_parses_each_json_column_once(spark, sample_dir, plan_of):
    # Five columns, plus the fallback for arrays with invalid elements.
    assert plan_of(accounts(HISTORY.read(spark, sample_dir))).count("from_json(") == 6


def test_top_issues_applies_group_limit_before_both_shuffles(
    spark, sample_dir, plan_of
):
    plan = plan_of(top_reacted_issues(spark, sample_dir))
    assert (
        len(re.findall("WindowGroupLimit .* Partial", plan))
        == plan.count("Exchange")
        == 2
    )


def test_null_check_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(check_not_null(spark, sample_dir))
    assert re.search(r"PushedFilters: .*IsNull\(title\)", plan)


def test_rebalance_scan_spreads_skewed_selection_across_all_cores(spark, plan_of):
    cores = spark.sparkContext.defaultParallelism
    table_df = spark.range(0, 800 * cores, numPartitions=2 * cores)
    skewed_df = table_df.filter("id < 400")
    partition_ids_df = rebalance_scan(skewed_df, "id", scan=skewed_df).select(
        spark_partition_id()
    )
    assert partition_ids_df.distinct().count() == cores
    assert "Exchange" not in plan_of(rebalance_scan(table_df, "id", scan=table_df))


def test_staging_view_shuffles_extracted_fields_instead_of_raw_json(
    spark, layers, plan_of
):
    old = snapshot(1, user={"id": "no number", "login": "old"})
    new = snapshot(1, 2, user={"id": 7, "login": "new"}, pull_request={})
    layers.warehouse.replace_days(create_history_df(spark, old, new))
    layers.publish()
    selected_df = layers.staged().select("author_id", "author_login", "is_pull_request")
    post_shuffle, pre_shuffle = plan_of(selected_df).split("Exchange")
    assert "from_json" in pre_shuffle and not re.search(
        r"\b(user|pull_request)#", post_shuffle
    )
    assert selected_df.collect() == [(7, "new", True)]
