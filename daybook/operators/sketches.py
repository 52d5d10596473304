"""Column profiles and approximate counts computed from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StringType

from daybook.functions.sql_text import name_sql, string_sql, struct_sql

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_HLL_LG_CONFIG_K = 14
# The counts of a frequent-items sketch of this size are off by at most 0.05% of the rows.
_MAX_ITEMS_TRACKED = 6_000
# Task sketches are merged in this many groups first, so that no single task merges them all.
_MERGE_GROUPS = 64


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Group on `by` and profile every other column.

    Reports the row count, null count, maximum string length and approximate distinct count.
    """
    profiles = []
    for field in df.drop(by).schema:
        column = name_sql(field.name)
        max_length = (
            f"max(length({column}))"
            if isinstance(field.dataType, StringType)
            else "NULL"
        )
        profile = {
            "column_name": string_sql(field.name),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "max_length": f"cast({max_length} AS bigint)",
            "distinct_estimate": f"hll_sketch_estimate({_distinct_sketch_sql(column)})",
        }
        profiles.append(struct_sql(profile))
    return (
        df.groupBy(by)
        .agg(expr(f"array({', '.join(profiles)}) AS profiles"))
        .select(by, inline("profiles"))
    )


def build_distinct_sketches(
    df: DataFrame, by: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Return `(by, measure, sketch)`: a mergeable HLL sketch of each measure's non-null values."""
    map_entries = ", ".join(
        f"{string_sql(name)}, {_distinct_sketch_sql(name_sql(name))}"
        for name in measures
    )
    return (
        df.select(by, *(value.alias(name) for name, value in measures.items()))
        .groupBy(by)
        .agg(expr(f"map({map_entries}) AS sketches"))
        .select(by, explode("sketches").alias("measure", "sketch"))
    )


def estimate_running_distinct_counts(sketches_df: DataFrame, by: str) -> DataFrame:
    """Return each sketch's distinct count `estimate` and the cumulative `running_estimate`."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("measure").orderBy(by)
    )
    return sketches_df.select(
        by,
        "measure",
        hll_sketch_estimate("sketch").alias("estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("running_estimate"),
    )


def find_heavy_hitters(
    df: DataFrame, dimensions: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Find values estimated to account for at least `min_share` of their dimension's non-null rows.

    All dimensions must have the same type. Each yields at most `1 / min_share` rows.
    """
    pairs = [
        struct(lit(name).alias("dimension"), value.alias("value"))
        for name, value in dimensions.items()
    ]
    num_candidates = 2 * math.ceil(1 / min_share)
    return (
        df.select(inline(array(*pairs)))
        .filter("value IS NOT NULL")
        .groupBy("dimension", pmod(spark_partition_id(), _MERGE_GROUPS))
        .agg(
            expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("dimension")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {num_candidates}))")
        .filter(col("count") >= col("total_rows") * min_share)
        .selectExpr(
            "dimension", "item AS value", "count AS rows_estimate", "total_rows"
        )
    )


def _distinct_sketch_sql(value: str) -> str:
    # Hash the value first because hll_sketch_agg supports few types and ignores empty strings.
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_HLL_LG_CONFIG_K})"
