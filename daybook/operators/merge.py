"""Resolve which source row a table retains for each key after a sequence of merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from daybook.operators.latest import Ranking, rank_value


def select_merge_candidates(
    source_df: DataFrame, key: str, ranking: Ranking
) -> DataFrame:
    """Return the top-ranked row per key, using a single aggregation with a map-side combine.

    Ties go to the row whose content compares greater, so the result is independent of merge order.
    """
    value_cols = [name for name in source_df.columns if name != key]
    top_ranked_df = source_df.groupBy(key).agg(
        F.max(_ranked_row_struct(ranking, value_cols)).alias("winner")
    )
    return top_ranked_df.select(key, "winner.content.*")


def resolve_merges(df: DataFrame, key: str, ranking: Ranking) -> DataFrame:
    """Return the top-ranked row per key, with `writes`: the number of merges that upserted the key.

    Args:
        df: at most one row per key and `merge` number, with the count of `writes` it represents.
    """
    value_cols = [name for name in df.columns if name not in (key, "merge", "writes")]
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("merge")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_noop = F.max("row").over(preceding_window) >= col("row")
    return (
        df.select(
            key, "merge", "writes", _ranked_row_struct(ranking, value_cols).alias("row")
        )
        .withColumn("writes", when(is_noop, 0).otherwise(col("writes")))
        .groupBy(key)
        .agg(F.max("row").alias("row"), F.sum("writes").alias("writes"))
        .select(key, "row.content.*", "writes")
    )


def _ranked_row_struct(ranking: Ranking, value_cols: Sequence[str]) -> Column:
    return struct(
        rank_value(ranking).alias("rank"), struct(*value_cols).alias("content")
    )
