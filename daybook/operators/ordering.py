"""Running totals and exact quantiles that never sort a whole group in one task.

Each group is partitioned into blocks by value range. Only the block totals are sorted per group;
the rows themselves are sorted within their block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when


def running_total(
    df: DataFrame, keys: Sequence[str], *, order: str, amount: str, block_width: int
) -> DataFrame:
    """Add `running_total` and `group_total` of `amount` within each group of `keys`.

    Args:
        order: an integer column that is unique within a group, so that a block holds at most
            `block_width` rows.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", expr(f"`{order}` div {block_width}"))
    group_window = Window.partitionBy(*keys)
    block_totals_df = (
        df.groupBy(*block_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *(col(key).alias(f"_of_{key}") for key in block_keys),
            (
                F.sum("_amount").over(group_window.orderBy("_block")) - col("_amount")
            ).alias("_before"),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(amount).over(
        Window.partitionBy(*block_keys).orderBy(order)
    )
    return (
        df.withColumn("running_total", block_running_total)
        .join(
            block_totals_df,
            [col(key).eqNullSafe(col(f"_of_{key}")) for key in block_keys],
        )
        .withColumn("running_total", col("_before") + col("running_total"))
        .drop("_block", "_before", *(f"_of_{key}" for key in block_keys))
    )


def exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    block_width: int,
) -> DataFrame:
    """Compute `count`, `mean`, `max` and named quantiles of a non-null integer column per group.

    A quantile `p` is the value at position `p * (count - 1)`, interpolated linearly. Unlike the
    built-in `percentile`, this does not buffer a group's values in memory.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    cumulative_df = running_total(
        counts_df, keys, order=value_col, amount="_rows", block_width=block_width
    )

    def get_value_at(position: Column) -> Column:
        end = col("running_total")
        return F.max(
            when((end - col("_rows") <= position) & (position < end), col(value_col))
        )

    def compute_quantile(probability: float) -> Column:
        position = (col("group_total") - 1) * probability
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    total = F.sum(col(value_col).cast("decimal(19, 0)") * col("_rows")).cast("double")
    return cumulative_df.groupBy(*keys).agg(
        F.sum("_rows").alias("count"),
        (total / F.sum("_rows")).alias("mean"),
        F.max(value_col).alias("max"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
