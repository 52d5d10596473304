"""A binned range join that avoids comparing every point with every range of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, explode, expr, isnull, lit

from daybook.scratch import materialize

# Values are grouped into bins of width 2^shift. At the largest, any range spans at most two bins.
_SHIFTS = (*range(3, 63, 4), 63)
_MIN_LONG_SQL = "-9223372036854775808L"


def range_join(
    points_df: DataFrame, ranges_df: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """Join rows with equal keys where `low < value_col < high`. A null `low` means no lower bound.

    Each range uses the smallest bin size at which it spans at most two bins. Each point is
    replicated to one bin for every size in use. Binning also spreads a hot key across many tasks.
    """
    lower_bound = f"nvl(low, {_MIN_LONG_SQL})"
    fits_two_bins = f"shiftright(high, shift) - shiftright({lower_bound}, shift) <= 1"
    binned_ranges_df = materialize(
        ranges_df.filter(f"{lower_bound} < high")
        .withColumn(
            "_shift", expr(f"filter(array{_SHIFTS}, shift -> {fits_two_bins})[0]")
        )
        .selectExpr(
            "*",
            f"explode(sequence(shiftright({lower_bound}, _shift), shiftright(high, _shift))) AS _block",
        )
    )
    used_shifts = [
        row[0] for row in binned_ranges_df.select("_shift").distinct().collect()
    ]
    return (
        points_df.withColumn("_shift", explode(lit(used_shifts).cast("array<int>")))
        .withColumn(
            "_block", call_function("shiftright", col(value_col), col("_shift"))
        )
        .join(binned_ranges_df, [*on, "_shift", "_block"])
        .filter(
            (col(value_col) < col("high"))
            & (isnull("low") | (col(value_col) > col("low")))
        )
        .drop("_shift", "_block")
    )
