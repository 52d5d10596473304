"""Forecast how many items each repository receives per week.

Most repositories have too little history for their own model. Instead, each repository's features
are exponentially smoothed levels at several half-lives, and a single regression, fitted on earlier
weeks across all repositories, learns how to weight them. Modelling uses the ln(1 + inflow) scale.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    when,
)

from daybook.functions.times import week_start
from daybook.plans.snapshots import current_rows
from daybook.scratch import materialize

_HALF_LIVES_IN_WEEKS = (2, 8, 32)
_TRAINING_PERIODS = 3
# Regularization strength, which shrinks the ensemble towards the unweighted mean of the levels.
_RIDGE_PENALTY = 1.0


def forecast_inflow(
    history: DataFrame, first_monday: date, weeks: int = 4
) -> DataFrame:
    """Return weekly `forecast` and `actual` inflow from `first_monday`, training on earlier rows."""
    if first_monday.weekday() != 0:
        raise ValueError(f"{first_monday} is not a Monday")
    week_offset = datediff(week_start(col("created_at")), lit(first_monday)) / 7
    weekly_counts = (
        current_rows(history, "repository_url", "created_at")
        .filter("repository_url IS NOT NULL")
        .groupBy("repository_url", week_offset.cast("int").alias("week"))
        .count()
        .filter(col("week") < weeks)
    )
    # Rolling forecast origins: week 0 for the final forecast, earlier weeks for training.
    origins = [-period * weeks for period in range(_TRAINING_PERIODS + 1)]
    weeks_ahead = col("week") - col("origin")
    actuals = [
        F.sum(when(weeks_ahead == n, col("count")).otherwise(0)) for n in range(weeks)
    ]
    examples = materialize(
        weekly_counts.withColumn("origin", explode(lit(origins)))
        .groupBy("repository_url", "origin")
        .agg(
            bool_or(weeks_ahead < 0).alias("has_history"),
            array(
                *(
                    _exponentially_weighted_mean(-weeks_ahead, half_life)
                    for half_life in _HALF_LIVES_IN_WEEKS
                )
            ).alias("levels"),
            array(*actuals).alias("actuals"),
        )
        .filter("has_history")
    )
    log_forecast = _fit_ridge_ensemble(examples.filter("origin < 0"))
    week_starts = [first_monday + timedelta(weeks=n) for n in range(weeks)]
    return examples.filter("origin = 0").select(
        "repository_url",
        explode(map_from_arrays(lit(week_starts), "actuals")).alias(
            "week_start", "actual"
        ),
        expm1(greatest(log_forecast, lit(0.0))).alias("forecast"),
    )


def _exponentially_weighted_mean(weeks_ago: Column, half_life: int) -> Column:
    """Exponentially smooth ln(1 + count) over the weeks before the origin; missing weeks are zero."""
    decay = 0.5 ** (1 / half_life)
    weight = (1 - decay) * F.pow(decay, weeks_ago - 1)
    return F.sum(when(weeks_ago > 0, weight * log1p("count")))


def _fit_ridge_ensemble(training: DataFrame) -> Column:
    """Predict ln(1 + inflow) from `levels` with a ridge regression shrunk towards their mean."""
    num_levels = len(_HALF_LIVES_IN_WEEKS)
    features = [*(col("levels")[n] for n in range(num_levels)), lit(1.0)]
    target = expr(
        "aggregate(actuals, 0D, (total, n) -> total + log1p(n)) / size(actuals)"
    )
    product_sums = [
        F.sum(left * right) for left in features for right in [*features, target]
    ]
    moments = np.array(
        [total or 0.0 for total in training.agg(*product_sums).first()]
    ).reshape(num_levels + 1, -1)
    prior_weights = np.append(np.full(num_levels, 1 / num_levels), 0)
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(num_levels + 1),
        moments[:, -1] + _RIDGE_PENALTY * prior_weights,
    )
    return sum(feature * weight for feature, weight in zip(features, weights.tolist()))
