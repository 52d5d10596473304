"""Queries that train and apply the models on a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.models import classifiers
from daybook.plans.models.forecast import forecast_inflow
from daybook.plans.models.labels import suggest_labels
from daybook.plans.models.topics import discover_topics
from daybook.sources.tables import HISTORY

# Items created at or after these cutoffs are held out from training.
TRAINING_CUTOFF = datetime(2026, 1, 1)
FORECAST_START = date(2026, 2, 2)


def issue_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict issue types from the text of issues with a known type, excluding pull requests."""
    return classifiers.predict_issue_types(
        HISTORY.read(spark, data_dir), TRAINING_CUTOFF
    )


def merge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each pull request is merged."""
    return classifiers.predict_merge_probability(
        HISTORY.read(spark, data_dir), TRAINING_CUTOFF
    )


def quick_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each issue or pull request is closed within a week."""
    return classifiers.predict_quick_close_probability(
        HISTORY.read(spark, data_dir), TRAINING_CUTOFF
    )


def label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three labels for each recent issue or pull request."""
    return suggest_labels(HISTORY.read(spark, data_dir), TRAINING_CUTOFF)


def inflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts of new items per repository for a four-week backtest."""
    return forecast_inflow(HISTORY.read(spark, data_dir), FORECAST_START)


def issue_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each current issue."""
    return discover_topics(HISTORY.read(spark, data_dir))
