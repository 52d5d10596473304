"""Suggest labels for recent issues based on their text and repository."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_union, col

from daybook.functions.times import time_literal
from daybook.plans.models import features
from daybook.plans.models.token_rules import predict_top_labels
from daybook.plans.snapshots import current_rows, label_names
from daybook.scratch import materialize


def suggest_labels(history: DataFrame, cutoff: datetime, top_k: int = 3) -> DataFrame:
    """Suggest up to `top_k` labels per item created at or after `cutoff`, training on earlier items."""
    repository_tokens = array(features.token("repository", col("repository_url")))
    items = materialize(
        current_rows(
            history, "title", "body", "repository_url", "labels", "created_at"
        ).select(
            col("id").alias("issue_id"),
            (col("created_at") < time_literal(cutoff)).alias("is_earlier"),
            array_union(features.words(), array_compact(repository_tokens)).alias(
                "tokens"
            ),
            label_names(fold_case=True).alias("labels"),
        )
    )
    training = items.filter("is_earlier AND size(labels) > 0")
    return predict_top_labels(training, items.filter("NOT is_earlier"), top_k).drop(
        "confidence"
    )
