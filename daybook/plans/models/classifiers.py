"""Predict an issue's type, whether a pull request is merged and whether an item closes quickly.

Types are free text, so they are predicted by a rule-based classifier. The other two models are
logistic regressions over hashed tokens, so their size is independent of the number of words,
authors and repositories in the history. L1 regularization selects the few informative tokens.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from daybook.functions.times import time_literal
from daybook.plans.models.features import build_metadata_tokens, token, words
from daybook.plans.models.token_rules import predict_top_labels
from daybook.plans.snapshots import (
    current_rows,
    has_valid_close_time,
    is_closed,
    is_pull_request,
    nested,
)
from daybook.records import DAY
from daybook.scratch import materialize

_INPUT_COLUMNS = (
    "title",
    "body",
    "user",
    "author_association",
    "repository_url",
    "created_at",
)

NUM_HASH_FEATURES = 1 << 17
# Training stops when the relative loss improvement falls below this, with no iteration limit.
_TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1


def predict_issue_types(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each issue's most likely type from its text alone, excluding pull requests."""
    issues = current_rows(
        history, "title", "body", "type", "created_at", is_pull_request()
    )
    examples = _build_examples(
        issues.filter("NOT is_pull_request"), nested("type.name"), words(), cutoff
    )
    training = examples.filter("split = 'train'").select(
        "tokens", array("actual").alias("labels")
    )
    return examples.join(
        predict_top_labels(training, examples, 1), "issue_id", "left"
    ).selectExpr(
        "issue_id",
        "split",
        "actual AS actual_type",
        "label AS predicted_type",
        "confidence",
    )


def predict_merge_probability(
    history: DataFrame, cutoff: datetime, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Predict each pull request's merge probability, training on closed pull requests."""
    items = current_rows(history, *_INPUT_COLUMNS, "state", "pull_request")
    merged = when(is_closed(), nested("pull_request.merged_at").isNotNull())
    tokens = concat(words(), build_metadata_tokens())
    examples = _build_examples(items.filter(is_pull_request()), merged, tokens, cutoff)
    return _predict_probabilities(examples, num_features).withColumnRenamed(
        "actual", "merged"
    )


def predict_quick_close_probability(
    history: DataFrame,
    cutoff: datetime,
    hours: int = 168,
    num_features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict the probability that each item is closed within `hours` of its creation.

    Items whose deadline is after their snapshot date are unlabelled and excluded from training.
    """
    items = current_rows(
        history, *_INPUT_COLUMNS, "state", "closed_at", is_pull_request()
    )
    deadline = col("created_at") + make_dt_interval(hours=lit(hours))
    closed_quickly = when(
        deadline <= col(DAY).cast("timestamp_ntz"),
        has_valid_close_time() & (col("closed_at") <= deadline),
    )
    tokens = concat(
        words(), build_metadata_tokens(), array(token("pull", col("is_pull_request")))
    )
    examples = _build_examples(items, closed_quickly, tokens, cutoff)
    return _predict_probabilities(examples, num_features).withColumnRenamed(
        "actual", "closed_quickly"
    )


def _build_examples(
    items: DataFrame, label: Column, tokens: Column, cutoff: datetime
) -> DataFrame:
    """Build and materialize the examples as `(issue_id, split, actual, tokens)`.

    Labelled rows go to the train split if created before `cutoff`, otherwise to the test split.
    """
    split = (
        when(isnull("actual"), "unlabelled")
        .when(col("created_at") < time_literal(cutoff), "train")
        .otherwise("test")
    )
    return materialize(
        items.filter("created_at IS NOT NULL")
        .withColumns({"actual": label, "tokens": tokens})
        .select(col("id").alias("issue_id"), split.alias("split"), "actual", "tokens")
    )


def _predict_probabilities(examples: DataFrame, num_features: int) -> DataFrame:
    """Return `(issue_id, split, actual, probability)`; `probability` is null without training rows."""
    training = examples.filter("split = 'train'").withColumn(
        "label", col("actual").cast("double")
    )
    row_count, positive_rate = training.agg(count("*"), avg("label")).first()
    scored = examples
    probability = lit(positive_rate).cast("double")
    # Fitting a classifier requires both classes in the training data.
    if row_count and 0 < positive_rate < 1:
        hashing_tf = HashingTF(
            numFeatures=num_features,
            binary=True,
            inputCol="tokens",
            outputCol="features",
        )
        # This L1 penalty keeps a token only if its effect exceeds the sampling noise.
        regression = LogisticRegression(
            regParam=1 / math.sqrt(row_count),
            elasticNetParam=1,
            tol=_TOLERANCE,
            maxIter=_UNLIMITED_ITERATIONS,
        )
        scored = regression.fit(hashing_tf.transform(training)).transform(
            hashing_tf.transform(examples)
        )
        probability = vector_to_array(col("probability"))[1]
    return scored.select(
        "issue_id", "split", "actual", probability.alias("probability")
    )
