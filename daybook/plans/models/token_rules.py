"""A classifier based on token-to-label association rules.

Labels are free text, so there can be millions. The rules are therefore stored as a table and joined
to the issues' tokens, so the model does not have to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from daybook.operators.partitioning import lookup_join
from daybook.scratch import materialize

# Added to every row, so its counts are the overall label counts.
_BIAS_TOKEN = ""
# Pseudo-count that smooths each token's label probabilities towards the priors.
_PRIOR_ROWS = 10
# Minimum probability gain over the label's prior. This limits the number of rules per token.
_MIN_GAIN = 0.05


def predict_top_labels(training: DataFrame, items: DataFrame, top_k: int) -> DataFrame:
    """Train on `(tokens, labels)` and return `(issue_id, rank, label, confidence)` for `items`.

    The confidence is the highest probability among the label's matching rules.
    """
    rules = _learn_rules(training, top_k)
    rank_window = Window.partitionBy("issue_id").orderBy(desc("score"), "label")
    return (
        lookup_join(
            _explode_tokens(items, "issue_id"), rules, ["token"], split_by="issue_id"
        )
        .groupBy("issue_id", "label")
        .agg(F.sum("weight").alias("score"), F.max("chance").alias("confidence"))
        .select(
            "issue_id",
            row_number().over(rank_window).alias("rank"),
            "label",
            "confidence",
        )
        .filter(col("rank") <= top_k)
    )


def _explode_tokens(df: DataFrame, column: str) -> DataFrame:
    return df.select(
        explode(array_append("tokens", _BIAS_TOKEN)).alias("token"), column
    )


def _learn_rules(training: DataFrame, num_fallback_labels: int) -> DataFrame:
    """Learn `(token, label, weight, chance)` rules.

    The most frequent labels also get low-weight fallback rules that match every row.
    """
    # Append a null label to get each token's total row count in the same aggregation.
    counts = materialize(
        _explode_tokens(training, "labels")
        .selectExpr("token", "explode(array_append(labels, NULL)) AS label")
        .groupBy("token", "label")
        .count()
    )
    pair_counts = counts.filter("label IS NOT NULL")
    token_counts = counts.filter("label IS NULL").selectExpr(
        "token", "count AS token_rows"
    )
    total_rows = (
        token_counts.filter(col("token") == _BIAS_TOKEN)
        .select(F.max("token_rows"))
        .scalar()
    )
    priors = pair_counts.filter(col("token") == _BIAS_TOKEN).select(
        "label", (col("count") / total_rows).alias("prior")
    )

    joined_counts = lookup_join(pair_counts, token_counts, ["token"], split_by="label")
    gain = expr(f"(count - token_rows * prior) / (token_rows + {_PRIOR_ROWS})")
    # Square the gain so that one highly predictive token outweighs many weak ones.
    learned_rules = (
        lookup_join(joined_counts, priors, ["label"], split_by="token")
        .filter(gain >= _MIN_GAIN)
        .withColumns({"weight": gain**2, "chance": gain + col("prior")})
        .select("token", "label", "weight", "chance")
    )
    fallback_rules = (
        priors.orderBy(desc("prior"), "label")
        .limit(num_fallback_labels)
        .select(lit(_BIAS_TOKEN), "label", col("prior") ** 2, "prior")
    )
    # Cast to decimal so that scores do not depend on summation order.
    return learned_rules.union(fallback_rules).withColumn(
        "weight", col("weight").cast("decimal(8, 7)")
    )
