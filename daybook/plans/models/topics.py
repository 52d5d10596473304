"""Discover topics by clustering the issues' TF-IDF vectors by cosine distance.

Vocabulary size is not capped. Words are hashed into a fixed number of features, so no vocabulary is
collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    log,
    row_number,
    sort_array,
    struct,
)

from daybook.operators.partitioning import lookup_join
from daybook.plans.models.features import words
from daybook.plans.snapshots import current_rows
from daybook.scratch import materialize

# Document frequency bounds: rarer words do not recur, and more common words are uninformative.
_MIN_ISSUES, _MAX_SHARE = 2, 0.2
_WORDS_PER_TOPIC = 8
# Every issue gets a low-weight empty token, because cosine distance is undefined for zero vectors.
_PLACEHOLDER_WORD_WEIGHT = 0.01


def discover_topics(
    history: DataFrame, topics: int = 20, seed: int = 1, num_features: int = 1 << 16
) -> DataFrame:
    """Return each current issue's `topic` and that topic's top words as `topic_words`."""
    current = current_rows(history, "title", "body")
    issues = materialize(
        current.select(col("id").alias("issue_id"), words().alias("words"))
    )
    issue_words = materialize(_select_informative_words(issues))
    if issue_words.isEmpty():
        return issues.selectExpr("issue_id", "0 AS topic", "'' AS topic_words")

    documents = (
        issues.join(issue_words, "issue_id", "left")
        .groupBy("issue_id")
        .agg(array_append(collect_list("word"), "").alias("words"))
    )
    vectors = _compute_tf_idf(
        materialize(documents.sortWithinPartitions("issue_id")), num_features
    )
    kmeans = KMeans(
        k=topics, seed=seed, distanceMeasure="cosine", predictionCol="topic"
    )
    assignments = materialize(
        kmeans.fit(vectors).transform(vectors).select("issue_id", "topic")
    )
    topic_words = materialize(
        _get_top_topic_words(issue_words.join(assignments, "issue_id"))
    )
    return lookup_join(
        assignments, topic_words, ["topic"], "left", split_by="issue_id"
    ).fillna("")


def _select_informative_words(issues: DataFrame) -> DataFrame:
    """Return `(issue_id, word, rarity)` for words within the document frequency bounds."""
    issue_count = issues.count()
    issue_words = issues.select("issue_id", explode("words").alias("word"))
    word_idf = (
        issue_words.groupBy("word")
        .count()
        .filter(
            col("count").between(
                _MIN_ISSUES, max(_MIN_ISSUES, _MAX_SHARE * issue_count)
            )
        )
        .select("word", log((issue_count + 1) / col("count")).alias("rarity"))
    )
    return lookup_join(
        issue_words, materialize(word_idf), ["word"], split_by="issue_id"
    )


def _compute_tf_idf(issues: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="words", outputCol="present"
    )
    hashed = hashing_tf.transform(issues)
    idf_model = IDF(inputCol="present").fit(hashed)
    weights = np.maximum(idf_model.idf.toArray(), _PLACEHOLDER_WORD_WEIGHT)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="present", outputCol="features"
    )
    return scaler.transform(hashed)


def _get_top_topic_words(issue_words: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("topic").orderBy(desc("strength"), "word")
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        issue_words.groupBy("topic", "word")
        .agg((count("*") * F.max("rarity")).alias("strength"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _WORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("topic_words"))
    )
