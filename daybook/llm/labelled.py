"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct, xxhash64

from daybook.llm.frames import broadcast_if_small
from daybook.scratch import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return `(doc_id, text, label)` and `extra_cols` for up to `max_rows` labelled documents.

    `labels` must have `doc_id` and `label` columns. The ids with the smallest hashes are selected,
    so the sample is deterministic. Null ids, labels other than 0 and 1, and ids with conflicting
    labels are excluded. Duplicate ids are resolved by keeping the text that sorts last.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", struct("text", *extra_cols).alias("document"))
        .join(broadcast_if_small(materialize(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("document").alias("document"))
        .select("doc_id", "document.*", col("label").cast("int"))
    )
