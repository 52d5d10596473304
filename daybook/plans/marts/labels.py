"""Label marts, built by exploding the label arrays that staging keeps as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybook.operators.partitioning import lookup_join
from daybook.plans.snapshots import current_rows, label_names, extract_array_keys
from daybook.scratch import materialize


def build_label_bridge(history: DataFrame) -> DataFrame:
    """Return one row per current issue and label, keeping the first occurrence of duplicates."""
    deduplicated_labels_sql = """
        transform(labels, (label, position) -> if(
            array_position(labels.id, label.id) = position + 1, struct(position, label), NULL
        ))
    """
    return (
        current_rows(history, "repository_url", "labels")
        .withColumn(
            "labels", extract_array_keys("labels", "id", "name", "color", "default")
        )
        .selectExpr("id", "repository_url", f"inline({deduplicated_labels_sql})")
        .filter("position IS NOT NULL")
        .selectExpr(
            "id AS issue_id",
            "label.id AS label_id",
            "repository_url",
            "position",
            "label.name",
            "label.color",
            "label.`default` AS is_default",
        )
    )


def compute_label_cooccurrence(history: DataFrame) -> DataFrame:
    """Count co-occurring label pairs and compute their `lift` (observed / expected frequency).

    Avoids a self-join on issues by counting identical label sets first, then generating pairs
    within each distinct set.
    """
    label_sets = materialize(
        current_rows(history, "labels")
        .groupBy(label_names(fold_case=True).alias("names"))
        .count()
    ).filter("size(names) > 0")
    pair_counts = materialize(
        label_sets.selectExpr("*", "posexplode(names) AS (position, label_a)")
        .selectExpr("*", "explode(slice(names, position + 2, size(names))) AS label_b")
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("together"))
    )
    label_counts = (
        label_sets.selectExpr("explode(names) AS name", "count")
        .groupBy("name")
        .sum("count")
    )
    labelled_issue_count = label_sets.select(F.sum("count")).scalar()

    with_count_a = lookup_join(
        pair_counts,
        label_counts.toDF("label_a", "count_a"),
        ["label_a"],
        split_by="label_b",
    )
    with_counts = lookup_join(
        with_count_a,
        label_counts.toDF("label_b", "count_b"),
        ["label_b"],
        split_by="label_a",
    )
    count_product = col("count_a").cast("double") * col("count_b")
    return with_counts.withColumn(
        "lift", col("together").cast("double") * labelled_issue_count / count_product
    )
