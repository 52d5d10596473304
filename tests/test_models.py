"""Test the models on held-out data and on edge cases with little or no training data."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from daybook.plans.duckdb_sql import CURRENT_ROWS
from daybook.plans.marts.duckdb_sql import NORMALIZED_LABELS
from daybook.plans.models import classifiers, queries
from daybook.plans.models.forecast import forecast_inflow
from daybook.plans.models.labels import suggest_labels
from daybook.plans.models.queries import FORECAST_START, TRAINING_CUTOFF
from daybook.plans.models.topics import discover_topics
from tests.support.compare import as_tuples, run_sql
from tests.support.frames import make_timestamp, create_history_df, snapshot

EARLIER_TIMESTAMP = datetime(2025, 6, 1)


def test_type_model_beats_majority_class_baseline(spark, large_sample_dir):
    predictions = queries.issue_type_model(spark, large_sample_dir).toPandas()
    test_set = predictions[predictions["split"] == "test"]
    majority_class = predictions[predictions["split"] == "train"].actual_type.mode()[0]
    accuracy = (test_set.actual_type == test_set.predicted_type).mean()
    assert accuracy >= (test_set.actual_type == majority_class).mean() + 0.15
    assert predictions.confidence.between(0, 1).all() and predictions.issue_id.is_unique


@pytest.mark.parametrize(
    ("query", "outcome", "least_area"),
    [
        (queries.merge_model, "merged", 0.70),
        (queries.quick_close_model, "closed_quickly", 0.65),
    ],
)
def test_roc_auc_meets_threshold(spark, large_sample_dir, query, outcome, least_area):
    predictions = query(spark, large_sample_dir).toPandas()
    test_set = predictions[predictions["split"] == "test"]
    is_positive = test_set[outcome].astype(bool)
    mean_rank = test_set.probability.rank()[is_positive].mean()
    assert (mean_rank - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum() >= least_area
    assert predictions.probability.between(0, 1).all()


def test_label_suggestions_beat_popularity_baseline(spark, large_sample_dir):
    labels = [
        row for row in run_sql(NORMALIZED_LABELS, large_sample_dir) if row["created_at"]
    ]
    test_labels = {
        (row["id"], row["label"])
        for row in labels
        if row["created_at"] >= TRAINING_CUTOFF
    }
    train_counts = Counter(
        row["label"] for row in labels if row["created_at"] < TRAINING_CUTOFF
    )
    baseline_hits = sum(
        label in dict(train_counts.most_common(3)) for _, label in test_labels
    )
    suggestions = set(
        as_tuples(queries.label_suggestions(spark, large_sample_dir).drop("rank"))
    )
    assert len(suggestions & test_labels) >= baseline_hits + 0.15 * len(test_labels)
    assert set(Counter(issue_id for issue_id, _ in suggestions).values()) == {3}


def test_forecast_beats_naive_last_week_baseline(spark, large_sample_dir):
    counts = run_sql(
        f"""WITH {CURRENT_ROWS} SELECT repository_url, count(*) AS inflow FROM current_rows
            WHERE date_trunc('week', created_at) = DATE '{FORECAST_START}' - 7 GROUP BY ALL""",
        large_sample_dir,
    )
    predictions = queries.inflow_forecast(spark, large_sample_dir).toPandas()
    last_week_inflow = predictions.repository_url.map(
        {row["repository_url"]: row["inflow"] for row in counts}
    )

    def sum_squared_log_errors(forecast) -> float:
        return ((np.log1p(forecast) - np.log1p(predictions.actual)) ** 2).sum()

    assert sum_squared_log_errors(
        predictions.forecast
    ) <= 0.75 * sum_squared_log_errors(last_week_inflow.fillna(0))
    assert np.isfinite(predictions.forecast).all() and (predictions.forecast >= 0).all()


def test_topics_recover_unseen_area_labels(spark, large_sample_dir):
    labels = run_sql(NORMALIZED_LABELS, large_sample_dir)
    area_by_issue = {
        row["id"]: row["label"] for row in labels if row["label"].startswith("area: ")
    }
    assignments = queries.issue_topics(spark, large_sample_dir).toPandas()
    labelled = assignments.assign(area=assignments.issue_id.map(area_by_issue)).dropna()
    majority_count = (
        labelled.groupby(["topic", "area"]).size().groupby("topic").max().sum()
    )
    assert majority_count / len(labelled) >= 0.6


def test_held_out_labels_do_not_leak_into_predictions(spark):
    def predict(held_out_type: str) -> list[tuple]:
        train_examples = [("crash", "Bug"), ("wish", "Feature")] * 10
        history_df = create_history_df(
            spark,
            *(
                snapshot(
                    n, title=word, type={"name": name}, created_at=EARLIER_TIMESTAMP
                )
                for n, (word, name) in enumerate(train_examples)
            ),
            snapshot(100, body="A CRASH!", type={"name": held_out_type}),
        )
        predictions_df = classifiers.predict_issue_types(
            history_df, TRAINING_CUTOFF
        ).where("split = 'test'")
        return as_tuples(
            predictions_df.selectExpr("predicted_type", "round(confidence, 9)")
        )

    assert predict("Bug") == predict("Other") == [("Bug", pytest.approx(0.8, abs=0.2))]


def test_classifiers_handle_single_class_or_empty_training_set(spark):
    rejected_pr = snapshot(
        1, state="closed", pull_request="null", created_at=EARLIER_TIMESTAMP
    )
    open_pr = snapshot(2, pull_request={})
    merge_predictions_df = classifiers.predict_merge_probability(
        create_history_df(spark, rejected_pr, open_pr), TRAINING_CUTOFF
    )
    assert as_tuples(merge_predictions_df) == [
        (1, "train", False, 0.0),
        (2, "unlabelled", None, 0.0),
    ]
    test_only_df = create_history_df(spark, snapshot(3, type={"name": "Bug"}))
    type_predictions_df = classifiers.predict_issue_types(test_only_df, TRAINING_CUTOFF)
    assert as_tuples(type_predictions_df) == [(3, "test", "Bug", None, None)]


def test_quick_close_label_requires_full_week_of_observation(spark):
    history_df = create_history_df(
        spark,
        snapshot(1, 8, state="closed", closed_at=make_timestamp(8)),
        snapshot(2, 9, state="closed", closed_at=make_timestamp(8, 0, 1)),
        snapshot(3, 9, state="closed", closed_at=None),
        snapshot(4, 9, state="closed", closed_at=EARLIER_TIMESTAMP),
        snapshot(5, 7, state="closed", closed_at=make_timestamp(2)),
        snapshot(6, 9, created_at=None),
    )
    assert as_tuples(
        classifiers.predict_quick_close_probability(history_df, TRAINING_CUTOFF)
    ) == [
        (1, "test", True, None),
        *((issue_id, "test", False, None) for issue_id in (2, 3, 4)),
        (5, "unlabelled", None, None),
    ]


def test_fewer_training_labels_than_suggestions(spark):
    labels = [{"name": "Bug"}, {"name": "bug"}, {"name": "ui"}]
    train_row = snapshot(1, labels=labels, created_at=EARLIER_TIMESTAMP)
    history_df = create_history_df(
        spark, train_row, snapshot(2, repository_url=None, labels=[{"name": "new"}])
    )
    assert as_tuples(suggest_labels(history_df, TRAINING_CUTOFF)) == [
        (2, 1, "bug"),
        (2, 2, "ui"),
    ]


def test_future_rows_change_actuals_but_not_forecast(spark):
    start = datetime.combine(FORECAST_START, datetime.min.time())
    train_row = snapshot(1, created_at=start - timedelta(seconds=1))
    future_rows = [
        snapshot(2, created_at=start),
        snapshot(3, created_at=start, repository_url="new"),
    ]
    without_future = as_tuples(
        forecast_inflow(create_history_df(spark, train_row), FORECAST_START)
    )
    with_future = as_tuples(
        forecast_inflow(
            create_history_df(spark, train_row, *future_rows), FORECAST_START
        )
    )
    assert [row[2] for row in with_future] == [1, 0, 0, 0]
    assert [row[3] for row in with_future] == [row[3] for row in without_future]


def test_issues_without_tokens_are_assigned_a_topic(spark):
    no_tokens_df = create_history_df(spark, snapshot(1), snapshot(2, title="42"))
    assert as_tuples(discover_topics(no_tokens_df)) == [(1, 0, ""), (2, 0, "")]
    single_term_df = create_history_df(
        spark, snapshot(1), snapshot(2, title="same"), snapshot(3, body="Same")
    )
    assert as_tuples(discover_topics(single_term_df), "topic_words") == [
        ("",),
        ("same",),
        ("same",),
    ]


def test_type_model_supports_many_classes(spark):
    train_rows = [
        snapshot(
            n,
            title=f"word{n}",
            type={"name": f"Type {n}"},
            created_at=EARLIER_TIMESTAMP,
        )
        for n in range(1_025)
    ]
    predictions_df = classifiers.predict_issue_types(
        create_history_df(spark, *train_rows), TRAINING_CUTOFF
    )
    assert predictions_df.where("predicted_type = actual_type").count() == len(
        train_rows
    )


def test_discovers_topic_outside_top_50k_terms(spark):
    common_text = " ".join(f"common{n}" for n in range(50_001))
    bodies = [common_text] * 3 + ["rare theme"] * 2 + [None] * 10
    history_df = create_history_df(
        spark, *(snapshot(n, body=body) for n, body in enumerate(bodies))
    )
    rare_topic_df = discover_topics(history_df, topics=3).where(
        "topic_words = 'rare theme'"
    )
    assert as_tuples(rare_topic_df, "issue_id") == [(3,), (4,)]
