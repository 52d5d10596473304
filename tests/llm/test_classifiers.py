"""Test the quality and toxicity classifiers on held-out labels and handcrafted texts."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, length, nullifzero, when

from daybook.llm.labelled import sample_labelled_documents
from daybook.llm.quality import QualityModel, score_quality, train_quality_model
from daybook.llm.quality_features import Features
from daybook.llm.queries import quality_scores, toxicity_scores
from daybook.llm.tables import DOCUMENTS, LABELS
from daybook.llm.toxicity import (
    Lexicon,
    drop_toxic,
    normalize_words,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import create_df, get_executed_plan, with_conflicting_columns
from tests.support.compare import as_tuples

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "word"),
    (4, "x" * 200_000),
    (4, "😀 " * 50_000),
]
# The insults and their obfuscated variants in this file are synthetic test data.
LEXICON = Lexicon(
    {"idiot": 1.0, "loser": 1.0, "trash": 0.5, "shut up": 0.25, "scum": 1.0}
)


def compute_holdout_f1(scores, labels, label_col: str, minority_class: int) -> float:
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    y_true = np.array([row[label_col] == minority_class for row in rows])
    y_pred = np.array([row.predicted == minority_class for row in rows])
    return 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())


def test_quality_detects_held_out_low_quality_documents(spark, large_sample_dir):
    labels = LABELS.read(spark, large_sample_dir)
    assert (
        compute_holdout_f1(
            quality_scores(spark, large_sample_dir), labels, "quality", 0
        )
        > 0.95
    )


def test_toxicity_detects_held_out_toxic_documents(spark, large_sample_dir):
    labels = LABELS.read(spark, large_sample_dir)
    assert (
        compute_holdout_f1(toxicity_scores(spark, large_sample_dir), labels, "toxic", 1)
        > 0.9
    )


@pytest.mark.parametrize(
    "query, folds, fold", [(quality_scores, 3, 1), (toxicity_scores, 4, 2)]
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, folds, fold
):
    held_out = crc32(col("doc_id").cast("string")) % folds == fold
    flipped = {
        c: when(held_out, 1 - col(c)).otherwise(col(c)) for c in ("quality", "toxic")
    }
    LABELS.read(spark, sample_dir).withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_conflicting_columns(DOCUMENTS.read(spark, sample_dir), "lang", "source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    scores = as_tuples(query(spark, sample_dir))
    assert as_tuples(query(spark, str(tmp_path))) == scores
    for doc_id, is_held_out, score, _ in scores:
        assert (
            is_held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
            and 0 <= score <= 1
        )


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.5, (9, 4))
    slots = np.array([7, 0, 3, 4])
    values = rng.random(4)
    margin = parameters[slots, 0] @ values + sum(
        parameters[slots[i], 1:] @ parameters[slots[j], 1:] * values[i] * values[j]
        for i, j in combinations(range(4), 2)
    )
    actual = QualityModel(parameters).probabilities(
        Features(np.zeros(4, int), slots, values)
    )
    assert actual == pytest.approx([1 / (1 + np.exp(-margin))])


def test_learns_word_metadata_interactions(spark):
    rows = [(i, "ab"[i % 2], "xy"[i // 2 % 2], i % 2 ^ i // 2 % 2) for i in range(256)]
    docs = create_df(spark, rows, "doc_id bigint, text string, kind string, label int")
    scored = score_quality(docs, train_quality_model(docs, docs, ["kind"]))
    assert all((row.quality >= 0.5) == row.label for row in scored.collect())


def test_scores_edge_case_rows_with_or_without_labels(spark, documents):
    docs = with_conflicting_columns(
        documents(EDGE_CASE_DOCS), "quality", "toxicity", "label", "tags"
    )
    docs = docs.withColumn("size", nullifzero(length("text")))
    labels = create_df(
        spark, [(1, 0), (2, 1), (3, None), (4, 1), (None, 0)], LABEL_SCHEMA
    )
    for train_labels in (labels, labels.limit(0)):
        model = train_quality_model(docs, train_labels, ["size"], epochs=1)
        lexicon = learn_lexicon(docs, train_labels)
        scored = score_toxicity(score_quality(docs, model), lexicon)
        scores = as_tuples(scored, "doc_id", "quality", "toxicity.score")
        assert len(scores) == len(EDGE_CASE_DOCS) and all(
            0 <= s <= 1 for row in scores for s in row[1:]
        )
        assert scores[1][1:] == scores[2][1:]
        assert "Exchange" not in get_executed_plan(scored)
    assert score_toxicity(score_quality(docs.limit(0), model), lexicon).collect() == []


def test_sample_is_bounded_and_excludes_conflicting_or_invalid_labels(spark, documents):
    docs = documents([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")])
    labels = create_df(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, 7), (4, 0), (5, 0)], LABEL_SCHEMA
    )
    assert as_tuples(sample_labelled_documents(docs, labels, 2)) == [
        (1, "b", 1),
        (4, "e", 0),
    ]
    assert sample_labelled_documents(docs, labels, 1).count() == 1


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You 1D10T!", ["idiot"]),
        ("іdіοt", ["idiot"]),
        ("ｉdi\N{ZERO WIDTH SPACE}ot", ["idiot"]),
        ("@1o$3r tr@sh$$$ $cum", ["loser", "scum", "trash"]),
        ("Shut,\nup", ["shut up"]),
        ("idiotic closer", []),
        ("a trash can, pond scum, take out the trash", []),
        ("loser trash can trash", ["loser", "trash"]),
        (None, []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_allowlisted_phrases(text, terms):
    assert LEXICON.assess(text)[2] == terms


def test_numeric_tokens_are_not_decoded_as_leetspeak():
    assert normalize_words("455 a55") == ["455", "ass"]


def test_same_terms_score_lower_in_longer_text(documents):
    docs = documents(["idiot loser", "idiot loser" + " calm" * 5_000, None])
    assert as_tuples(drop_toxic(docs, LEXICON), "doc_id") == [(1,), (2,)]
