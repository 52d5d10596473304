"""Test the corpus pipeline stages on synthetic documents."""

from __future__ import annotations

import random

from pyspark.sql.functions import length

import corpus_pipeline
from daybook.llm.tables import BENCHMARK, DOCUMENTS
from daybook.scratch import materialize
from tests.llm.support import generate_random_text, with_conflicting_columns
from tests.support.compare import as_tuples


def test_each_stage_affects_only_its_target_documents(spark, sample_dir, documents):
    rng = random.Random(1)
    clean_text = generate_random_text(rng, 200)
    benchmark_text = BENCHMARK.read(spark, sample_dir).first().text
    # The insults and the password are synthetic test data.
    texts = [
        clean_text,
        clean_text,
        clean_text + " more",
        "idiot moron stupid loser scum",
    ]
    texts += [f"{generate_random_text(rng, 50)} {benchmark_text}"]
    texts += [
        "password: hunter22 ok",
        None,
        "",
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
    ]
    docs = with_conflicting_columns(
        documents(texts), "score", "doc", "size", "token_ids"
    )
    docs = docs.withColumn("n_chars", length("text"))

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        output = materialize(stage(spark, docs, sample_dir))
        assert name == "sentencepiece" or output.dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), sample_dir).collect() == []
        dropped_ids[name] = as_tuples(
            docs.select("doc_id").exceptAll(output.select("doc_id"))
        )
        docs = output
    assert dropped_ids == {
        "toxicity": [(3,)],
        "jaccard_dedup": [(1,), (2,)],
        "decontamination": [(4,)],
        "secrets": [],
        "sentencepiece": [],
    }
    assert as_tuples(docs.filter("doc_id = 5"), "text", "n_chars") == [
        ("[REDACTED] ok", 13)
    ]
    assert docs.filter("NOT round_trip").isEmpty()


def test_full_pipeline_retains_most_documents_without_duplicates(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).select("text", "round_trip").collect()
    assert 0.6 < len(rows) / DOCUMENTS.read(spark, sample_dir).count() < 0.95
    assert len({row.text for row in rows}) == len(rows) and all(
        row.round_trip for row in rows
    )
