"""Preprocess raw documents into token IDs for model training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input table directory. All stages except the last preserve the input columns. Null and empty
texts pass every filter, and empty input produces empty output. See each operator's docstring for
how it handles null and duplicate IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.jaccard import drop_near_duplicates
from daybook.llm.piece_model import PieceModel
from daybook.llm.pieces import encode_and_verify
from daybook.llm.queries import toxicity_lexicon
from daybook.llm.secrets import redact_secrets
from daybook.llm.tables import BENCHMARK, DOCUMENTS
from daybook.llm.toxicity import drop_toxic
from daybook.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text with a placeholder."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and a `round_trip` flag for whether they decode to the original text."""
    return encode_and_verify(docs, PieceModel.load())


STAGES = [
    ("toxicity", filter_toxicity),
    ("jaccard_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
