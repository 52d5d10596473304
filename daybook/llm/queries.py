"""Queries that run the corpus operators on a directory of tables and return summary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from daybook.llm import toxicity
from daybook.llm.capture_index import merge_capture_index
from daybook.llm.decontamination import mark_contamination
from daybook.llm.expressions import word_count
from daybook.llm.jaccard import near_duplicate_groups
from daybook.llm.licenses import find_licenses
from daybook.llm.neighbour_graph import build_graph
from daybook.llm.neighbour_search import search_with_recall
from daybook.llm.piece_model import PieceModel
from daybook.llm.pieces import encode_and_verify
from daybook.llm.quality import score_quality, train_quality_model
from daybook.llm.repeats import remove_repeats
from daybook.llm.secrets import FORMATS, find_secrets
from daybook.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from daybook.llm.warc import list_archive_files, read_archives, write_archives
from daybook.scratch import create_scratch_folder


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and check that the ids decode back to its text."""
    return encode_and_verify(
        DOCUMENTS.read(spark, data_dir), PieceModel.load(model_path)
    ).select(
        "doc_id",
        "token_ids",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        "round_trip",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    marked_df = mark_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return marked_df.select(
        "doc_id",
        word_count("text").alias("n_words"),
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on two thirds of the labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, _read_labels(spark, data_dir, "quality", held_out), ["n_chars"]
    )
    return _select_predictions(
        score_quality(docs, model), col("quality"), held_out, 0.5
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with a count per known format."""
    secrets = col("secrets")
    kinds = [rule.kind for rule in FORMATS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC archives, read them back, and return their merged index.

    `archive_dir` defaults to a scratch directory that exists for the lifetime of the application.
    """
    archive_dir = archive_dir or create_scratch_folder(spark, "archives")
    write_archives(PAGES.read(spark, data_dir), archive_dir)
    captures = read_archives(list_archive_files(spark, archive_dir), payloads=False)
    return merge_capture_index(captures).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "shard",
        "position",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    queries = embeddings.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return search_with_recall(queries, build_graph(embeddings), k=20)


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on three quarters of the labels."""
    labels = _read_labels(spark, data_dir, "toxic", _toxicity_held_out())
    return toxicity.learn_lexicon(DOCUMENTS.read(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using `toxicity_lexicon`."""
    lexicon = toxicity_lexicon(spark, data_dir)
    scored_df = toxicity.score_toxicity(DOCUMENTS.read(spark, data_dir), lexicon)
    return _select_predictions(
        scored_df, col("toxicity.score"), _toxicity_held_out(), toxicity.THRESHOLD
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The base columns cover only exact license name matches."""
    exact_matches = F.filter("licenses", lambda match: match["exact"])
    return find_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        word_count("text").alias("n_words"),
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["start"]).cast("long").alias("first_word"),
        array_max(exact_matches["start"]).cast("long").alias("last_word"),
        _to_sorted_csv(exact_matches["label"]).alias("base_labels"),
        _to_sorted_csv(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("score"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings seen earlier in the corpus."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _toxicity_held_out() -> Column:
    return _in_fold(2, of=4)


def _read_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = LABELS.read(spark, data_dir).filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
