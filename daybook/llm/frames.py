"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from daybook.scratch import create_scratch_folder, scratch_scope
from daybook.session import settings_applied

BROADCAST_BYTES = 32 << 20
# Estimated size of a row of a few numeric columns in a broadcast hash table.
_ROW_BYTES = 64
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly and keep only its result on disk.

    Each step materializes its output, so its shuffle files are deleted as soon as it finishes.
    The intermediate outputs are deleted once the result is written.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        path = create_scratch_folder(spark, "rows")
        with settings_applied(spark, _STEP_SETTINGS), scratch_scope():
            result = operator(df, *args, **kwargs)
            result.write.mode("append").parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def document_key() -> Column:
    """Build a composite join key from the document id and a hash of the text.

    Unlike the id alone, it matches on null ids and distinguishes different texts with the same
    id. Duplicate rows have the same key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def broadcast_if_small(
    df: DataFrame, extra_bytes: Column | None = None, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `df` is estimated at `limit` bytes or less, to avoid a shuffle.

    Estimating the size scans `df`, so materialize it first. `extra_bytes` is the per-row size of
    any string and array columns.
    """
    row_bytes = lit(_ROW_BYTES) if extra_bytes is None else extra_bytes + _ROW_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= limit else df


def join_findings(docs: DataFrame, findings: DataFrame, **columns: Column) -> DataFrame:
    """Left join `findings` to `docs` and add `columns`, which are expressions over `findings`.

    `findings` must be unique on its `doc` column, which holds the `document_key`.
    """
    keyed_docs = docs.select(
        document_key().alias("doc"), struct("*").alias("_document")
    )
    new_cols = struct(*(value.alias(name) for name, value in columns.items()))
    joined = keyed_docs.join(findings, "doc", "left").select(
        "_document", new_cols.alias("_added")
    )
    replaced_cols = {name.lower() for name in columns}
    retained_cols = [name for name in docs.columns if name.lower() not in replaced_cols]
    return joined.select(
        *(col("_document")[name].alias(name) for name in retained_cols), "_added.*"
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Overwrite the text column where `text` is not null, updating `n_chars` if present."""
    with_new_text = docs.select(struct("*").alias("old"), text.alias("new"))
    columns = {name: col("old")[name] for name in docs.columns}
    columns["text"] = coalesce("new", columns["text"])
    if "n_chars" in columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, columns["n_chars"])
    return with_new_text.select(*(value.alias(name) for name, value in columns.items()))
