"""Streaming output stored with one partition per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.folders import Folder
from daybook.operators.latest import Descending, latest_per_key
from daybook.session import create_empty_df

BATCH_COLUMN = "stream_batch"


@dataclass(frozen=True)
class BatchLog:
    """An idempotent sink: a batch retried after a restart overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self) -> DataFrame:
        """Return all rows, each with the ID of the batch that wrote it."""
        schema = f"{self.schema}, {BATCH_COLUMN} bigint"
        if not Folder(self.spark, self.path).names():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, based on batch ID."""
        return latest_per_key(self.read(), keys, [Descending(BATCH_COLUMN)]).drop(
            BATCH_COLUMN
        )
