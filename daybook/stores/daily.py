"""Date-partitioned Parquet tables with dynamic partition overwrite."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from daybook.folders import Folder
from daybook.functions.sql_text import name_sql
from daybook.operators.forms import require_columns
from daybook.records import DAY, Record
from daybook.session import create_empty_df, settings_applied
from daybook.stores.batch_log import BATCH_COLUMN

log = logging.getLogger(__name__)

_DAY_PREFIX = f"{DAY}="
# The leading dot hides the journal from readers of the table directory.
_JOURNAL_DIR = ".rewrites"
_APPLIED = "_APPLIED"
# Each task keeps a file open for up to this many partitions and only sorts rows for the rest.
MAX_OPEN_DAYS = 16
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_DAYS + 1)
}
# Each open file buffers one row group in memory.
_ROW_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class DailyPartitionedTable:
    """A single-writer table with a fixed `schema`, stored in `path/ingestion_date=YYYY-MM-DD`."""

    spark: SparkSession
    path: str
    schema: StructType

    def folder(self, day: date) -> str:
        return f"{self.path}/{_DAY_PREFIX}{day.isoformat()}"

    def days(self) -> list[date]:
        """Return the existing partition dates in ascending order."""
        names = Folder(self.spark, self.path).names()
        return [
            date.fromisoformat(name.removeprefix(_DAY_PREFIX))
            for name in names
            if name.startswith(_DAY_PREFIX)
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only `days` without listing files in other partitions."""
        existing_days = (
            self.days() if days is None else sorted(set(days).intersection(self.days()))
        )
        if not existing_days:
            return create_empty_df(self.spark, self.schema)
        paths = (
            [self.path] if days is None else [self.folder(day) for day in existing_days]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*map(name_sql, self.schema.names))

    def day_counts(self, days: Iterable[date]) -> dict[date, int]:
        """Return the row count of each non-empty partition in `days`."""
        return count_by_day(self.read(days))

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, leaving all others unchanged.

        Columns are matched by name. New files stay hidden until all tasks have succeeded, so a
        failed write changes nothing. No shuffle or sort is needed: every task holding rows for a
        partition writes them directly, streaming to up to `MAX_OPEN_DAYS` partitions at once.
        """
        self.finish_rewrites()
        self._write(df)

    def clear_days(self, days: Iterable[date]) -> None:
        """Truncate the existing partitions for `days`."""
        self.finish_rewrites()
        empty_df = create_empty_df(self.spark, self.schema).drop(DAY)
        for day in set(days).intersection(self.days()):
            empty_df.write.mode("overwrite").parquet(self.folder(day))

    def replace_parts(self, df: DataFrame, column: str) -> None:
        """Overwrite the (date, `column`) subpartitions present in `df`."""
        self._overwrite(self._conform(df), DAY, column)

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its date partitions. Retrying a batch is idempotent."""
        self._overwrite(
            self._conform(df).withColumn(BATCH_COLUMN, lit(batch_id)), DAY, BATCH_COLUMN
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to its date partitions. An interruption may leave a partial write."""
        self.finish_rewrites()
        self._save(self._conform(df), "append", DAY)

    def rewrite_days(self, df: DataFrame) -> None:
        """Overwrite date partitions with data derived from those same partitions.

        Spark deletes a partition directory before replacing it. After a crash at that point,
        ingested data can be reloaded, but derived rows would have no other copy. They are therefore
        written to a journal first, which `finish_rewrites` uses for recovery.
        """
        entry = self._journal.make_child(uuid.uuid4().hex)
        entry.commit(self._conform(df))
        self._apply(entry)
        entry.remove()

    def finish_rewrites(self) -> None:
        """Complete any interrupted rewrites. Call this before deriving rows to rewrite."""
        for entry in self.journal_entries():
            if entry.is_committed() and not (entry / _APPLIED).exists():
                log.warning("Finishing an interrupted rewrite of %s", self.path)
                self._apply(entry)

    def journal_entries(self) -> list[Folder]:
        """Return the journal entries left by interrupted rewrites."""
        return [self._journal / name for name in self._journal.names()]

    @property
    def _journal(self) -> Folder:
        return Folder(self.spark, self.path) / _JOURNAL_DIR

    def _apply(self, entry: Folder) -> None:
        self._write(self.spark.read.schema(self.schema).parquet(entry.path))
        entry.mark(_APPLIED)

    def _write(self, df: DataFrame) -> None:
        self._overwrite(self._conform(df), DAY)

    def _overwrite(self, df: DataFrame, *partition_columns: str) -> None:
        self._save(df, "overwrite", *partition_columns)

    def _save(self, df: DataFrame, mode: str, *partition_columns: str) -> None:
        """Use concurrent writers to avoid the default sort, which buffers all rows uncompressed."""
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        with settings_applied(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.partitionBy(*partition_columns).parquet(self.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.schema.names)
        columns = [name_sql(name) for name in self.schema.names if name != DAY]
        day_expr = f"coalesce({DAY}, raise_error('{DAY} must not be null')) AS {DAY}"
        return df.to(self.schema).selectExpr(*columns, day_expr)


def landing_layer(
    spark: SparkSession,
    root: str,
    source: str,
    record: Record,
    lineage_ddl: str | None = None,
) -> DailyPartitionedTable:
    """Return a source's landing table at `root/source=<source>/ingestion_date=YYYY-MM-DD`.

    Args:
        lineage_ddl: DDL for additional lineage columns, such as `batch_id bigint`.
    """
    lineage_fields = StructType.fromDDL(lineage_ddl).fields if lineage_ddl else []
    schema = StructType([*lineage_fields, *record.landing_schema.fields])
    return DailyPartitionedTable(spark, f"{root}/source={source}", schema)


def count_by_day(df: DataFrame) -> dict[date, int]:
    """Return row counts per ingestion date, in ascending date order."""
    counts = dict(df.groupBy(DAY).count().collect())
    if None in counts:
        raise ValueError(f"{DAY} must not be null")
    return dict(sorted(counts.items()))


def collect_distinct_dates(df: DataFrame, column: str = DAY) -> list[date]:
    """Return the distinct dates in a date or timestamp column, in ascending order."""
    return list(count_by_day(df.select(col(column).cast("date").alias(DAY))))
