"""A current-state table of issues, updated incrementally without rescanning the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.folders import Folder, OwnedFolder
from daybook.operators.merge import select_merge_candidates, resolve_merges
from daybook.plans.snapshots import (
    LATEST_LOAD_ORDER,
    select_rows_with_id,
    is_pull_request,
    nested,
)
from daybook.records import DAY, LOADED_AT
from daybook.session import create_empty_df

SOURCE_COLUMNS = ("title", "state", "pull_request", "comments", "user")

_SCHEMA = (
    "issue_id bigint, title string, state string, is_pull_request boolean, comments_count bigint,"
    f" author_login string, updated_at timestamp_ntz, {DAY} date, {LOADED_AT} timestamp_ntz,"
    " writes bigint"
)
_MERGE_PREFIX = "merge="
# Marker for a folder that holds a full snapshot of the table and supersedes all earlier folders.
_WHOLE = "_WHOLE"
_MAX_FOLDERS = 100


class CurrentIssues:
    """A merge-on-read table with one row per issue; `writes` counts its inserts and updates.

    Each merge writes only its candidate rows to a new delta folder, and reads deduplicate them. The
    deltas are compacted once they outgrow the last full snapshot or become too numerous, so the
    cost of a merge scales with the batch size rather than the table size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)
        self._written: list[OwnedFolder] = []

    def read(self) -> DataFrame:
        spark = self._root.spark
        folders = self._live_folders()
        if not folders:
            return create_empty_df(spark, _SCHEMA)
        reader = spark.read.schema(f"{_SCHEMA}, merge bigint").option(
            "basePath", self._root.path
        )
        df = reader.parquet(*(folder.path for folder in folders))
        if len(folders) == 1:
            return df.drop("merge")
        return resolve_merges(df, "issue_id", LATEST_LOAD_ORDER)

    def merge(self, history_df: DataFrame) -> None:
        """Upsert a batch of history rows. A failed merge leaves the table unchanged."""
        source_df = select_rows_with_id(history_df, *SOURCE_COLUMNS)
        updates_df = source_df.select(
            source_df["id"].alias("issue_id"),
            "title",
            "state",
            is_pull_request(),
            source_df["comments"].alias("comments_count"),
            nested("user.login").alias("author_login"),
            "updated_at",
            DAY,
            LOADED_AT,
        )
        candidates_df = select_merge_candidates(
            updates_df, "issue_id", LATEST_LOAD_ORDER
        )
        self._add(candidates_df.withColumn("writes", lit(1).cast("long")))
        base_size, *delta_sizes = (folder.size() for folder in self._live_folders())
        if sum(delta_sizes) > 2 * base_size or len(delta_sizes) >= _MAX_FOLDERS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a full snapshot in a single folder.

        The folders it supersedes are retained for in-flight readers. Older folders are deleted if
        this instance wrote them.
        """
        superseded_paths = {folder.path for folder in self._live_folders()}
        obsolete = [
            folder for folder in self._written if folder.path not in superseded_paths
        ]
        self._add(self.read()).mark(_WHOLE)
        for folder in obsolete:
            self._written.remove(folder)
            folder.remove()

    def _add(self, df: DataFrame) -> Folder:
        names = self._root.names()
        merge_id = int(names[-1].removeprefix(_MERGE_PREFIX)) + 1 if names else 1
        folder = self._root.make_child(f"{_MERGE_PREFIX}{merge_id:010d}")
        folder.commit(df)
        self._written.append(folder)
        return folder

    def _live_folders(self) -> list[Folder]:
        """Return the committed folders from the latest full snapshot onward, oldest first."""
        folders = []
        for name in reversed(self._root.names()):
            if (self._root / name).is_committed():
                folders.insert(0, self._root / name)
                if (folders[0] / _WHOLE).exists():
                    break
        return folders
