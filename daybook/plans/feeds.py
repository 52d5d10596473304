"""Feed definitions (record schema, staging model and checks) and their storage layers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.functions.sql_text import table_sql
from daybook.operators.checks import AcceptedValues, Check, NotNull, Unique, run_checks
from daybook.operators.latest import Descending
from daybook.operators.staging import Copy, IsPresent, JsonKey, StagingModel
from daybook.plans.snapshots import LATEST_LOAD_ORDER
from daybook.records import DAY, EVENT, ISSUE, LOADED_AT, STATES, Record
from daybook.scratch import create_scratch_database, create_scratch_folder
from daybook.stores.daily import (
    MAX_OPEN_DAYS,
    DailyPartitionedTable,
    collect_distinct_dates,
    landing_layer,
)
from daybook.stores.database import DatabaseTable
from daybook.stores.jdbc import Database
from daybook.stores.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """Daily job configuration for one record type."""

    source: str
    table: str
    view: str
    model: StagingModel
    raw_checks: Sequence[Check]
    staging_checks: Sequence[Check]

    @property
    def record(self) -> Record:
        return self.model.record

    def check(self, history_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        """Return one result row per data quality check. A failure does not stop other checks."""
        raw_results_df = run_checks(history_df, self.raw_checks).select(
            lit("raw").alias("layer"), "*"
        )
        return raw_results_df.union(
            run_checks(staged_df, self.staging_checks).select(lit("staging"), "*")
        )


@dataclass(frozen=True)
class Layers:
    """Output tables, staging view and paths for a feed's daily job."""

    feed: Feed
    landing: DailyPartitionedTable
    warehouse: Warehouse | DatabaseTable
    view: str
    quarantine_path: str
    reports_path: str
    outcomes_path: str
    tasks_path: str

    @classmethod
    def under(cls, spark: SparkSession, feed: Feed, root: str, database: str) -> Layers:
        """Build the default layout: files under `root`, table and view in catalog `database`."""
        return cls(
            feed=feed,
            landing=landing_layer(spark, f"{root}/landing", feed.source, feed.record),
            warehouse=Warehouse(
                spark,
                f"{root}/warehouse/{feed.table}",
                feed.record.warehouse_schema,
                f"{database}.{feed.table}",
            ),
            view=f"{database}.{feed.view}",
            quarantine_path=f"{root}/quarantine/source={feed.source}",
            reports_path=f"{root}/check_reports/{feed.table}",
            outcomes_path=f"{root}/run_outcomes/source={feed.source}",
            tasks_path=f"{root}/tasks/source={feed.source}",
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, feed: Feed, history_df: DataFrame | None = None
    ) -> Layers:
        """Create layers that last until the application ends, seeded with `history_df` if given."""
        layers = cls.under(
            spark,
            feed,
            create_scratch_folder(spark, "layers"),
            create_scratch_database(spark),
        )
        if history_df is not None:
            if len(collect_distinct_dates(history_df)) > MAX_OPEN_DAYS:
                history_df = history_df.hint("rebalance", DAY)
            layers.warehouse.replace_days(history_df)
        return layers

    def in_database(self, database: Database, table: str) -> Layers:
        """Return a copy that stores history in a relational `table`, such as `raw.issue_history`.

        The staging view becomes a session-scoped temp view to keep credentials out of the catalog.
        """
        feed = self.feed
        history_table = DatabaseTable(
            database, table, feed.record, split_column=feed.model.key
        )
        return replace(self, warehouse=history_table, view=feed.view)

    def publish(self) -> None:
        """Create the staging view. It is not materialized, so later loads need no rebuild."""
        self.warehouse.create()
        view = table_sql(self.view)
        model = self.feed.model
        if isinstance(self.warehouse, DatabaseTable):
            model.stage(self.warehouse.read()).createOrReplaceTempView(view)
        else:
            query = model.view_sql(self.warehouse.table)
            self.landing.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def staged(self) -> DataFrame:
        """Read the published staging view."""
        return self.landing.spark.table(table_sql(self.view))


ISSUES = Feed(
    source="github_api",
    table="issue_history",
    view="staging_issues",
    model=StagingModel(
        record=ISSUE,
        key="id",
        ranking=LATEST_LOAD_ORDER,
        # Downstream consumers depend on these columns, listed in output order.
        columns={
            "issue_id": Copy("id"),
            "issue_node_id": Copy("node_id"),
            "issue_number": Copy("number"),
            "title": Copy("title"),
            "issue_body": Copy("body"),
            "state": Copy("state"),
            "state_reason": Copy("state_reason"),
            "locked": Copy("locked"),
            "is_draft": Copy("draft"),
            "is_pull_request": IsPresent("pull_request"),
            "author_association": Copy("author_association"),
            "active_lock_reason": Copy("active_lock_reason"),
            "comments_count": Copy("comments"),
            "author_id": JsonKey("user", "id"),
            "author_login": JsonKey("user", "login"),
            "assignee_id": JsonKey("assignee", "id"),
            "assignee_login": JsonKey("assignee", "login"),
            "closed_by_id": JsonKey("closed_by", "id"),
            "closed_by_login": JsonKey("closed_by", "login"),
            "milestone_id": JsonKey("milestone", "id"),
            "milestone_title": JsonKey("milestone", "title"),
            "reactions_total_count": JsonKey("reactions", "total_count"),
            "sub_issues_total": JsonKey("sub_issues_summary", "total"),
            "labels_json": Copy("labels"),
            "assignees_json": Copy("assignees"),
            "created_at": Copy("created_at"),
            "updated_at": Copy("updated_at"),
            "closed_at": Copy("closed_at"),
            DAY: Copy(DAY),
            LOADED_AT: Copy(LOADED_AT),
        },
    ),
    raw_checks=(NotNull("id"), NotNull(DAY)),
    staging_checks=(
        NotNull("issue_id"),
        Unique("issue_id"),
        AcceptedValues("state", STATES),
    ),
)

PRODUCT_EVENTS = Feed(
    source="product_events",
    table="event_history",
    view="staging_events",
    model=StagingModel(
        record=EVENT,
        key="event_id",
        ranking=(Descending("ts"),),
        columns={
            "event_id": Copy("event_id"),
            "ts": Copy("ts"),
            "user_id": Copy("user_id"),
            "event_type": Copy("event_type"),
            "value": Copy("value"),
            "k": JsonKey("props", "k"),
            DAY: Copy(DAY),
            LOADED_AT: Copy(LOADED_AT),
        },
    ),
    raw_checks=(NotNull("event_id"), NotNull(DAY)),
    staging_checks=(Unique("event_id"),),
)
