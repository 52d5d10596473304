"""Detect issues that were duplicated or skipped because results shifted during pagination.

The source uses offset pagination in descending issue number order. An insertion between requests
repeats an issue on the next page, and a removal skips an issue at the page boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count_distinct, inline, lead, struct

from daybook.operators.partitioning import lookup_join
from daybook.operators.ranges import range_join
from daybook.plans.ingest.extract import Extraction
from daybook.scratch import materialize

_FINDING_COLUMNS = ["run_id", "issue_id", "owner", "repo"]


def find_pagination_drift(extraction: Extraction) -> DataFrame:
    """Return one row per successful run and affected issue, with `kind` repeated or skipped.

    An issue is repeated if it appears on multiple pages. It is skipped if it is missing from the
    run, appears in both an earlier and a later run of the repository, and its number falls between
    two pages. `page` is the first page containing the issue, or the page before the gap. Revisited
    pages are ignored.
    """
    runs = extraction.fruitful_runs().select(
        "run_id", "owner", "repo", struct("started_at", "run_id").alias("turn")
    )
    page_records = extraction.pages.selectExpr(
        "run_id", "first_page AS page", "records.id AS issue_id", "records.number"
    )
    pages = materialize(lookup_join(page_records, runs, ["run_id"], split_by="page"))
    run_issues = materialize(
        pages.select(*runs.columns, "page", inline(arrays_zip("issue_id", "number")))
        .groupBy(*_FINDING_COLUMNS, "turn")
        .agg(
            F.min("page").alias("page"),
            count_distinct("page").cast("int").alias("pages_seen"),
            F.min("number").alias("number"),
        )
    )
    issues = run_issues.groupBy("owner", "repo", "issue_id").agg(
        F.min("number").alias("number"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
    )
    skipped = (
        range_join(
            issues.filter("first < last"),
            _find_page_gaps(pages),
            ["owner", "repo"],
            "number",
        )
        .filter("first < turn AND turn < last")
        .groupBy(*_FINDING_COLUMNS)
        .agg(F.min("page").alias("page"))
        .join(run_issues, _FINDING_COLUMNS, "left_anti")
        .selectExpr(*_FINDING_COLUMNS, "'skipped' AS kind", "page", "0 AS pages_seen")
    )
    return skipped.union(
        run_issues.filter("pages_seen > 1").selectExpr(
            *_FINDING_COLUMNS, "'repeated'", "page", "pages_seen"
        )
    )


def _find_page_gaps(pages: DataFrame) -> DataFrame:
    """Return the number range between each non-final page's last record and the run's next record.

    Each task sorts only two issue numbers per page of a run, so the page limit bounds the sort size.
    """
    page_window = Window.partitionBy("run_id").orderBy("page")
    boundary_exprs = ["get(number, 0) AS top", "try_element_at(number, -1) AS high"]
    return (
        pages.selectExpr("run_id", "owner", "repo", "turn", "page", *boundary_exprs)
        .withColumn("next_page", lead("page").over(page_window))
        .filter("high IS NOT NULL")
        .withColumn("low", lead("top").over(page_window))
        .filter("next_page IS NOT NULL")
        .drop("top", "next_page")
    )
