"""Expire old snapshots without changing the staging model's output."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql.functions import col

from daybook.operators.latest import latest_per_key
from daybook.operators.partitioning import lookup_join, row_identity
from daybook.operators.staging import StagingModel
from daybook.records import DAY
from daybook.scratch import materialize, scratch_scope
from daybook.stores.daily import collect_distinct_dates
from daybook.stores.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def expire_snapshots(warehouse: Warehouse, model: StagingModel, keep_days: int) -> None:
    """Delete superseded rows from partitions older than the last `keep_days` calendar days.

    All rows tied for latest are retained. The latest rows are found using only the key and ranking
    columns, so only expired partitions are read in full. The job is safe to interrupt and rerun.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    join_keys = [model.key, *(sort_key.column for sort_key in model.ranking)]
    if DAY not in join_keys:
        raise ValueError(f"only a model that ranks snapshots by {DAY} can expire them")
    warehouse.finish_rewrites()
    days = warehouse.days()
    expired_days = [day for day in days if day <= days[-1] - timedelta(days=keep_days)]
    if not expired_days:
        return

    latest_df = latest_per_key(
        warehouse.read().select(*join_keys), [model.key], model.ranking
    )
    retained_keys_df = materialize(latest_df.filter(col(DAY).isin(expired_days)))
    days_to_rewrite = collect_distinct_dates(retained_keys_df)
    if days_to_rewrite:
        expired_df = warehouse.read(days_to_rewrite)
        retained_df = lookup_join(
            expired_df,
            retained_keys_df,
            join_keys,
            "left_semi",
            split_by=row_identity(expired_df),
            wide=True,
        )
        warehouse.rewrite_days(retained_df)
    days_to_delete = [day for day in expired_days if day not in days_to_rewrite]
    warehouse.delete_days(days_to_delete)
    log.info(
        "Thinned %d and emptied %d days of %s",
        len(days_to_rewrite),
        len(days_to_delete),
        warehouse.table,
    )
