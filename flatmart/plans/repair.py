"""Repair stored data by deduplicating reloaded rows and applying restated months."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.models.changes import counted_first_loads, get_restated_rows
from flatmart.models.staging import stage_prices
from flatmart.operators.copies import repeat_rows
from flatmart.operators.joins import filter_by_keys
from flatmart.operators.reuse import materialize
from flatmart.operators.sizes import fits_one_task
from flatmart.sources.journal import JournalAction
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def remove_reloads(warehouse: Warehouse) -> int:
    """Deduplicate the raw table, keeping only the rows from each record's first load.

    Only ingest-date partitions with duplicates are rewritten. Returns the number of rows removed.
    """
    raw = warehouse.raw.prepare()
    first_loads = materialize(counted_first_loads(raw.read()))
    signed_counts = raw.read().selectExpr("ingested_at", "1L AS lost")
    signed_counts = signed_counts.union(
        first_loads.selectExpr("ingested_at", "-copies")
    )
    duplicate_counts = signed_counts.groupBy("ingested_at").agg(
        F.sum("lost").alias("lost")
    )
    duplicate_counts = materialize(duplicate_counts.filter("lost > 0"))

    def keep_first_loads(existing: DataFrame) -> DataFrame:
        return repeat_rows(filter_by_keys(first_loads, existing, ["ingested_at"]))

    # Skip the shuffle for large tables: their records are already grouped into month ranges, so
    # each task writes to only a few ingest-date partitions.
    raw.revise_partitions_of(
        duplicate_counts, keep_first_loads, regroup=fits_one_task(raw.read())
    )
    warehouse.journal.record(JournalAction.REPAIR)
    removed_count = duplicate_counts.agg(F.sum("lost")).first()[0] or 0
    log.info("removed %d reloaded rows", removed_count)
    return removed_count


def apply_restatement(batch: DataFrame, since: date, warehouse: Warehouse) -> DataFrame:
    """Overwrite the staged months from `since` onward that appear in the batch's latest load.

    Only those month partitions are written. Returns the staged rows they now contain.
    """
    restated = materialize(stage_prices(get_restated_rows(batch, since)))
    warehouse.staged_by_month.replace_partitions(restated, regroup=True)
    return restated
