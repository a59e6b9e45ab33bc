"""Restore the raw table from the landing area, or roll the warehouse back to a point in time."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.functions.calendar import day_key, utc_date, utc_day
from flatmart.models.changes import deduplicate_reloads
from flatmart.operators.reuse import materialize
from flatmart.plans.build import (
    build_warehouse,
    store_test_report,
    evaluate_test_report,
)
from flatmart.plans.runs import RunOutcome, Run
from flatmart.sources.filesystem import Location
from flatmart.sources.journal import JournalAction
from flatmart.sources.landing import LANDING_KEY, read_with_landing_key
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class IncompleteLandingError(RuntimeError):
    """Raised when the landing folders are missing data that was loaded into the raw table."""


def restore_raw(warehouse: Warehouse, force: bool = False) -> None:
    """Rebuild the raw table by replaying the journal over the landing folders.

    Fails without writing if a folder is corrupt or contains a row from another date. Unless `force`
    is set, it also fails if a journaled load has no folder, or if any load would lose rows.
    """
    restored = _replay_journal(warehouse, force)
    if not force and not warehouse.raw.prepare().is_empty():
        existing = warehouse.raw.read().selectExpr("ingested_at", "1 AS lost")
        signed_counts = existing.union(restored.selectExpr("ingested_at", "-1"))
        count_diffs = signed_counts.groupBy("ingested_at").agg(
            F.sum("lost").alias("lost")
        )
        if incomplete_load_count := count_diffs.filter("lost > 0").count():
            raise IncompleteLandingError(
                f"the raw table has rows of {incomplete_load_count} loads that were not landed"
            )
    warehouse.raw.rewrite(restored)


def _replay_journal(warehouse: Warehouse, force: bool) -> DataFrame:
    def read_folders(folders: list[Location]) -> DataFrame:
        df = read_with_landing_key(warehouse.spark, folders, warehouse.raw.schema)
        matches_folder_date = F.col(LANDING_KEY) == day_key(utc_day("ingested_at"))
        assertion = F.assert_true(
            matches_folder_date, "a landed row is in the folder of another day"
        )
        return df.filter(assertion.isNull()).drop(LANDING_KEY)

    folders_by_load = warehouse.journal.folders()
    restored = read_folders([])
    pending_folders = folders_by_load.get(None, [])
    replayed_loads = set()
    for action, subject in warehouse.journal.actions():
        if action is JournalAction.REPAIR:
            restored = materialize(
                deduplicate_reloads(restored.union(read_folders(pending_folders)))
            )
            pending_folders = []
        elif action is JournalAction.ROLLBACK:
            restored = restored.union(read_folders(pending_folders)).filter(
                _is_ingested_as_of(int(subject))
            )
            pending_folders = []
        elif subject not in folders_by_load and not force:
            raise IncompleteLandingError(f"load {subject} has no landed folder")
        elif subject not in replayed_loads:
            replayed_loads.add(subject)
            pending_folders = (
                pending_folders if action is JournalAction.APPEND else []
            ) + folders_by_load.get(subject, [])
    return restored.union(read_folders(pending_folders))


def _is_ingested_as_of(cutoff_micros: int) -> Column:
    return F.unix_micros("ingested_at") <= cutoff_micros


def roll_back(
    warehouse: Warehouse, as_of: datetime, lookup_snapshots: DataFrame
) -> RunOutcome:
    """Roll the raw table, the lookup and the marts back to their state at `as_of`, and test them.

    `lookup_snapshots` holds the lookup as written by each geocoding run. Only ingest-date
    partitions that lose rows are rewritten, and each removed load is logged. Unfinished runs of
    other jobs are abandoned, since resuming one would reapply its load. An interrupted rollback
    is safe to rerun.
    """
    Run.give_up_all(warehouse)
    cutoff_micros = (as_of - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    raw = warehouse.raw.prepare()
    is_retained = _is_ingested_as_of(cutoff_micros)
    recent_rows = raw.read_with_partition().filter(
        F.col("ingest_date") >= utc_date(as_of)
    )
    removed_loads = materialize(
        recent_rows.filter(~is_retained).groupBy("ingested_at").count()
    )
    for load in removed_loads.select(
        F.to_json(F.struct("*"), {"timeZone": "UTC"})
    ).toLocalIterator():
        log.warning("removing load %s", load[0])
    log.info(
        "loads removed: %d, rows: %s",
        *removed_loads.selectExpr("count(*)", "sum(count)").first(),
    )
    raw.revise_partitions_of(removed_loads, lambda df: df.filter(is_retained))
    warehouse.journal.record(JournalAction.ROLLBACK, str(cutoff_micros))

    snapshot_time = (
        lookup_snapshots.filter(F.col("geocoded_at") <= as_of)
        .select(F.max("geocoded_at"))
        .scalar()
    )
    warehouse.lookup.rewrite(
        lookup_snapshots.filter(F.col("geocoded_at") == snapshot_time)
    )
    build_warehouse(warehouse, utc_date(as_of))
    store_test_report(warehouse)
    return evaluate_test_report(warehouse)
