"""Apply a new batch to a warehouse incrementally, without a full rebuild."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart import schemas
from flatmart.geocoding.lookup import Geocoder, build_lookup, streets_to_search
from flatmart.models import changes, marts
from flatmart.models.marts import MONTH_GRAIN, QUARTER_GRAIN
from flatmart.models.staging import (
    clean_rows,
    find_invalid_month_rows,
    select_staged_prices,
    stage_locations,
)
from flatmart.operators.joins import join_lookup, join_null_safe, filter_by_keys
from flatmart.operators.reuse import materialize
from flatmart.operators.tasks import run_concurrently
from flatmart.plans import build
from flatmart.plans.runs import RunOutcome, Run
from flatmart.sources.tables import Table
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB_NAME = "incremental_refresh"


@dataclass(frozen=True)
class AppendResult:
    """The rows appended to the raw table, with counts of the batch rows added and skipped."""

    rows: DataFrame
    added: int
    skipped: int


def _append(
    new_rows: DataFrame, batch: DataFrame, warehouse: Warehouse
) -> AppendResult:
    new_rows = warehouse.raw.append_and_read(new_rows)
    added_count = new_rows.count()
    result = AppendResult(new_rows, added_count, batch.count() - added_count)
    log.info("added %d rows to the raw table, skipped %d", result.added, result.skipped)
    return result


def append_new_months(batch: DataFrame, warehouse: Warehouse) -> AppendResult:
    """Append months after the high-water mark. Cheap, but misses late and corrected rows."""
    high_water_mark = changes.get_latest_month(warehouse.raw.prepare().read())
    log.info("latest stored month: %s", high_water_mark)
    return _append(changes.filter_new_months(batch, high_water_mark), batch, warehouse)


def append_new_records(batch: DataFrame, warehouse: Warehouse) -> AppendResult:
    """Append only the records that are not already stored, regardless of month."""
    return _append(
        changes.filter_new_records(warehouse.raw.prepare().read(), batch),
        batch,
        warehouse,
    )


def compute_lookup_changes(
    transactions: DataFrame, lookup: DataFrame, geocoder: Geocoder, run_time: datetime
) -> DataFrame:
    """Geocode new and previously failed streets, and return their lookup rows with an `action`."""
    pending_streets = materialize(streets_to_search(transactions, lookup))
    return build_lookup(pending_streets.drop("action"), geocoder, run_time).join(
        pending_streets, "street_name"
    )


def upsert_lookup(
    transactions: DataFrame,
    geocoder: Geocoder,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Upsert the rows from `compute_lookup_changes` into the lookup table, and return them."""
    existing = warehouse.lookup.prepare().read()
    changed_rows = materialize(
        compute_lookup_changes(transactions, existing, geocoder, run_time)
    )
    warehouse.lookup.upsert(changed_rows.drop("action"), ["street_name"])
    return changed_rows


def merge_price_trends(
    new_sales: DataFrame, prices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the trends mart for staged `new_sales`, and return the changes with their `action`.

    Medians are not additive, so quarters with new sales are recomputed. `prices` must include the
    new sales, but need only cover those quarters. Changes against previous quarters are derived
    from the mart alone.
    """
    existing = warehouse.mart_price_trends.prepare().read()
    affected_sales = filter_by_keys(
        marts.with_quarter(prices), marts.with_quarter(new_sales), QUARTER_GRAIN
    )
    recomputed = materialize(marts.aggregate_quarterly_prices(affected_sales))
    unaffected = join_null_safe(
        existing, recomputed.select(*QUARTER_GRAIN), QUARTER_GRAIN, "anti"
    )
    merged = marts.with_quarterly_change(
        unaffected.select(*recomputed.columns).union(recomputed)
    )

    row_struct = F.struct(*existing.columns)
    before = existing.select(*QUARTER_GRAIN, row_struct.alias("before"))
    changed_rows = materialize(
        join_null_safe(merged, before, QUARTER_GRAIN, "left")
        .filter(~row_struct.eqNullSafe(F.col("before")))
        .selectExpr(
            *existing.columns, "if(before IS NULL, 'inserted', 'updated') AS action"
        )
    )
    warehouse.mart_price_trends.upsert(changed_rows.drop("action"), QUARTER_GRAIN)
    return changed_rows


def read_affected_month_prices(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read the staged sales for the months in `sales`, pruning all other partitions."""
    return select_staged_prices(warehouse.cleaned_rows.read_partitions_of(sales))


def merge_by_month(
    new_sales: DataFrame, lookup_changes: DataFrame, warehouse: Warehouse
) -> None:
    """Recompute and upsert the monthly groups with new sales or a newly geocoded street.

    Such a street may have sales in any month, so all months are scanned, but only in that case.
    """
    group_keys = new_sales.select(*MONTH_GRAIN)
    geocoded_streets = stage_locations(lookup_changes).select("street_name")
    if not geocoded_streets.isEmpty():
        all_sales = select_staged_prices(warehouse.cleaned_rows.read()).select(
            "street_name", *MONTH_GRAIN
        )
        group_keys = group_keys.union(
            join_lookup(all_sales, geocoded_streets, ["street_name"], "semi").drop(
                "street_name"
            )
        )
    group_keys = materialize(group_keys.distinct())
    affected_sales = filter_by_keys(
        read_affected_month_prices(group_keys, warehouse), group_keys, MONTH_GRAIN
    )
    recomputed = marts.by_month(
        affected_sales, stage_locations(warehouse.lookup.read())
    )
    warehouse.mart_by_month.upsert(recomputed, MONTH_GRAIN)


def read_duplicate_candidates(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Read only the raw ingest-date partitions that share a record hash with `batch`."""
    batch_keys = materialize(
        clean_rows(batch).select("month", "record_hash").distinct()
    )
    existing_hashes = warehouse.cleaned_rows.read_partitions_of(batch_keys).select(
        "record_hash", "ingested_at"
    )
    return warehouse.raw.read_partitions_of(
        join_lookup(existing_hashes, batch_keys, ["record_hash"], "semi")
    )


def incremental_refresh(
    batch: DataFrame,
    geocoder: Geocoder,
    warehouse: Warehouse,
    now: datetime | None = None,
    stop_after: str | None = None,
    *,
    strict: bool = False,
) -> RunOutcome:
    """Append new records, geocode new and failed streets, then update and test the marts.

    Only the month and ingest-date partitions affected by the batch are read. This requires an
    up-to-date build, so the warehouse is rebuilt first if its raw tables have changed since the
    last one. Invalid months in the batch are logged, and with `strict` they abort the run before
    anything is written.

    The new records are identified first and saved with the run. They cannot be recomputed once the
    tables start to change, and a resumed run needs them to finish its appends. If the interrupted
    run was for a different batch, it is completed first and a new run then processes this one.
    """
    if (
        build.report_invalid_months(find_invalid_month_rows(clean_rows(batch)).count())
        and strict
    ):
        log.error("%s: the batch was not added", RunOutcome.UNREADABLE_MONTHS.value)
        return RunOutcome.UNREADABLE_MONTHS
    is_resumed = Run.unfinished(warehouse, JOB_NAME) is not None
    run = Run.open(warehouse, JOB_NAME, now)
    raw = warehouse.raw.prepare()
    lookup = warehouse.lookup.prepare()
    new_records = Table(run.folder / "added_rows", schemas.RAW)
    lookup_changes = Table(run.folder / "searched_streets", schemas.LOOKUP)

    def find_new_records() -> DataFrame:
        if not build.is_current(warehouse):
            build.build_warehouse(warehouse, run.day)
        return changes.filter_new_records(
            read_duplicate_candidates(batch, warehouse), batch
        )

    def geocode_streets() -> None:
        incoming = batch.unionByName(new_records.read())
        lookup_changes.replace(
            compute_lookup_changes(incoming, lookup.read(), geocoder, run.time).drop(
                "action"
            )
        )

    def append_records() -> None:
        new_rows = new_records.read()
        attempt_markers = run.folder / "attempted"
        cleaned_rows = clean_rows(new_rows)
        failing_rows = build.failing_sales(select_staged_prices(cleaned_rows))
        run_concurrently(
            warehouse.spark,
            lambda: raw.append_once(new_rows, attempt_markers / "raw"),
            lambda: warehouse.cleaned_rows.append_once(
                cleaned_rows, attempt_markers / "cleaned", regroup=True
            ),
            lambda: warehouse.failing_sales.append_once(
                failing_rows, attempt_markers / "failing"
            ),
            lambda: warehouse.journal.add(
                new_rows, f"update-{run.folder.path.rpartition('/')[2]}"
            ),
        )

    def update_marts() -> None:
        group_keys = materialize(
            select_staged_prices(clean_rows(new_records.read()))
            .select(*MONTH_GRAIN)
            .distinct()
        )
        quarter_months = marts.with_quarter(group_keys).selectExpr(
            "explode(array(quarter, add_months(quarter, 1), add_months(quarter, 2))) AS month"
        )
        affordability = marts.affordability(
            select_staged_prices(warehouse.cleaned_rows.read()), run.day
        )
        run_concurrently(
            warehouse.spark,
            lambda: merge_by_month(group_keys, lookup_changes.read(), warehouse),
            lambda: merge_price_trends(
                group_keys,
                read_affected_month_prices(quarter_months, warehouse),
                warehouse,
            ),
            lambda: warehouse.mart_affordability.rewrite(affordability),
        )
        build.mark_current(warehouse)

    steps = {
        "select": lambda: new_records.replace(find_new_records()),
        "search": geocode_streets,
        "append": append_records,
        "lookup": lambda: lookup.upsert(lookup_changes.read(), ["street_name"]),
        # Rebuild fully on resume, since other jobs may have written while this run was stopped.
        "marts": (
            partial(build.build_warehouse, warehouse, run.day)
            if is_resumed
            else update_marts
        ),
        "test": lambda: build.store_test_report(warehouse),
    }
    if not run.complete(steps, stop_after):
        return RunOutcome.STOPPED
    if is_resumed and not find_new_records().isEmpty():
        return incremental_refresh(batch, geocoder, warehouse, now)
    return build.evaluate_test_report(warehouse)
