"""Test interruption, recovery and idempotency of full and incremental refreshes."""

import re
from datetime import UTC, date, datetime, timedelta

import pytest

from flatmart import schemas
from flatmart.geocoding.gazetteer import GazetteerGeocoder
from flatmart.models.marts import price_trends
from flatmart.models.staging import stage_prices
from flatmart.plans import incremental, refresh, repair
from flatmart.plans.build import build_models, build_warehouse, read_warehouse_models
from flatmart.plans.runs import RunOutcome, Run
from flatmart.quality.suite import run_suite
from flatmart.sources.filesystem import Location
from flatmart.sources.warehouse import Warehouse
from tests.support import (
    HEADER,
    INGESTED_AT,
    SimulatedCrash,
    assert_same_rows,
    make_csv_line,
    make_download_lines,
    executed_plan,
    snapshot_files,
    make_df,
    make_sale,
    stop,
    make_lookup_row,
    to_sorted_tuples,
)

# The next day starts a new month, so using the restart date as the run date would change the marts.
LATE_EVENING = datetime(2026, 1, 31, 23, 59, 0, 1, tzinfo=UTC)
NEXT_MORNING = LATE_EVENING + timedelta(hours=8)
SECOND_LOAD, THIRD_LOAD = (INGESTED_AT + timedelta(days=days) for days in (30, 60))


@pytest.fixture
def geocoder(spark):
    points = [
        (n, name, "1", 3.0, 4.0)
        for n, name in enumerate(["MILL RD", "NEW RD", "FAILED RD"])
    ]
    return GazetteerGeocoder(make_df(spark, points, schemas.GAZETTEER))


def snapshot_tables(warehouse: Warehouse) -> dict:
    tables = {"raw": warehouse.raw, "lookup": warehouse.lookup, **warehouse.marts}
    return {name: to_sorted_tuples(table.read()) for name, table in tables.items()}


def test_resumed_run_keeps_original_timestamp_and_skips_completed_steps(
    warehouse, caplog
):
    completed = []
    steps = {name: lambda name=name: completed.append(name) for name in "abc"}
    with pytest.raises(SimulatedCrash):
        Run.open(warehouse, "job", LATE_EVENING).complete(steps | {"b": stop})
    assert completed == ["a"] and "step b" in caplog.text

    resumed_run = Run.open(warehouse, "job", NEXT_MORNING)
    assert resumed_run.time == LATE_EVENING
    assert resumed_run.complete(steps) and completed == ["a", "b", "c"]
    assert Run.open(warehouse, "job", NEXT_MORNING).time == NEXT_MORNING
    assert Run.open(warehouse, "job", INGESTED_AT, resume=False).time == INGESTED_AT


def test_resumed_full_refresh_matches_uninterrupted_run(
    spark, warehouse, geocoder, monkeypatch
):
    csv_lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(),
        make_csv_line(month="2025-06", street_name="NEW RD"),
    ]
    lines_df = make_df(spark, make_download_lines(csv_lines), schemas.DOWNLOAD_LINES)

    def crash_mid_build(*_args):
        partial_df = make_df(spark, [(date(1999, 1, 1),)], schemas.MART_BY_MONTH)
        warehouse.mart_by_month.replace(partial_df)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh.build, "build_marts", crash_mid_build)
        refresh.full_refresh(lines_df, geocoder, warehouse, LATE_EVENING)
    assert warehouse.test_report.is_empty()
    landing_snapshot = snapshot_files((warehouse.root / "landing").path)

    assert (
        refresh.full_refresh(lines_df, geocoder, warehouse, NEXT_MORNING)
        is RunOutcome.PASSED
    )
    assert snapshot_files((warehouse.root / "landing").path) == landing_snapshot
    assert warehouse.mart_affordability.read().first().transaction_count == 3

    resumed_snapshot = snapshot_tables(warehouse)
    assert (
        refresh.full_refresh(lines_df, geocoder, warehouse, LATE_EVENING)
        is RunOutcome.PASSED
    )
    assert snapshot_tables(warehouse) == resumed_snapshot


def test_incremental_refresh_recovers_from_crash_after_every_step(
    spark, warehouse, geocoder, monkeypatch, tmp_path
):
    existing_rows = [
        make_sale(),
        make_sale(month="2024-05"),
        make_sale(month="2020-01", street_name="FAILED RD"),
    ]
    late_rows = [make_sale(resale_price="1", ingested_at=SECOND_LOAD)] * 2
    new_rows = [
        make_sale(
            month="2025-01", town=None, street_name="NEW RD", ingested_at=SECOND_LOAD
        )
    ]
    duplicate_rows = [
        make_sale(ingested_at=SECOND_LOAD),
        make_sale(resale_price="1", ingested_at=THIRD_LOAD),
    ]
    batch_df = make_df(spark, late_rows + new_rows + duplicate_rows)
    lookup_rows = [
        make_lookup_row("MILL RD"),
        make_lookup_row("FAILED RD", None, None, "ERROR"),
    ]
    warehouse.raw.replace(make_df(spark, existing_rows))
    warehouse.lookup.replace(make_df(spark, lookup_rows, schemas.LOOKUP))
    build_models(warehouse.raw.read(), warehouse.lookup.read(), warehouse)

    original_touch = Location.touch
    failed_markers = []

    def crash_before_done_marker(marker: Location) -> None:
        if marker.path.endswith(".done") and marker not in failed_markers:
            failed_markers.append(marker)
            raise SimulatedCrash
        original_touch(marker)

    with monkeypatch.context() as patch:
        patch.setattr(Location, "touch", crash_before_done_marker)
        for _ in range(6):
            with pytest.raises(SimulatedCrash):
                incremental.incremental_refresh(
                    batch_df, geocoder, warehouse, LATE_EVENING
                )
        outcome = incremental.incremental_refresh(
            batch_df, geocoder, warehouse, NEXT_MORNING
        )
    assert outcome is RunOutcome.TESTS_FAILED

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    geocoded_rows = [
        make_lookup_row(name, 3.0, 4.0, geocoded_at=LATE_EVENING)
        for name in ("NEW RD", "FAILED RD")
    ]
    rebuilt.raw.replace(make_df(spark, existing_rows + late_rows + new_rows))
    rebuilt.lookup.replace(
        make_df(spark, [make_lookup_row("MILL RD"), *geocoded_rows], schemas.LOOKUP)
    )
    build_models(
        rebuilt.raw.read(), rebuilt.lookup.read(), rebuilt, LATE_EVENING.date()
    )
    assert snapshot_tables(warehouse) == snapshot_tables(rebuilt)

    incremental.incremental_refresh(batch_df, geocoder, warehouse, LATE_EVENING)
    assert snapshot_tables(warehouse) == snapshot_tables(rebuilt)


def test_incremental_refresh_matches_full_rebuild_and_validates_all_rows(
    spark, warehouse, geocoder
):
    existing_rows = [
        make_sale(flat_type="LOFT"),
        make_sale(month="2020-01", street_name="NEW RD"),
        make_sale(month=None),
    ]
    warehouse.raw.replace(make_df(spark, existing_rows))
    warehouse.lookup.replace(
        make_df(spark, [make_lookup_row("MILL RD")], schemas.LOOKUP)
    )
    build_warehouse(warehouse)
    warehouse.raw.append(make_df(spark, [make_sale(month="2019-01")]))
    new_rows = [
        make_sale(month="2024-03", flat_type="LOFT", floor_area_sqm="?"),
        make_sale(month="soon"),
    ]
    batch_rows = [
        row | {"ingested_at": SECOND_LOAD} for row in existing_rows + new_rows
    ]
    incremental.incremental_refresh(
        make_df(spark, batch_rows), geocoder, warehouse, SECOND_LOAD
    )
    updated_snapshot = snapshot_tables(warehouse)
    report = to_sorted_tuples(warehouse.test_report.read())

    assert len(updated_snapshot["raw"]) == 6
    assert report == to_sorted_tuples(run_suite(read_warehouse_models(warehouse)))
    build_warehouse(warehouse, SECOND_LOAD.date())
    assert snapshot_tables(warehouse) == updated_snapshot


def test_incremental_reads_prune_partitions_by_month_and_ingest_date(
    spark, warehouse, setting
):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    recent_sale = make_sale(month="2024-02", ingested_at=SECOND_LOAD)
    warehouse.raw.replace(
        make_df(
            spark,
            [make_sale(), recent_sale, make_sale(block="7", ingested_at=THIRD_LOAD)],
        )
    )
    warehouse.lookup.prepare()
    build_warehouse(warehouse)
    batch_df = make_df(spark, [recent_sale | {"ingested_at": THIRD_LOAD}])

    candidates_df = incremental.read_duplicate_candidates(batch_df, warehouse)
    prices_df = incremental.read_affected_month_prices(
        stage_prices(batch_df), warehouse
    )
    assert_same_rows(candidates_df, [recent_sale])
    assert re.search(
        r"PartitionFilters: [^]]*ingest_date#\d+ = 2024-03-04",
        executed_plan(candidates_df),
    )
    assert re.search(
        r"PartitionFilters: [^]]*month#\d+ = 2024-02-01", executed_plan(prices_df)
    )


def test_interrupted_batch_is_completed_before_next_batch(spark, warehouse, geocoder):
    first_sale = make_sale()
    second_sale = make_sale(
        month="2024-02", street_name="NEW RD", ingested_at=SECOND_LOAD
    )
    incremental.incremental_refresh(
        make_df(spark, [first_sale]), geocoder, warehouse, INGESTED_AT, "select"
    )
    incremental.incremental_refresh(
        make_df(spark, [second_sale]), geocoder, warehouse, SECOND_LOAD
    )
    assert_same_rows(warehouse.raw.read(), [first_sale, second_sale])
    geocoded_df = warehouse.mart_by_month.read().select("month", "latitude")
    assert_same_rows(geocoded_df, [(date(2024, 1, 1), 3.0), (date(2024, 2, 1), 3.0)])


def test_full_refresh_supersedes_interrupted_incremental_run(
    spark, warehouse, geocoder
):
    Run.open(warehouse, incremental.JOB_NAME, INGESTED_AT)
    lines_df = make_df(
        spark, make_download_lines([HEADER, make_csv_line()]), schemas.DOWNLOAD_LINES
    )
    refresh.full_refresh(lines_df, geocoder, warehouse, SECOND_LOAD, stop_after="load")
    assert Run.unfinished(warehouse, refresh.JOB) and not Run.unfinished(
        warehouse, incremental.JOB_NAME
    )


def test_merging_late_arriving_sale_also_updates_next_quarter_and_is_idempotent(
    spark, warehouse
):
    existing_df = make_df(
        spark, [make_sale(town=None, month=f"2024-{month}") for month in (1, 4, 7)]
    )
    late_df = make_df(spark, [make_sale(town=None, resale_price="1")])
    warehouse.mart_price_trends.replace(price_trends(stage_prices(existing_df)))

    staged_dfs = stage_prices(late_df), stage_prices(existing_df.union(late_df))
    changes_df = incremental.merge_price_trends(*staged_dfs, warehouse)
    expected = [(date(2024, 1, 1), "updated"), (date(2024, 4, 1), "updated")]
    assert_same_rows(changes_df.select("quarter", "action"), expected)
    assert incremental.merge_price_trends(*staged_dfs, warehouse).isEmpty()
    rebuilt_df = price_trends(stage_prices(existing_df.union(late_df)))
    assert_same_rows(warehouse.mart_price_trends.read(), rebuilt_df)


def test_each_load_appends_only_months_after_the_high_water_mark(spark, warehouse):
    warehouse.raw.replace(
        make_df(spark, [make_sale(month="2024-01", resale_price=None)])
    )
    added_rows = [make_sale(month="2024-03", ingested_at=SECOND_LOAD)] * 2
    added_rows += [make_sale(month="2024-4", ingested_at=THIRD_LOAD)]
    skipped_rows = [
        make_sale(month=m, ingested_at=THIRD_LOAD)
        for m in ("2024-02", "2024-03", "later", None)
    ]
    batch_df = make_df(spark, added_rows + skipped_rows)

    result = incremental.append_new_months(batch_df, warehouse)
    assert (result.added, result.skipped) == (3, 4)
    assert incremental.append_new_months(batch_df, warehouse).added == 0
    assert_same_rows(warehouse.raw.read(), [make_sale(resale_price=None), *added_rows])


def test_records_are_compared_by_exact_text(spark, warehouse):
    warehouse.raw.replace(make_df(spark, [make_sale(block=None)]))
    batch_rows = [
        make_sale(block=block, ingested_at=SECOND_LOAD) for block in (None, "", " ")
    ]
    batch_df = make_df(spark, batch_rows)
    assert incremental.append_new_records(batch_df, warehouse).skipped == 1
    assert incremental.append_new_records(batch_df, warehouse).added == 0
    assert_same_rows(warehouse.raw.read(), [make_sale(block=None), *batch_rows[1:]])


def test_remove_reloads_keeps_duplicates_within_a_load_and_is_idempotent(
    spark, warehouse
):
    warehouse.raw.replace(
        make_df(spark, [make_sale()] * 2 + [make_sale(ingested_at=SECOND_LOAD)] * 3)
    )
    first_day_files = snapshot_files(
        (warehouse.raw.location / "ingest_date=2024-02-03").path
    )
    assert [repair.remove_reloads(warehouse) for _ in range(2)] == [3, 0]
    assert_same_rows(warehouse.raw.read(), [make_sale()] * 2)
    assert (
        first_day_files
        and first_day_files.items()
        <= snapshot_files(warehouse.raw.location.path).items()
    )


def test_lookup_upsert_is_idempotent(spark, warehouse, geocoder):
    existing_rows = [
        make_lookup_row("MILL RD"),
        make_lookup_row("FAILED RD", None, None, "ERROR"),
    ]
    warehouse.lookup.replace(make_df(spark, existing_rows, schemas.LOOKUP))
    batch_df = make_df(spark, [make_sale(), make_sale(street_name="NEW RD")])
    geocoded_rows = [
        make_lookup_row(name, 3.0, 4.0, geocoded_at=SECOND_LOAD)
        for name in ("FAILED RD", "NEW RD")
    ]
    for run_time, expected_count in {SECOND_LOAD: 2, THIRD_LOAD: 0}.items():
        assert (
            incremental.upsert_lookup(batch_df, geocoder, warehouse, run_time).count()
            == expected_count
        )
        assert_same_rows(
            warehouse.lookup.read(), [make_lookup_row("MILL RD"), *geocoded_rows]
        )


def test_restatement_overwrites_only_restated_month_partitions(spark, warehouse):
    table = warehouse.staged_by_month
    february_sale = make_sale(month="2024-02")
    table.replace(
        stage_prices(make_df(spark, [make_sale(), february_sale, february_sale]))
    )
    january_files = snapshot_files((table.location / "month=2024-01-01").path)
    months = ("2024-01", "2024-02")
    batch_rows = [
        make_sale(month=month, resale_price="7", ingested_at=SECOND_LOAD)
        for month in months
    ]
    for _ in range(2):
        repair.apply_restatement(
            make_df(spark, batch_rows), date(2024, 2, 1), warehouse
        )
    assert_same_rows(table.read().select("resale_price"), [(400_000.0,), (7.0,)])
    assert (
        january_files
        and snapshot_files((table.location / "month=2024-01-01").path) == january_files
    )
