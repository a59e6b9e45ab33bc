"""Test queries on small inputs against results calculated by hand from their intended behaviour."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from flatmart import schemas
from flatmart.geocoding.history import extend_history
from flatmart.quality import suite
from flatmart.queries.catalog import QUERIES
from tests import odd_tables
from tests.support import (
    HEADER,
    INGESTED_AT,
    assert_same_rows,
    make_csv_line,
    make_download_lines,
    make_df,
    make_sale,
    make_lookup_row,
)

JANUARY, FEBRUARY, APRIL, JULY, OCTOBER = (
    date(2024, month, 1) for month in (1, 2, 4, 7, 10)
)
IN_MARCH, IN_APRIL, IN_MAY = (
    INGESTED_AT + timedelta(days=days) for days in (30, 60, 90)
)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given inputs and selects result columns."""

    def run_query(name: str, columns: str, raw: list, **tables):
        data_dir = odd_tables.write(tmp_path, {"resale_raw": raw, **tables})
        return QUERIES[name](spark, data_dir).select(*columns.split())

    return run_query


def make_sales_at_prices(*prices_per_sqm: float, **overrides) -> list[dict]:
    """Build one default sale of 100 square metres for each price per square metre."""
    return [
        make_sale(resale_price=str(100 * price), **overrides)
        for price in prices_per_sqm
    ]


def make_station(station_id: int, latitude: float, opened_on: date | None) -> tuple:
    return station_id, "STATION", "Halt", latitude, 2.0, opened_on


def test_geocode_drift_includes_new_streets_and_streets_without_sales(query):
    def make_response(response_id: int, street_name: str, latitude: float) -> tuple:
        body = f'{{"results": [{{"LATITUDE": "{latitude}", "LONGITUDE": "2"}}]}}'
        return response_id, street_name, INGESTED_AT, 200, body

    latitudes = {"SAME": 1.0, "MOVED": 1.01, "NEW": 1.0, "UNSOLD": 1.0}
    result_df = query(
        "geocode_drift",
        "*",
        [make_sale(street_name=name) for name in ("SAME", "MOVED", "NEW", "SILENT")],
        street_locations=[
            make_lookup_row(name) for name in ("SAME", "MOVED", "UNSOLD", "SILENT")
        ],
        geocode_responses=[
            make_response(index, *item) for index, item in enumerate(latitudes.items())
        ],
    )
    expected = [
        ("NEW", "found", None),
        ("UNSOLD", "lost", None),
        ("SILENT", "lost", None),
    ]
    assert_same_rows(
        result_df, [*expected, ("MOVED", "moved", 0.01 * METRES_PER_DEGREE)]
    )


def test_volume_check_flags_missing_recent_and_doubled_months_but_ignores_mistyped_year(
    query,
):
    monthly_counts = {"STEADY": [30] * 6, "LOST": [30] * 4, "DOUBLED": [30] * 5 + [60]}
    raw = [
        make_sale(town=town, month=f"2023-{month}")
        for town, counts in monthly_counts.items()
        for month, count in enumerate(counts, 1)
        for _ in range(count)
    ]
    result_df = query(
        "check_monthly_volume", "*", [*raw, make_sale(town="STEADY", month="2203-06")]
    )
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    expected = [
        ("LOST", may, 0, 30.0),
        ("LOST", june, 0, 24.0),
        ("DOUBLED", june, 60, 30.0),
    ]
    assert_same_rows(result_df, expected)


def test_reporting_delay_counts_duplicates_within_a_load_but_not_reloads(query):
    april_load = [
        make_sale(ingested_at=IN_APRIL),
        make_sale(block="2", ingested_at=IN_APRIL),
    ]
    result_df = query(
        "reporting_delay",
        "*",
        [make_sale(), make_sale(), make_sale(block="1"), *april_load],
    )
    assert_same_rows(result_df, [(2024, 1, 3, 0.75), (2024, 3, 1, 1.0)])


def test_lease_consistency_check_has_one_year_tolerance(query):
    raw = [
        make_sale(remaining_lease=lease)
        for lease in ("65", "66 years", "67 years", "63", "long")
    ]
    result_df = query(
        "check_lease_consistency", "remaining_lease implied_commence_year", raw
    )
    assert_same_rows(result_df, [("67 years", 1992), ("63", 1988)])


def test_failed_rows_list_their_failed_tests(query):
    raw = [
        make_sale(),
        make_sale(town=None, flat_type="loft"),
        make_sale(month="never", town=None),
    ]
    result_df = query("failed_test_rows", "flat_type failed_tests", raw)
    assert_same_rows(result_df, [("LOFT", "not_null:town,accepted_values:flat_type")])


def test_only_malformed_lines_of_accepted_files_are_quarantined(query):
    lines = make_download_lines(
        [HEADER, make_csv_line(), '"open', ""], ["<html>", '"open']
    )
    result_df = query("load_quarantined_lines", "*", [], download_lines=lines)
    assert_same_rows(result_df, [("1", 3, '"open', "broken_quoting")])


def test_median_is_revised_by_late_arriving_sales_but_not_reloads(query):
    raw = make_sales_at_prices(4, 6) + make_sales_at_prices(
        4, 5, 9, ingested_at=IN_MARCH
    )
    raw += make_sales_at_prices(1, town="B") + make_sales_at_prices(
        1, town="B", ingested_at=IN_MARCH
    )
    columns = "first_count first_median final_count final_median revision_pct"
    assert_same_rows(
        query("median_revisions", columns, raw), [(2, 400.0, 4, 500.0, 25.0)]
    )


def test_load_audit_reports_late_arriving_rows_and_reruns(query):
    raw = [
        make_sale(),
        make_sale(),
        make_sale(month="2023-12"),
        make_sale(ingested_at=IN_MARCH),
    ]
    expected = [
        (INGESTED_AT, 3, date(2023, 12, 1), JANUARY, 1, 0, False),
        (IN_MARCH, 1, JANUARY, JANUARY, 1, 1, True),
    ]
    assert_same_rows(query("load_audit", "*", raw), expected)


def test_reconciliation_detects_join_fanout_from_duplicate_street(query):
    raw = [make_sale(), make_sale(), make_sale(resale_price=None), make_sale(month="?")]
    raw.append(make_sale(month="2024-05", street_name="OTHER"))
    lookup = [
        make_lookup_row("MILL RD"),
        make_lookup_row("Mill Rd "),
        make_lookup_row("OTHER"),
    ]
    assert_same_rows(
        query("reconcile_layers", "*", raw, street_locations=lookup),
        [
            (JANUARY, 3, 2, 1, 2, 4, False),
            (APRIL, 1, 1, 0, 1, 1, True),
            (None, 1, 0, 1, 0, 0, True),
        ],
    )
    result_df = query("check_duplicate_streets", "*", raw, street_locations=lookup)
    assert_same_rows(result_df, [("MILL RD", 2, 2, 2)])


def test_duplicate_mart_row_fails_grain_check(spark):
    rows = [(JANUARY, None, "4 ROOM")] * 2 + [(JANUARY, "A", "4 ROOM")]
    grain = {"mart": suite.GRAINS["mart_by_month"]}
    result_df = suite.check_grain(
        {"mart": make_df(spark, rows, schemas.MART_BY_MONTH)}, grain
    )
    assert_same_rows(result_df, [("mart", 3, 2, 1, 2, False)])


def test_outliers_are_strictly_outside_iqr_fences_and_require_minimum_group_size(query):
    raw = make_sales_at_prices(
        3, 4, 10, 10, 11, 11, 12, 12, 18, 19
    ) + make_sales_at_prices(1, 1, 1, 1, 1, 1, 99, town="B")
    result_df = query("price_outliers", "price_per_sqm q1 q3 side", raw)
    assert_same_rows(result_df, [(3.0, 10.0, 12.0, "low"), (19.0, 10.0, 12.0, "high")])


def test_calendar_trends_forward_fill_gaps_but_compare_only_observed_quarters(query):
    price_by_month = {"2024-01": 10, "2024-04": 11, "2025-01": 15}
    raw = [
        row
        for month, price in price_by_month.items()
        for row in make_sales_at_prices(price, month=month)
    ]
    columns = "quarter transaction_count carried_median qoq_change_pct yoy_change_pct"
    expected = [
        (JANUARY, 1, 1000.0, None, None),
        (APRIL, 1, 1100.0, 10.0, None),
        (JULY, 0, 1100.0, None, None),
        (OCTOBER, 0, 1100.0, None, None),
        (date(2025, 1, 1), 1, 1500.0, None, 50.0),
    ]
    assert_same_rows(query("price_trends_calendar", columns, raw), expected)


@pytest.mark.parametrize("unit", [1, 7])
def test_price_index_is_unaffected_by_flat_type_mix_shift_and_currency_unit(
    query, unit
):
    three_room = {"flat_type": "3 ROOM"}
    april = {"month": "2024-04"}
    raw = make_sales_at_prices(10 * unit, **three_room) * 3 + make_sales_at_prices(
        20 * unit
    )
    raw += (
        make_sales_at_prices(10 * unit, **three_room, **april)
        + make_sales_at_prices(25 * unit, **april) * 5
    )
    result_df = query(
        "mix_adjusted_price_index", "quarter sale_count link_ratio price_index", raw
    )
    assert_same_rows(result_df, [(JANUARY, 4, 1.0, 100.0), (APRIL, 6, 1.1, 110.0)])


def test_distance_band_uses_only_stations_open_at_time_of_sale(query):
    raw = (
        make_sales_at_prices(1)
        + make_sales_at_prices(2, month="2024-02")
        + make_sales_at_prices(3, street_name="FAR")
    )
    result_df = query(
        "station_distance_premium",
        "distance_band sale_count median_price_per_sqm",
        raw + make_sales_at_prices(4, street_name="UNLOCATED"),
        street_locations=[make_lookup_row("MILL RD"), make_lookup_row("FAR", 2.0)],
        amenities=[make_station(1, 1.001, FEBRUARY), make_station(2, 1.006, None)],
    )
    expected = [
        ("walk", 1, 1.0),
        ("near", 1, 2.0),
        ("none", 1, 3.0),
        ("unknown", 1, 4.0),
    ]
    assert_same_rows(result_df, expected)


def test_opening_effect_compares_growth_near_station_with_control_group(query):
    raw = make_sales_at_prices(10, 30, month="2023-01") + make_sales_at_prices(
        30, month="2025-01"
    )
    raw += make_sales_at_prices(10, 20, 40, month="2023-12", street_name="FAR")
    raw += make_sales_at_prices(30, month="2024-02", street_name="FAR")
    raw += (
        make_sales_at_prices(1)
        + make_sales_at_prices(1, month="2022-12")
        + make_sales_at_prices(1, month="2024-02", street_name="?")
    )
    result_df = query(
        "station_opening_effect",
        "*",
        raw + make_sales_at_prices(5, month="2024-02", town="B"),
        street_locations=[make_lookup_row("MILL RD"), make_lookup_row("FAR", 1.005)],
        amenities=[
            make_station(1, 1.001, date(2024, 1, 31)),
            make_station(2, 1.001, None),
        ],
    )
    expected = [
        (1, "ALDERBY", date(2024, 1, 31), 2, 1, 3, 1, 10.0, 30.0, 20.0, 30.0, 2.0),
        (1, "B", date(2024, 1, 31), 0, 1, 0, 0, None, 5.0, None, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_lookup_history_closes_version_when_street_changes_or_is_missing(query):
    run_times = [INGESTED_AT, IN_MARCH, IN_APRIL, IN_MAY]
    runs = [
        make_lookup_row("MOVES", latitude, geocoded_at=time)
        for latitude, time in zip([1.0, 1.0, None, 1.0], run_times)
    ]
    runs += [
        make_lookup_row("ABSENT", geocoded_at=time) for time in (INGESTED_AT, IN_APRIL)
    ]
    columns = "street_name version_no latitude valid_from valid_to"
    expected = [
        ("MOVES", 1, 1.0, INGESTED_AT, IN_APRIL),
        ("MOVES", 2, None, IN_APRIL, IN_MAY),
        ("MOVES", 3, 1.0, IN_MAY, None),
        ("ABSENT", 1, 1.0, INGESTED_AT, IN_MARCH),
        ("ABSENT", 2, 1.0, IN_APRIL, IN_MAY),
    ]
    history_df = query("street_lookup_history", "*", [], lookup_runs=runs)
    assert_same_rows(history_df.select(*columns.split()), expected)
    replayed_df = extend_history(
        history_df, make_df(history_df.sparkSession, runs, schemas.LOOKUP)
    )
    assert_same_rows(replayed_df, history_df)


def test_rollback_drops_later_loads_and_uses_lookup_as_of_cutoff(query):
    after_cutoff = datetime(2025, 11, 4, 0, 0, 0, 1, tzinfo=UTC)
    cutoff = after_cutoff - timedelta(microseconds=1)
    raw = [
        make_sale(),
        make_sale(ingested_at=cutoff),
        make_sale(town="LATER", ingested_at=after_cutoff),
    ]
    runs = [
        make_lookup_row("MILL RD", 5.0),
        make_lookup_row("MILL RD", 6.0, geocoded_at=after_cutoff),
    ]
    result_df = query(
        "rollback_warehouse", "town transaction_count latitude", raw, lookup_runs=runs
    )
    assert_same_rows(result_df, [("ALDERBY", 2, 5.0)])


def test_guarded_refresh_reports_outcome_of_each_run(query):
    accepted_file = [
        HEADER,
        make_csv_line(),
        make_csv_line(month="soon"),
        make_csv_line(month="soon", resale_price=""),
    ]
    result_df = query(
        "guarded_refresh",
        "*",
        [make_sale()] * 5,
        download_lines=make_download_lines(accepted_file, ["<html>"]),
    )
    expected = [
        (1, "refused", 1, None, 5, 0, 5),
        (2, "refused", 1, None, 5, 0, 5),
        (3, "stopped", 0, 1, 3, 1, 5),
        (4, "built", 1, 1, 3, 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_block_geocoding_falls_back_to_street_location(query):
    raw = [
        make_sale(block="7a"),
        make_sale(block="7A"),
        make_sale(block="07A"),
        make_sale(street_name="X"),
    ]
    points = [
        (index, "Mill Rd", "7a ", latitude, 4.0)
        for index, latitude in enumerate([99.0, 3.0, 5.0])
    ]
    tables = {"gazetteer": points, "street_locations": [make_lookup_row("MILL RD")]}
    result_df = query(
        "geocode_blocks", "block row_count latitude match_level", raw, **tables
    )
    expected = [
        ("7A", 2, 3.0, "block"),
        ("07A", 1, 1.0, "street"),
        ("12", 1, None, "none"),
    ]
    assert_same_rows(result_df, expected)


def test_growth_ranking_and_pareto_optimal_towns(query):
    towns = {
        "CHEAP": (2, 2, 5),
        "FAST": (1, 32, 5),
        "BEATEN": (2, 64, 5),
        "SMALL": (1, 99, 4),
    }
    raw = [
        row
        for town, (start_price, end_price, sale_count) in towns.items()
        for month, price in {"2020-12": start_price, "2025-01": end_price}.items()
        for row in make_sales_at_prices(price, town=town, month=month) * sale_count
    ]
    ranking_df = query("town_growth_ranking", "town annual_factor growth_rank", raw)
    assert_same_rows(
        ranking_df, [("FAST", 2.0, 1), ("BEATEN", 2.0, 1), ("CHEAP", 1.0, 3)]
    )
    assert_same_rows(
        query("affordable_growth_towns", "town", raw), [("CHEAP",), ("FAST",)]
    )


def test_sales_are_segmented_by_price_band_and_tercile(query):
    raw = make_sales_at_prices(999, 1_000, 1_999, 2_000, 10_000, 50_000)
    result_df = query("price_band_segments", "price_band cost_level share_of_year", raw)
    single_sale_bands = [
        (0, "low"),
        (100_000, "low"),
        (100_000, "middle"),
        (200_000, "middle"),
    ]
    assert_same_rows(
        result_df,
        [*[(*band, 1 / 6) for band in single_sale_bands], (1_000_000, "high", 1 / 3)],
    )


def test_top_sales_removes_duplicates_and_keeps_ties(query):
    raw = make_sales_at_prices(9, 9, 8, 7, 6, 5, 4) + make_sales_at_prices(
        5, block="13"
    )
    result_df = query("top_sales_per_town", "price_rank", raw)
    assert_same_rows(result_df, zip([1, 2, 3, 4, 5, 5]))


def test_trailing_year_window_spans_twelve_calendar_months(query):
    raw = (
        make_sales_at_prices(1, month="2023-01")
        + make_sales_at_prices(2, 3, month="2023-12")
        + make_sales_at_prices(9)
    )
    result_df = query(
        "trailing_year_median", "sale_count active_months median_price q3_price", raw
    )
    assert_same_rows(
        result_df, [(1, 1, 100.0, 100.0), (3, 2, 200.0, 300.0), (3, 2, 300.0, 900.0)]
    )


def test_premiums_are_relative_to_peer_group_median(query):
    raw = make_sales_at_prices(10, 10) + make_sales_at_prices(
        15, storey_range="10 TO 12", remaining_lease="unknown"
    )
    columns = "factor band_start sale_count median_relative_price"
    expected = [("storey", 5, 2, 1.0), ("storey", 10, 1, 1.5), ("lease", 60, 2, 1.0)]
    assert_same_rows(query("storey_and_lease_premium", columns, raw), expected)


def test_unknown_flat_types_and_quarantined_rows_are_reported(query):
    raw = [
        make_sale(flat_type=flat_type)
        for flat_type in (" 4 room", None, "", "4ROOM", "4room")
    ]
    result_df = query("check_flat_types", "flat_type row_count", raw)
    assert_same_rows(result_df, [("", 1), ("4ROOM", 2)])
    raw = [
        make_sale(resale_price="0"),
        make_sale(month=None, floor_area_sqm=""),
        make_sale(resale_price="much"),
    ]
    expected = [("month_null,area_unreadable", True), ("price_unreadable", False)]
    assert_same_rows(query("staging_quarantine", "faults dropped", raw), expected)


def test_corrected_sale_is_reported_as_removed_and_added(query):
    raw = make_sales_at_prices(1, 2, month="2025-11") + make_sales_at_prices(
        3, month="2025-10"
    )
    batch = make_sales_at_prices(
        1, 4, month="2025-11", ingested_at=IN_MARCH
    ) + make_sales_at_prices(5, month="2025-11")
    result_df = query(
        "source_change_report", "resale_price change_kind", raw, resale_batch=batch
    )
    assert_same_rows(result_df, [("200", "removed"), ("400", "added")])


def test_lookup_coverage_and_geocode_distance_outliers_are_reported(query):
    lookup = [
        make_lookup_row("A"),
        make_lookup_row("B"),
        make_lookup_row("C", 2.0),
        make_lookup_row("D", None, None, "ERROR"),
    ]
    raw = [make_sale(street_name=name) for name in [*"ABCCCCD", "a", None]]
    summary_df = query("geocode_run_summary", "*", raw, street_locations=lookup)
    assert_same_rows(summary_df, [(4, 3, 0, 1, 9, 2, 3)])
    outliers_df = query(
        "check_geocode_distance", "street_name distance_m", raw, street_locations=lookup
    )
    assert_same_rows(outliers_df, [("C", METRES_PER_DEGREE)])
