"""Tests for staging, marts, data quality checks and dashboard filters, with hand-computed cases."""

from datetime import date

import pytest

from flatmart import schemas
from flatmart.analytics import dashboard, market
from flatmart.analytics.comparables import ComparableCriteria, estimate_sale_values
from flatmart.functions.calendar import utc_now
from flatmart.models import marts
from flatmart.models.staging import stage_locations, stage_prices
from flatmart.plans import build
from flatmart.plans.runs import RunOutcome
from flatmart.queries.models import sale_features
from flatmart.queries.sql import statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_sale,
    make_lookup_row,
)

AS_OF = date(2024, 6, 1)


def build_monthly_mart(spark, sales, lookup=()):
    locations_df = stage_locations(make_df(spark, lookup, schemas.LOOKUP))
    return marts.by_month(stage_prices(make_df(spark, sales)), locations_df)


def test_transaction_count_includes_unparseable_prices_but_excludes_nulls(spark):
    mart_df = build_monthly_mart(
        spark, [make_sale(resale_price="abc"), make_sale(resale_price=None)]
    )
    assert_same_rows(
        mart_df.drop(*marts.MONTH_GRAIN), [(1, None, None, None, 100.0, None, None)]
    )


def test_price_per_sqm_excludes_zero_and_unparseable_areas(spark):
    mart_df = build_monthly_mart(
        spark, [make_sale(floor_area_sqm=area) for area in ("0", "n/a", "80")]
    )
    assert_same_rows(
        mart_df.select("avg_price_per_sqm", "avg_floor_area_sqm"), [(5000.0, 40.0)]
    )


def test_duplicate_street_key_double_counts_sales_in_all_metrics(spark):
    sales = [
        make_sale(resale_price="900"),
        make_sale(street_name="OTHER RD", resale_price="300"),
    ]
    error_row = make_lookup_row("MILL RD", 9.0, status="ERROR")
    lookup = [
        make_lookup_row("Mill Rd", 1.0),
        make_lookup_row("MILL RD ", 4.0),
        error_row,
    ]
    metrics = build_monthly_mart(spark, sales, lookup).first()
    assert (metrics.transaction_count, metrics.latitude) == (3, 2.5)
    assert (metrics.avg_resale_price, metrics.median_resale_price) == (700, 900)


def test_affordability_uses_24_month_lookback_and_rounds_before_dividing(spark):
    months = ["2023-12", "2024-01", "2030-01"]
    prices_df = stage_prices(
        make_df(spark, [make_sale(month=m, floor_area_sqm="10.04") for m in months])
    )
    metrics = marts.affordability(prices_df, date(2026, 1, 31)).first()
    assert (metrics.transaction_count, metrics.affordability_index) == (2, 40_000)


def test_affordability_as_of_date_defaults_to_today(spark):
    year = utc_now().year
    prices_df = stage_prices(
        make_df(
            spark, [make_sale(month=f"{year - 3}-12"), make_sale(month=f"{year}-01")]
        )
    )
    assert marts.affordability(prices_df).first().transaction_count == 1


def test_qoq_change_spans_missing_quarters_but_is_null_after_null_or_zero(spark):
    prices = {
        "2023-02": "300",
        "2023-09": "400",
        "2023-10": "x",
        "2024-01": "0",
        "2024-04": "5",
    }
    sales = [
        make_sale(month=month, resale_price=price) for month, price in prices.items()
    ]
    trends = (
        marts.price_trends(stage_prices(make_df(spark, sales)))
        .orderBy("quarter")
        .collect()
    )
    assert [row.prev_quarter_median for row in trends] == [None, 300, 400, None, 0]
    assert [row.qoq_change_pct for row in trends] == [None, 33.33, None, None, None]


def test_unparseable_months_are_logged_or_raise_in_strict_mode(spark, caplog):
    raw_df = make_df(
        spark,
        [
            make_sale(),
            make_sale(month=None),
            make_sale(month="soon", resale_price=None),
        ],
    )
    assert build.check_months(raw_df) == 1
    assert "unreadable months: 1" in caplog.text
    with pytest.raises(ValueError, match="unreadable month"):
        build.check_months(raw_df, strict=True)


def test_build_is_idempotent_and_clean_data_passes_quality_checks(spark, warehouse):
    raw_df = make_df(spark, [make_sale()])
    lookup_df = make_df(spark, [make_lookup_row("MILL RD")], schemas.LOOKUP)
    build.build_models(raw_df, lookup_df, warehouse, AS_OF)
    models = build.build_models(raw_df, lookup_df, warehouse, AS_OF)
    build.store_test_report(warehouse, models)

    assert [model.count() for model in models.values()] == [1] * 5
    assert (
        spark.sql("FROM stage_prices JOIN stage_locations USING (street_name)").count()
        == 1
    )
    assert warehouse.test_report.read().filter("passed").count() == 24
    assert build.evaluate_test_report(warehouse) is RunOutcome.PASSED


def test_each_quality_check_type_detects_violations(spark, warehouse):
    raw_df = make_df(
        spark,
        [
            make_sale(street_name=None),
            make_sale(flat_type="LOFT"),
            make_sale(flat_type="loft"),
        ],
    )
    lookup_df = make_df(
        spark, [make_lookup_row("Ave 1"), make_lookup_row("AVE 1 ")], schemas.LOOKUP
    )
    build.store_test_report(
        warehouse, build.build_models(raw_df, lookup_df, warehouse, AS_OF)
    )
    assert_same_rows(
        warehouse.test_report.read().filter("NOT passed").drop("passed"),
        [
            ("stage_prices", "street_name", "not_null", 1),
            ("stage_prices", "flat_type", "accepted_values", 1),
            ("stage_locations", "street_name", "unique", 1),
        ],
    )
    assert build.evaluate_test_report(warehouse) is RunOutcome.TESTS_FAILED


def test_mart_preserves_existing_rows_when_input_is_corrupt(spark, warehouse, tmp_path):
    build.build_models(
        make_df(spark, [make_sale()]),
        make_df(spark, [], schemas.LOOKUP),
        warehouse,
        AS_OF,
    )
    (tmp_path / "damaged.parquet").write_text("made up: this is not Parquet")
    corrupt_df = spark.read.schema(schemas.LOOKUP).parquet(
        str(tmp_path / "damaged.parquet")
    )
    with pytest.raises(Exception, match="damaged.parquet"):
        build.build_models(
            make_df(spark, [make_sale(town="NEW")]), corrupt_df, warehouse, AS_OF
        )
    assert warehouse.mart_by_month.prepare().read().first().town == "ALDERBY"
    assert warehouse.mart_price_trends.read().first().town == "NEW"


@pytest.mark.parametrize(
    ("filters", "months"),
    [
        (dashboard.Filters(), [1, 2, 3]),
        (dashboard.Filters(towns=["A", "B"]), [1, 2]),
        (dashboard.Filters(towns=[]), []),
        (dashboard.Filters(flat_types=["3 ROOM"]), [1, 3]),
        (dashboard.Filters(start=date(2024, 2, 1)), [2, 3]),
        (dashboard.Filters(flat_types=["3 ROOM"], end=date(2024, 2, 1)), [1]),
    ],
)
def test_each_dashboard_filter_is_optional(spark, filters, months):
    series_keys = [("A", "3 ROOM"), ("B", None), (None, "3 ROOM")]
    rows = [(date(2024, month, 1), *key) for month, key in enumerate(series_keys, 1)]
    filtered_df = dashboard.price_trend(
        make_df(spark, rows, schemas.MART_BY_MONTH), filters
    )
    assert sorted(row.month.month for row in filtered_df.collect()) == months


def test_pareto_frontier_treats_tied_towns_consistently(spark):
    optimal = [("a", 1, 1.1), ("twin of a", 1, 1.1), ("b", 3, 1.5)]
    dominated = [
        ("slower", 1, 1.0),
        ("dearer", 2, 1.1),
        ("twin of dearer", 2, 1.1),
        ("both", 4, 1.2),
    ]
    df = make_df(
        spark,
        optimal + dominated,
        "town string, end_median double, growth_ratio double",
    )
    result_df = market.pareto_optimal_towns(df.selectExpr("*", "'4 ROOM' AS flat_type"))
    assert {row.town for row in result_df.collect()} == {town for town, *_ in optimal}


@pytest.mark.parametrize("busy_above", [0, 1_000_000], ids=["all busy", "all quiet"])
def test_both_valuation_strategies_match_reference_sql(spark, odd_data, busy_above):
    estimates_df = estimate_sale_values(
        sale_features(spark, odd_data), ComparableCriteria(busy_above=busy_above)
    )
    assert_matches_sql(estimates_df, statement("comparable_sales_value"), odd_data)
