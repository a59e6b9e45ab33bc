"""Test each built-in query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from flatmart.analytics.dashboard import Filters
from flatmart.queries.catalog import QUERIES
from flatmart.queries.sql import statement
from tests import odd_tables
from tests.support import assert_matches_sql, make_sale

# These cannot be verified with SQL; the approximation, ML and publishing tests cover them.
QUERIES_WITHOUT_SQL = {
    "approx_active_blocks",
    "approx_mart_medians",
    "approx_price_quantile_rollup",
    "forecast_quarterly_median",
    "hedonic_price_model",
    "market_segment_clusters",
    "predict_resale_price",
    "publish_warehouse",
    "same_block_price_index",
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), statement(name), data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"publish_warehouse"}))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


def test_filters_select_rows_without_changing_qoq_values(spark, odd_data):
    filters = Filters(["VELMORA"], ["4 ROOM"], date(2024, 1, 1), date(2025, 10, 1))
    filtered_df = QUERIES["dash_qoq"](spark, odd_data, filters)
    predicate = "town = 'VELMORA' AND flat_type = '4 ROOM' AND quarter >= '2024-01-01'"
    assert_matches_sql(
        filtered_df, f"FROM ({statement('dash_qoq')}) WHERE {predicate}", odd_data
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []


def test_price_model_raises_without_training_data(spark, tmp_path):
    holdout_only_dir = odd_tables.write(
        tmp_path, {"resale_raw": [make_sale(month="2025-06")]}
    )
    with pytest.raises(ValueError, match="no sales before"):
        QUERIES["predict_resale_price"](spark, holdout_only_dir)


@pytest.mark.parametrize(
    "spoiled",
    [
        "SELECT * REPLACE (latitude + 1e-6 AS latitude) FROM ({})",
        "SELECT * REPLACE (lower(street_name) AS street_name) FROM ({})",
        "SELECT * REPLACE (candidate_count::INT AS candidate_count) FROM ({})",
        "SELECT * FROM ({}) ORDER BY street_name DESC OFFSET 1",
    ],
)
def test_sql_comparison_detects_small_differences(spark, small_data, spoiled):
    actual_df = QUERIES["street_points"](spark, small_data)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            actual_df, spoiled.format(statement("street_points")), small_data
        )
