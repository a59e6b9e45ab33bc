"""Test that sketch-based estimates match exact results within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from flatmart import schemas
from flatmart.analytics import summaries
from flatmart.models import marts
from flatmart.queries import market, models
from flatmart.queries.sql import statement
from tests.support import assert_matches_sql, make_df, run_sql


def compute_exact_rollup(
    aggregates: str, data_dir: str, condition: str = "true"
) -> dict:
    rollup = run_sql(
        f"SELECT sale_year, town, {aggregates} FROM ({statement('sales_by_year')})"
        f" WHERE {condition} GROUP BY CUBE (sale_year, town)",
        data_dir,
    )
    return {(row["sale_year"], row["town"]): row for row in rollup.to_pylist()}


@pytest.fixture
def many_sales(spark):
    """Return one month of sales in one town, with shuffled prices from 1 to 200,000.

    The group is far larger than the capacity of any sketch.
    """
    return spark.range(0, 200_000, 1, 8).selectExpr(
        "DATE '2024-01-01' AS month",
        "'A' AS town",
        "'4 ROOM' AS flat_type",
        "string(id div 4) AS street_name",
        "string(id % 2) AS block",
        "100D AS floor_area_sqm",
        "double(id * 7919 % 200000 + 1) AS resale_price",
    )


def test_approx_median_of_small_group_is_exact(spark, odd_data):
    mart_df = models.approx_mart_medians(spark, odd_data)
    assert_matches_sql(mart_df, statement("mart_by_month"), odd_data)


@pytest.mark.parametrize("accuracy", [100, marts.DEFAULT_MEDIAN_ACCURACY])
def test_approx_median_of_large_group_is_within_error_bound(
    spark, many_sales, accuracy
):
    mart_df = marts.by_month(many_sales, make_df(spark, [], schemas.LOOKUP), accuracy)
    assert abs(mart_df.first().median_resale_price - 100_000) <= 200_000 / accuracy


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_percentile_rank_error_is_within_two_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rollup = compute_exact_rollup(
        "list_sort(list(resale_price)) AS prices", data_dir
    )
    for row in market.approx_price_quantile_rollup(spark, data_dir).collect():
        prices = exact_rollup.pop((row.sale_year, row.town))["prices"]
        assert row.sale_count == len(prices)
        assert row.p10 <= row.p25 <= row.p50 <= row.p75 <= row.p90
        for name, fraction in summaries.PERCENTILES.items():
            min_rank = max(1, math.floor((fraction - 0.02) * len(prices)))
            max_rank = math.ceil((fraction + 0.02) * len(prices))
            assert prices[min_rank - 1] <= row[name] <= prices[max_rank - 1]
    assert not exact_rollup


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_distinct_counts_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rollup = compute_exact_rollup(
        "count(*) AS sales, count(DISTINCT street_name) AS streets,"
        " count(DISTINCT (street_name, upper(block))) AS blocks",
        data_dir,
        "street_name <> '' AND block <> ''",
    )
    for row in market.approx_active_blocks(spark, data_dir).collect():
        counts = exact_rollup.pop((row.sale_year, row.town))
        assert row.sale_count == counts["sales"]
        assert row.street_estimate == pytest.approx(counts["streets"], rel=0.05, abs=2)
        assert row.block_estimate == pytest.approx(counts["blocks"], rel=0.05, abs=2)
    assert not exact_rollup


def test_sketches_of_large_group_stay_compact_and_accurate(many_sales):
    price_sketches_df = summaries.summarise_prices(many_sales)
    breadth_sketches_df = summaries.summarise_breadth(many_sales)
    assert price_sketches_df.select(F.length("prices")).first()[0] < 25_000
    assert breadth_sketches_df.select(F.length("blocks")).first()[0] < 17_000
    assert summaries.price_percentiles(price_sketches_df).first().p90 == pytest.approx(
        180_000, abs=2_000
    )
    assert summaries.market_breadth(
        breadth_sketches_df
    ).first().block_estimate == pytest.approx(100_000, 0.03)
