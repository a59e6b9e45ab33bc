"""Dashboard views, each computed from only the sales that its filters require.

If the marts are already stored in a warehouse, pass them to `analytics.dashboard` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from flatmart.analytics import dashboard
from flatmart.analytics.dashboard import NO_FILTERS, Filters
from flatmart.models import marts
from flatmart.operators.reuse import materialize
from flatmart.operators.sizes import limit_split_size
from flatmart.queries.geocoding import street_points
from flatmart.queries.inputs import read_staged_prices
from flatmart.queries.models import sale_features, stage_locations
from flatmart.queries.settings import (
    AS_OF,
    PRICE_TREND_FILTERS,
    QUARTERLY_CHANGE_FILTERS,
)


def _build_filtered_monthly_mart(
    spark: SparkSession, data_dir: str, filters: Filters
) -> DataFrame:
    filtered_prices = filters.apply(read_staged_prices(spark, data_dir), "month")
    return marts.by_month(filtered_prices, stage_locations(spark, data_dir))


def dash_price_trend(
    spark: SparkSession, data_dir: str, filters: Filters = PRICE_TREND_FILTERS
) -> DataFrame:
    """Return the median price over time, by town and flat type."""
    return dashboard.price_trend(_build_filtered_monthly_mart(spark, data_dir, filters))


def dash_affordability(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compare and rank towns by price per square metre, within each flat type."""
    mart = marts.affordability(
        filters.apply(read_staged_prices(spark, data_dir)), AS_OF
    )
    return dashboard.town_comparison(mart)


def dash_geo_points(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return map points coloured by price."""
    monthly_mart = _build_filtered_monthly_mart(spark, data_dir, filters)
    with limit_split_size(monthly_mart):
        monthly_mart = materialize(monthly_mart)
    return dashboard.map_points(monthly_mart)


def dash_qoq(
    spark: SparkSession, data_dir: str, filters: Filters = QUARTERLY_CHANGE_FILTERS
) -> DataFrame:
    """Return quarter-over-quarter price changes."""
    # Apply the date filter last: the first quarter in range is compared with an earlier one.
    mart = marts.price_trends(filters.apply(read_staged_prices(spark, data_dir)))
    return dashboard.quarterly_change(mart, filters)


def dash_price_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale count and median price per square metre by cell and year, at two zoom levels."""
    return dashboard.price_heatmap(
        sale_features(spark, data_dir), street_points(spark, data_dir)
    )


def dash_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact medians and totals for every combination of year, town and flat type filters."""
    return dashboard.price_cube(sale_features(spark, data_dir))
