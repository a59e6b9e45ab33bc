"""Queries for market trends, rankings, indices and valuations."""

from pyspark.sql import DataFrame, SparkSession

from flatmart.analytics import comparables, indices, market, summaries, trends
from flatmart.models import marts
from flatmart.queries.inputs import read_staged_prices, overwrite_and_read
from flatmart.queries.models import sale_features
from flatmart.queries.settings import GROWTH_YEARS
from flatmart.sources.warehouse import Warehouse


def price_trends_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled quarterly series with quarter-over-quarter and year-over-year changes."""
    return trends.calendar_trends(
        marts.price_trends(read_staged_prices(spark, data_dir))
    )


def trailing_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price median and quartiles over a trailing twelve-month window."""
    return trends.trailing_quartiles(sale_features(spark, data_dir))


def town_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towns by five-year growth in price per square metre, within each flat type."""
    return market.growth_ranking(sale_features(spark, data_dir), *GROWTH_YEARS)


def affordable_growth_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the towns on the Pareto frontier of growth and affordability."""
    return market.pareto_optimal_towns(town_growth_ranking(spark, data_dir))


def price_band_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market size by year, flat type, price band and affordability level."""
    return market.price_band_segments(sale_features(spark, data_dir))


def storey_and_lease_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price premium for higher storeys and longer leases relative to similar sales."""
    return market.storey_and_lease_premium(sale_features(spark, data_dir))


def top_sales_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priced sales per town and year."""
    return market.top_sales(sale_features(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained quarterly price index per town, adjusted for the mix of flat types sold."""
    return indices.mix_adjusted_index(sale_features(spark, data_dir))


def same_block_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like quarterly index per town from repeat sales in the same block."""
    return indices.same_block_index(sale_features(spark, data_dir))


def comparable_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sold flat's value from recent comparable sales on the same street."""
    return comparables.estimate_sale_values(sale_features(spark, data_dir))


def approx_price_quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly price sketches, and roll them up to percentiles by year, town and overall."""
    table = Warehouse.scratch(spark).table(
        "summaries/prices", summaries.PRICE_SUMMARY_SCHEMA
    )
    monthly_sketches = summaries.summarise_prices(sale_features(spark, data_dir))
    return summaries.price_percentiles(overwrite_and_read(table, monthly_sketches))


def approx_active_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate distinct streets and blocks by year, town and overall."""
    table = Warehouse.scratch(spark).table(
        "summaries/breadth", summaries.BREADTH_SUMMARY_SCHEMA
    )
    monthly_sketches = summaries.summarise_breadth(sale_features(spark, data_dir))
    return summaries.market_breadth(overwrite_and_read(table, monthly_sketches))
