"""Queries for the dashboard's charts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart.models.features import PEER_GROUP, with_sale_year
from flatmart.models.marts import MONTH_GRAIN, QUARTER_GRAIN, SERIES_KEYS
from flatmart.operators.joins import join_lookup
from flatmart.operators.quantiles import MEDIAN, exact_quantiles, pooled_quantiles
from flatmart.operators.reuse import materialize, stack_columns
from flatmart.schemas import POINT

COLOUR_STEPS = 5
CELLS_PER_DEGREE = (10, 100)


@dataclass(frozen=True)
class Filters:
    """Dashboard filters, using the marts' normalised values. None means a filter is not set."""

    towns: Sequence[str] | None = None
    flat_types: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None

    def apply(self, df: DataFrame, date_column: str | None = None) -> DataFrame:
        """Return the rows that match every filter. The date range is inclusive."""
        if self.towns is not None:
            df = df.filter(F.col("town").isin(*self.towns))
        if self.flat_types is not None:
            df = df.filter(F.col("flat_type").isin(*self.flat_types))
        if date_column and self.start:
            df = df.filter(F.col(date_column) >= self.start)
        if date_column and self.end:
            df = df.filter(F.col(date_column) <= self.end)
        return df


NO_FILTERS = Filters()


def price_trend(monthly: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return the median price over time from the monthly mart."""
    filtered = filters.apply(monthly, "month")
    return filtered.select(*MONTH_GRAIN, "transaction_count", "median_resale_price")


def town_comparison(
    affordability: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Rank towns by price per sqm within each flat type and compare them to the filtered mean."""
    filtered = filters.apply(affordability).dropna(
        subset=[*SERIES_KEYS, "avg_price_per_sqm"]
    )
    # Each window partition has only one row per town.
    market_window = Window.partitionBy("flat_type")
    sale_count = F.col("transaction_count")
    price = F.col("avg_price_per_sqm")
    market_price = F.sum(price * sale_count).over(market_window) / F.sum(
        sale_count
    ).over(market_window)
    return filtered.select(
        *SERIES_KEYS,
        sale_count,
        price,
        "affordability_index",
        F.rank().over(market_window.orderBy(price)).cast("long").alias("price_rank"),
        F.try_divide(price, market_price).alias("ratio_to_market"),
    )


def map_points(monthly: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return geocoded monthly mart rows, with their median price quintile as `colour_step`."""
    filtered = filters.apply(monthly, "month").filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    fractions = {
        f"cut_{step}": Fraction(step, COLOUR_STEPS) for step in range(1, COLOUR_STEPS)
    }
    thresholds = exact_quantiles(filtered, [], "median_resale_price", fractions).select(
        F.array(*fractions)
    )
    step_expr = "1 + array_size(filter(cuts, cut -> cut < median_resale_price))"
    return filtered.withColumn("cuts", thresholds.scalar()).selectExpr(
        *MONTH_GRAIN,
        *POINT.names,
        "transaction_count",
        "median_resale_price",
        f"if(median_resale_price IS NULL, NULL, {step_expr}) AS colour_step",
    )


def quarterly_change(trends: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return quarter-over-quarter changes and their `direction`. Filters never alter the values."""
    filtered = filters.apply(trends, "quarter").filter("qoq_change_pct IS NOT NULL")
    return filtered.selectExpr(
        *QUARTER_GRAIN,
        "median_resale_price",
        "prev_quarter_median",
        "qoq_change_pct",
        "CASE WHEN qoq_change_pct > 0 THEN 'up' WHEN qoq_change_pct < 0 THEN 'down'"
        " ELSE 'flat' END AS direction",
    )


def price_heatmap(
    sales: DataFrame, streets: DataFrame, zoom_levels: Sequence[int] = CELLS_PER_DEGREE
) -> DataFrame:
    """Return sale and street counts and median price per sqm by grid cell, zoom level and year."""
    cell_keys = ["cells_per_degree", "cell_y", "cell_x", "sale_year"]

    def assign_grid_cells(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "cells_per_degree", F.explode(F.lit(list(zoom_levels)))
        )
        return exploded.selectExpr(
            "*",
            "floor(latitude * cells_per_degree) AS cell_y",
            "floor(longitude * cells_per_degree) AS cell_x",
        )

    sales = with_sale_year(sales).select("street_name", "sale_year", "price_per_sqm")
    points = streets.select("street_name", *POINT.names)
    geocoded_sales = materialize(join_lookup(sales, points, ["street_name"], "inner"))
    fractions = {"median_price_per_sqm": MEDIAN}
    medians = exact_quantiles(
        assign_grid_cells(geocoded_sales),
        cell_keys,
        "price_per_sqm",
        fractions,
        source=sales,
    )
    street_years = assign_grid_cells(geocoded_sales.drop("price_per_sqm").distinct())
    street_counts = street_years.groupBy(*cell_keys).agg(
        F.count("*").alias("street_count")
    )
    return medians.join(street_counts, cell_keys).selectExpr(
        *cell_keys, "row_count AS sale_count", "street_count", *fractions
    )


def price_cube(sales: DataFrame) -> DataFrame:
    """Cube counts, means and exact medians by year, town and flat type; a null key means all."""

    def expand_grouping_sets(groups: DataFrame) -> DataFrame:
        key_options = [(F.col(key), F.lit(None).alias(key)) for key in PEER_GROUP]
        grouping_sets = [F.struct("measure", *keys) for keys in product(*key_options)]
        return groups.withColumn("pool", F.explode(F.array(*grouping_sets)))

    def pivot_measure(measure: str, statistic: Column) -> Column:
        return F.max(F.when(F.col("pool.measure") == measure, statistic))

    price_columns = ["resale_price", "price_per_sqm"]
    measures = stack_columns(with_sale_year(sales), price_columns, "measure", "amount")
    keys = ["measure", *PEER_GROUP]
    group_stats = pooled_quantiles(
        measures,
        keys,
        expand_grouping_sets,
        "amount",
        {"median": MEDIAN},
        sums=["amount"],
    )
    return group_stats.groupBy(*[f"pool.{key}" for key in PEER_GROUP]).agg(
        F.max("row_count").alias("sale_count"),
        pivot_measure("resale_price", F.col("amount") / F.col("row_count")).alias(
            "avg_resale_price"
        ),
        pivot_measure("resale_price", F.col("median")).alias("median_resale_price"),
        pivot_measure("price_per_sqm", F.col("median")).alias("median_price_per_sqm"),
    )
