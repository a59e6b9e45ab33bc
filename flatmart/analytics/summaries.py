"""Mergeable sketches per month and town, to query any period or area without rescanning sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.functions.text import has_text
from flatmart.models.features import with_sale_year
from flatmart.schemas import BYTES, DATE, LONG, TEXT, build_schema

# KLL sketches of this size have a maximum rank error of about 0.4%, and stay under 25 kB.
PRICE_SKETCH_SIZE = 800
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%, and stay under 17 kB.
BREADTH_SKETCH_BITS = 14

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

_BASE_SUMMARY_SCHEMA = build_schema(month=DATE, town=TEXT, sale_count=LONG)
PRICE_SUMMARY_SCHEMA = build_schema(_BASE_SUMMARY_SCHEMA, prices=BYTES)
BREADTH_SUMMARY_SCHEMA = build_schema(_BASE_SUMMARY_SCHEMA, streets=BYTES, blocks=BYTES)


def summarise_prices(sales: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of prices per month and town."""
    return sales.groupBy("month", "town").agg(
        F.count("*").alias("sale_count"),
        F.kll_sketch_agg_double("resale_price", PRICE_SKETCH_SIZE).alias("prices"),
    )


def price_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate price percentiles over a cube of year and town; a null key means all."""
    price_sketch = F.kll_merge_agg_double("prices", PRICE_SKETCH_SIZE)
    merged = _roll_up(summaries, price_sketch.alias("prices"))
    percentiles = {
        name: F.kll_sketch_get_quantile_double("prices", F.lit(fraction))
        for name, fraction in PERCENTILES.items()
    }
    return merged.withColumns(percentiles).drop("prices")


def summarise_breadth(sales: DataFrame) -> DataFrame:
    """Build distinct-count sketches of the streets and blocks with sales, per month and town."""
    block_hash = F.xxhash64("street_name", F.upper("block"))
    return (
        sales.filter(has_text("street_name", "block"))
        .groupBy("month", "town")
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg(F.xxhash64("street_name"), BREADTH_SKETCH_BITS).alias(
                "streets"
            ),
            F.hll_sketch_agg(block_hash, BREADTH_SKETCH_BITS).alias("blocks"),
        )
    )


def market_breadth(summaries: DataFrame) -> DataFrame:
    """Estimate distinct streets and blocks over a cube of year and town; a null key means all."""
    merged = _roll_up(
        summaries,
        *[F.hll_union_agg(column).alias(column) for column in ("streets", "blocks")]
    )
    return merged.selectExpr(
        "sale_year",
        "town",
        "sale_count",
        "hll_sketch_estimate(streets) AS street_estimate",
        "hll_sketch_estimate(blocks) AS block_estimate",
    )


def _roll_up(summaries: DataFrame, *merge_exprs: Column) -> DataFrame:
    """Pre-aggregate months into years so the cube's four grouping sets read 12x fewer rows."""
    agg_exprs = [F.sum("sale_count").alias("sale_count"), *merge_exprs]
    yearly = with_sale_year(summaries).groupBy("sale_year", "town").agg(*agg_exprs)
    return yearly.cube("sale_year", "town").agg(*agg_exprs)
