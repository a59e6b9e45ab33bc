"""The analysis table: valid sales with the derived features used to compare them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions.text import has_text, lease_in_months, storey_midpoint
from flatmart.models.staging import stage_prices
from flatmart.operators.reuse import compute_once

# Descriptive columns that identify a sale to readers, and the grouping keys for peer comparisons.
SALE_COLUMNS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "floor_area_sqm",
    "resale_price",
)
PEER_GROUP = ("sale_year", "town", "flat_type")


def sale_features(raw: DataFrame) -> DataFrame:
    """Build features for sales that have a town, a flat type and a positive price and area.

    Adds the price per square metre, storey midpoint and remaining lease in months. Normalises the
    two spellings of the multi-generation flat type so that its time series is not split.
    """
    prices = stage_prices(
        raw, filtered_on=["town", "flat_type", "floor_area_sqm", "resale_price"]
    )
    price = F.col("resale_price")
    area = F.col("floor_area_sqm")
    flat_type = F.col("flat_type")
    canonical_type = F.when(
        flat_type == "MULTI GENERATION", "MULTI-GENERATION"
    ).otherwise(flat_type)
    return prices.filter(
        has_text("town", "flat_type") & (price > 0) & (area > 0)
    ).select(
        "month",
        "town",
        canonical_type.alias("flat_type"),
        "block",
        "street_name",
        "flat_model",
        area,
        price,
        F.try_divide(price, area).alias("price_per_sqm"),
        storey_midpoint(F.col("storey_range")).alias("storey_mid"),
        lease_in_months(F.col("remaining_lease")).alias("lease_months"),
    )


def with_sale_year(sales: DataFrame) -> DataFrame:
    """Add the calendar year of the sale."""
    return sales.withColumn("sale_year", F.year("month"))


def filter_not_null(sales: DataFrame, *columns: str) -> DataFrame:
    """Drop sales with a null in any of the parsed `columns`, without parsing them twice."""
    return compute_once(sales, columns).dropna(subset=columns)
