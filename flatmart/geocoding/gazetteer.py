"""Offline geocoding from a table of address points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions import geo
from flatmart.functions.text import clean_name, has_text
from flatmart.models.staging import clean_column
from flatmart.operators.joins import join_lookup
from flatmart.schemas import NOT_FOUND, OK


def _get_first_addresses(gazetteer_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the valid point with the lowest `point_id` for each normalized key, as `address`."""
    keys = [clean_name(F.col(name)).alias(name) for name in key_columns]
    # Two scalar aggregates allow hash aggregation; aggregating a struct would require a sort.
    address = geo.point(
        F.min_by("latitude", "point_id"), F.min_by("longitude", "point_id")
    )
    return (
        gazetteer_df.filter(geo.is_valid(geo.point()))
        .groupBy(*keys)
        .agg(address.alias("address"))
    )


@dataclass(frozen=True)
class GazetteerGeocoder:
    """Geocodes each street to its first address point, ignoring case and surrounding whitespace."""

    gazetteer: DataFrame

    def __call__(self, streets: DataFrame) -> DataFrame:
        addresses_df = _get_first_addresses(self.gazetteer, "street_name").toDF(
            "clean_name", "address"
        )
        normalized_df = streets.withColumn("clean_name", clean_column("street_name"))
        return normalized_df.join(addresses_df, "clean_name", "left").selectExpr(
            "street_name",
            "address.*",
            f"if(address IS NULL, '{NOT_FOUND}', '{OK}') AS geocode_status",
        )


def locate_blocks(
    prices_df: DataFrame, gazetteer_df: DataFrame, streets: DataFrame
) -> DataFrame:
    """Geocode each block with sales to its address point, falling back to the `streets` point."""
    blocks_df = (
        prices_df.groupBy("street_name", F.upper("block").alias("block"))
        .agg(F.count("*").alias("row_count"))
        .filter(has_text("street_name", "block"))
    )
    block_addresses_df = blocks_df.join(
        _get_first_addresses(gazetteer_df, "street_name", "block"),
        ["street_name", "block"],
        "left",
    )
    fallback_df = streets.select("street_name", geo.point().alias("street"))
    return join_lookup(block_addresses_df, fallback_df, ["street_name"]).selectExpr(
        "street_name",
        "block",
        "row_count",
        "coalesce(address, street).latitude AS latitude",
        "coalesce(address, street).longitude AS longitude",
        "CASE WHEN address IS NOT NULL THEN 'block' WHEN street IS NOT NULL THEN 'street'"
        " ELSE 'none' END AS match_level",
    )
