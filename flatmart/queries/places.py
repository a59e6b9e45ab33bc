"""Geospatial queries: proximity to stations and schools, and price hotspots."""

from pyspark.sql import DataFrame, SparkSession

from flatmart.analytics import openings, proximity
from flatmart.queries.geocoding import street_points
from flatmart.queries.models import sale_features
from flatmart.queries.settings import HOTSPOTS_SINCE
from flatmart.sources.datasets import Dataset


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest station and its distance for each geocoded street."""
    amenities_df = Dataset(spark, data_dir).amenities
    return proximity.nearest_stations(street_points(spark, data_dir), amenities_df)


def amenities_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and schools within each walking radius of every geocoded street."""
    amenities_df = Dataset(spark, data_dir).amenities
    return proximity.amenity_counts(street_points(spark, data_dir), amenities_df)


def station_distance_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by distance to the nearest station that was open at the time of sale."""
    sales_df = sale_features(spark, data_dir)
    streets_df = street_points(spark, data_dir)
    return proximity.station_premium(
        sales_df, streets_df, Dataset(spark, data_dir).amenities
    )


def station_opening_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices near each station with the rest of the town, before and after it opened."""
    sales_df = sale_features(spark, data_dir)
    streets_df = street_points(spark, data_dir)
    return openings.opening_effects(
        sales_df, streets_df, Dataset(spark, data_dir).amenities
    )


def price_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected clusters of high-priced streets, which may span town boundaries."""
    sales_df = sale_features(spark, data_dir)
    streets_df = street_points(spark, data_dir)
    return proximity.price_hotspots(sales_df, streets_df, HOTSPOTS_SINCE)
