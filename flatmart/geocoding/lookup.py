"""Build the street lookup, join it to transactions and measure its coverage.

The lookup is keyed by the raw street name used in the search. `street_points` returns a normalized
version for joining to staged sales.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart import schemas
from flatmart.functions import geo
from flatmart.models.staging import clean_column
from flatmart.operators.joins import join_lookup
from flatmart.schemas import ERROR, NOT_FOUND, OK

Geocoder = Callable[[DataFrame], DataFrame]
"""Adds `latitude`, `longitude` and `geocode_status` to distinct values of `street_name`."""

PREVIEW_STREETS = 10
DRIFT_TOLERANCE_M = 100


def distinct_streets(transactions_df: DataFrame) -> DataFrame:
    """Return the distinct non-null street names, to avoid duplicate searches."""
    return (
        transactions_df.select("street_name")
        .filter("street_name IS NOT NULL")
        .distinct()
    )


def build_lookup(
    streets_df: DataFrame, geocoder: Geocoder, run_time: datetime
) -> DataFrame:
    """Build lookup rows for distinct streets, including failures, timestamped with `run_time`."""
    geocoded_df = geocoder(streets_df).withColumn("geocoded_at", F.lit(run_time))
    return geocoded_df.select(*schemas.LOOKUP.names)


def preview_geocoding(
    transactions_df: DataFrame, geocoder: Geocoder, limit: int = PREVIEW_STREETS
) -> DataFrame:
    """Geocode only the first `limit` streets in code point order, numbered by `street_rank`."""
    streets_df = distinct_streets(transactions_df).orderBy("street_name").limit(limit)
    # The global collect_list is safe because it holds at most `limit` rows.
    collected_df = geocoder(streets_df).agg(
        F.expr("sort_array(collect_list(struct(*))) AS streets")
    )
    indexed_df = collected_df.selectExpr("posexplode(streets) AS (index, street)")
    return indexed_df.selectExpr("index + 1 AS street_rank", "street.*")


def streets_to_search(transactions_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return streets to upsert, with `action` set to `inserted` if new or `updated` if failed."""
    new_df = distinct_streets(transactions_df).join(lookup, "street_name", "anti")
    failed_df = lookup.filter(F.col("geocode_status") == ERROR)
    return new_df.selectExpr("street_name", "'inserted' AS action").unionByName(
        failed_df.selectExpr("street_name", "'updated' AS action")
    )


def add_coordinates(transactions_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join street coordinates to each transaction. `lookup` must be unique on `street_name`."""
    points_df = lookup.select("street_name", *schemas.POINT.names)
    joined_df = join_lookup(transactions_df, points_df, ["street_name"])
    return joined_df.select(*transactions_df.columns, *schemas.POINT.names)


def _is_located() -> Column:
    return (F.col("geocode_status") == OK) & geo.is_valid(geo.point())


def street_points(lookup: DataFrame) -> DataFrame:
    """Deduplicate to one valid point per normalized street name, to prevent join fan-out.

    Keep the most recently geocoded spelling, breaking ties by code point order.
    """
    candidates_df = lookup.filter(_is_located())
    sort_key = F.expr("struct(-unix_micros(geocoded_at), street_name)")
    deduplicated_df = candidates_df.groupBy(
        clean_column("street_name").alias("street_name")
    ).agg(
        F.min_by(geo.point(), sort_key).alias("point"),
        F.count("*").alias("candidate_count"),
    )
    return deduplicated_df.select("street_name", "point.*", "candidate_count")


def compute_coverage(transactions_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row counting streets by status and transactions with no match or coordinates."""
    street_counts_df = transactions_df.groupBy("street_name").agg(
        F.count("*").alias("sales")
    )
    return street_counts_df.join(lookup, "street_name", "full").selectExpr(
        "count(geocode_status) AS street_count",
        f"count_if(geocode_status = '{OK}') AS ok_count",
        f"count_if(geocode_status = '{NOT_FOUND}') AS not_found_count",
        f"count_if(geocode_status = '{ERROR}') AS error_count",
        "coalesce(sum(sales), 0) AS transaction_rows",
        "coalesce(sum(sales) FILTER (WHERE geocode_status IS NULL), 0) AS rows_without_lookup",
        "coalesce(sum(sales) FILTER (WHERE latitude IS NULL), 0) AS rows_without_coordinates",
    )


def detect_drift(
    transactions_df: DataFrame,
    lookup: DataFrame,
    geocoder: Geocoder,
    tolerance_m: float = DRIFT_TOLERANCE_M,
) -> DataFrame:
    """Re-geocode the streets in `transactions_df` and return those that differ from `lookup`.

    `change_kind` is `moved`, `lost` or `found`. A street missing from the lookup is `found` if it
    now geocodes, and a previously located street with no remaining transactions is `lost`.
    """

    def select_points(df: DataFrame, alias: str) -> DataFrame:
        return df.select("street_name", F.when(_is_located(), geo.point()).alias(alias))

    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull() & after.isNotNull(), "found")
        .when(before.isNotNull() & after.isNull(), "lost")
        .when(geo.distance_m(before, after) > tolerance_m, "moved")
    )
    geocoded_df = geocoder(distinct_streets(transactions_df))
    comparison_df = select_points(lookup, "before").join(
        select_points(geocoded_df, "after"), "street_name", "full"
    )
    return comparison_df.select(
        "street_name",
        change_kind.alias("change_kind"),
        geo.distance_m(before, after).alias("moved_m"),
    ).filter("change_kind IS NOT NULL")
