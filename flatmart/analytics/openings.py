"""Estimate a station opening's effect on nearby prices, using the rest of the town as a control.

The control group differs for every station. To avoid joining all of a town's sales to each of its
stations, control counts are computed as town counts minus nearby counts: first per price bucket,
then per price within the bucket containing the median. See `operators.quantiles`.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.analytics.proximity import STATION, streets_to_places, amenities_to_sites
from flatmart.functions.calendar import month_number
from flatmart.operators import quantiles, spatial
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize

NEAR_RADIUS_M = 400
PERIOD_MONTHS = 12

_STATION_KEYS = ("amenity_id", "town", "opened_on")
_GROUP_KEYS = (*_STATION_KEYS, "phase")
_COMPARISON_GROUPS = [
    f"{group}_{phase}"
    for group, phase in product(("near", "rest"), ("before", "after"))
]


def opening_effects(
    sales: DataFrame,
    streets: DataFrame,
    amenities: DataFrame,
    radius_m: float = NEAR_RADIUS_M,
    months: int = PERIOD_MONTHS,
) -> DataFrame:
    """Return sale counts and median price per sqm by station opening and town with nearby sales.

    Both are computed for sales within `radius_m` and for the town's other geocoded sales, over the
    `months` before and after the opening month. `effect_ratio` is the growth of the nearby median
    divided by that of the control median. Stations without an opening date are excluded.
    """
    geocoded_sales = join_lookup(
        sales, streets.select("street_name"), ["street_name"], "semi"
    )
    period = month_number("month").alias("period")
    value = F.col("price_per_sqm").alias("value")
    value_counts = materialize(
        geocoded_sales.groupBy("town", "street_name", period, value)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "bucket", quantiles.log_bucket("value", quantiles.buckets_per_e_fold(sales))
        )
    )
    stations = (
        amenities_to_sites(amenities, STATION)
        .select("site", "amenity_id", "opened_on")
        .dropna()
    )
    nearby_streets = spatial.within_radius(
        streets_to_places(streets), stations, radius_m
    )
    nearby_streets = nearby_streets.select("street_name", "amenity_id", "opened_on")
    nearby_counts = materialize(
        _with_phase(
            join_lookup(value_counts, nearby_streets, ["street_name"], "inner"), months
        )
    )

    fractions = {"median": quantiles.MEDIAN}
    group_stats = [
        df.selectExpr(
            *_STATION_KEYS, f"'{group}_' || phase AS cell", "row_count", "median"
        )
        for group, df in {
            "near": quantiles.exact_quantiles(
                nearby_counts, _GROUP_KEYS, "value", fractions, "copies"
            ),
            "rest": _compute_control_medians(value_counts, nearby_counts, months),
        }.items()
    ]
    pivoted = (
        DataFrame.union(*group_stats)
        .groupBy(*_STATION_KEYS)
        .pivot("cell", _COMPARISON_GROUPS)
    )
    return pivoted.agg(
        F.max("row_count").alias("count"), F.max("median").alias("median")
    ).selectExpr(
        *_STATION_KEYS,
        *[
            f"coalesce({group}_count, 0) AS {group}_count"
            for group in _COMPARISON_GROUPS
        ],
        *[f"{group}_median" for group in _COMPARISON_GROUPS],
        "try_divide(try_divide(near_after_median, near_before_median),"
        " try_divide(rest_after_median, rest_before_median)) AS effect_ratio",
    )


def _with_phase(df: DataFrame, months: int) -> DataFrame:
    months_since_opening = F.col("period") - month_number("opened_on")
    phase = F.when(months_since_opening < 0, "before").otherwise("after")
    return df.filter(F.abs(months_since_opening).between(1, months)).withColumn(
        "phase", phase
    )


def _compute_control_medians(
    value_counts: DataFrame, nearby_counts: DataFrame, months: int
) -> DataFrame:
    fractions = {"median": quantiles.MEDIAN}
    aggregations = {"row_count": "sum"}

    def subtract_nearby(town_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        signed_counts = town_counts.select(*keys, "copies").union(
            nearby_counts.selectExpr(*keys, "-copies")
        )
        return (
            signed_counts.groupBy(*keys)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )

    bucket_counts = value_counts.groupBy("town", "period", "bucket").agg(
        F.sum("copies").alias("copies")
    )
    joined = join_lookup(
        bucket_counts,
        nearby_counts.select(*_STATION_KEYS).distinct(),
        ["town"],
        "inner",
    )
    histogram = subtract_nearby(_with_phase(joined, months), [*_GROUP_KEYS, "bucket"])
    histogram = histogram.withColumnRenamed("copies", "row_count")
    targets = materialize(
        quantiles.target_buckets(histogram, _GROUP_KEYS, fractions, aggregations)
    )

    median_buckets = targets.select("target.*").drop("phase").distinct()
    joined = join_lookup(value_counts, median_buckets, ["town", "bucket"], "inner")
    control_counts = subtract_nearby(
        _with_phase(joined, months), [*_GROUP_KEYS, "bucket", "value"]
    )
    candidates = control_counts.select(
        F.struct(*_GROUP_KEYS, "bucket").alias("target"), "value", "copies"
    )
    return quantiles.select_quantile_values(
        candidates.join(targets, "target"), fractions, aggregations
    )
