"""Outlier detection for well-formed but implausible prices, leases, sales volumes and locations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions import geo
from flatmart.functions.calendar import month_number, month_from_number, utc_day
from flatmart.functions.text import has_text, lease_in_months
from flatmart.models.features import PEER_GROUP, SALE_COLUMNS, with_sale_year
from flatmart.operators.joins import join_lookup
from flatmart.operators.quantiles import (
    FINEST,
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    exact_quantiles,
)
from flatmart.operators.reuse import materialize, stack_columns
from flatmart.schemas import POINT

# Tukey's "far out" fences lie this many interquartile ranges beyond the quartiles.
FENCE_MULTIPLIER = 3
MIN_PEERS = 8
MAX_DISTANCE_FROM_TOWN_M = 10_000
LEASE_YEARS = 99
# A town's volume is checked only if it averaged at least this many sales over the prior 12 months.
MIN_BASELINE_SALES = 20
LOWEST_VOLUME_RATIO = 0.5
HIGHEST_VOLUME_RATIO = 1.75
# A month is sparse if it has one row, or at most this fraction of the largest monthly row count.
OUTLIER_FRACTION = 0.01


def price_outliers(
    sales: DataFrame,
    iqr_multiplier: float = FENCE_MULTIPLIER,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Find sales whose price per square metre is an outlier for their year, town and flat type."""
    sales = with_sale_year(sales)
    quartiles = exact_quantiles(
        sales, PEER_GROUP, "price_per_sqm", {"q1": LOWER_QUARTILE, "q3": UPPER_QUARTILE}
    )
    eligible_groups = quartiles.filter(F.col("row_count") >= min_peers).select(
        *PEER_GROUP, "q1", "q3"
    )
    side_expr = (
        f"CASE WHEN price_per_sqm < q1 - {iqr_multiplier} * (q3 - q1) THEN 'low'"
        f" WHEN price_per_sqm > q3 + {iqr_multiplier} * (q3 - q1) THEN 'high' END"
    )
    return (
        join_lookup(sales, eligible_groups, PEER_GROUP, "inner")
        .selectExpr(*SALE_COLUMNS, "price_per_sqm", "q1", "q3", f"{side_expr} AS side")
        .filter("side IS NOT NULL")
    )


def find_location_outliers(
    prices: DataFrame,
    streets: DataFrame,
    max_distance_m: float = MAX_DISTANCE_FROM_TOWN_M,
) -> DataFrame:
    """Find streets more than `max_distance_m` from their town's median street coordinates."""
    town_streets = (
        prices.select("town", "street_name").distinct().filter(has_text("town"))
    )
    geocoded = materialize(
        town_streets.join(streets, "street_name").select(
            "town", "street_name", *POINT.names
        )
    )
    coordinates = stack_columns(geocoded, POINT.names, "axis", "degrees")
    medians = exact_quantiles(
        coordinates, ["town", "axis"], "degrees", {"middle": MEDIAN}, resolution=FINEST
    )
    centres = medians.groupBy("town").pivot("axis", POINT.names).max("middle")
    centres = centres.toDF("town", "centre_latitude", "centre_longitude")
    distance = geo.distance_m(
        geo.point(), geo.point("centre_latitude", "centre_longitude")
    )
    street_distances = join_lookup(geocoded, centres, ["town"], "inner").withColumn(
        "distance_m", distance
    )
    return street_distances.filter(F.col("distance_m") > max_distance_m)


def find_inconsistent_leases(
    prices: DataFrame, lease_years: int = LEASE_YEARS
) -> DataFrame:
    """Find sales whose remaining lease implies a start more than a year from the published one."""
    lease_end = F.add_months("month", lease_in_months(F.col("remaining_lease")))
    implied_year = F.col("implied_commence_year")
    return prices.select(
        *SALE_COLUMNS,
        "remaining_lease",
        "lease_commence_date",
        (F.year(lease_end) - lease_years).alias("implied_commence_year"),
    ).filter(F.abs(F.col("lease_commence_date").cast("double") - implied_year) > 1)


def find_volume_anomalies(
    prices: DataFrame, end_month: date | None = None
) -> DataFrame:
    """Find months with an abnormal row count for a town, suggesting a missing or duplicate load.

    Months without sales are zero-filled from the town's first month through `end_month`. This
    defaults to the table's last month, excluding likely mistyped years: sparse months whose rows
    were all ingested before the month began.
    """
    counts = materialize(
        prices.groupBy("town", month_number("month").alias("period")).agg(
            F.count("*").alias("count"),
            F.bool_or(F.col("month") <= utc_day("ingested_at")).alias("has_begun"),
        )
    )
    last_period = (
        month_number(F.lit(end_month)) if end_month else _last_valid_period(counts)
    )
    town_window = Window.partitionBy("town").orderBy("period")
    counts = counts.withColumn("last", last_period).filter("period <= last")
    months_to_next = F.coalesce(
        F.lead("period").over(town_window), F.col("last") + 1
    ) - F.col("period")
    gap_filled = (
        counts.withColumn("span", months_to_next)
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            "town", "period + later AS period", "if(later = 0, count, 0) AS row_count"
        )
    )
    trailing_avg = F.avg("row_count").over(town_window.rowsBetween(-12, -1))
    ratio = F.try_divide("row_count", "usual_count")
    return (
        gap_filled.withColumn("usual_count", trailing_avg)
        .filter(F.col("usual_count") >= MIN_BASELINE_SALES)
        .filter(~ratio.between(LOWEST_VOLUME_RATIO, HIGHEST_VOLUME_RATIO))
        .select(
            "town",
            month_from_number("period").alias("month"),
            "row_count",
            "usual_count",
        )
    )


def _last_valid_period(counts: DataFrame) -> Column:
    monthly_counts = counts.groupBy("period").agg(
        F.sum("count").alias("count"), F.bool_or("has_begun").alias("has_begun")
    )
    sparse_threshold = F.greatest(
        OUTLIER_FRACTION * monthly_counts.select(F.max("count")).scalar(), F.lit(1)
    )
    valid_months = monthly_counts.filter(
        F.col("has_begun") | (F.col("count") > sparse_threshold)
    )
    return valid_months.select(F.max("period")).scalar()
