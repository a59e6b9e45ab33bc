"""Amenity proximity, station price premiums, and spatial clusters of high-priced streets.

`streets` is always a table with one point per street, such as `geocoding.lookup.street_points`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions import geo
from flatmart.functions.text import clean_name
from flatmart.models.features import with_sale_year
from flatmart.operators import spatial
from flatmart.operators.joins import join_lookup
from flatmart.operators.quantiles import (
    MEDIAN,
    UPPER_QUARTILE,
    exact_median,
    exact_quantiles,
    large_group_quantiles,
)
from flatmart.operators.reuse import materialize

STATION, SCHOOL = "STATION", "SCHOOL"

# Maps each output column to the amenity kind to count and the search radius in metres.
WALKING_COUNTS = {
    "stations_500m": (STATION, 500),
    "stations_1km": (STATION, 1_000),
    "schools_1km": (SCHOOL, 1_000),
    "schools_2km": (SCHOOL, 2_000),
}
# Maps each band to the maximum distance in metres to an open station.
DISTANCE_BANDS = {"near": 400, "walk": 800, "far": 1_600}

HOTSPOT_LINK_M = 500
HOTSPOT_MIN_SALES = 5


def streets_to_places(streets: DataFrame) -> DataFrame:
    """Convert streets to the places schema used by `operators.spatial`."""
    return streets.select("street_name", geo.point().alias("point"))


def amenities_to_sites(amenities: DataFrame, *kinds: str) -> DataFrame:
    """Convert amenities of the given kinds with valid coordinates to `operators.spatial` sites."""
    sites = amenities.withColumns(
        {"kind": clean_name(F.col("kind")), "site": geo.point()}
    )
    return sites.filter(F.col("kind").isin(*kinds) & geo.is_valid(F.col("site")))


def nearest_stations(streets: DataFrame, amenities: DataFrame) -> DataFrame:
    """Return each street's nearest station, open or not, and the distance to it."""
    stations = amenities_to_sites(amenities, STATION).select(
        "site", "amenity_id", "amenity_name"
    )
    return spatial.nearest(
        streets_to_places(streets), stations, "street_name", "amenity_id"
    )


def amenity_counts(streets: DataFrame, amenities: DataFrame) -> DataFrame:
    """Count the stations and schools within each walking radius of every street."""
    kinds = (STATION, SCHOOL)
    sites = amenities_to_sites(amenities, *kinds).select(
        "site", *[(F.col("kind") == kind).cast("long").alias(kind) for kind in kinds]
    )
    radii = sorted({radius for _, radius in WALKING_COUNTS.values()})
    nearby = spatial.totals_within(
        streets_to_places(streets), sites, radii, dict.fromkeys(kinds, "sum")
    )
    count_exprs = [
        F.expr(f"sum({kind}) FILTER (WHERE distance_m <= {radius}) AS {name}")
        for name, (kind, radius) in WALKING_COUNTS.items()
    ]
    counts = nearby.groupBy("street_name").agg(*count_exprs)
    return streets.select("street_name").join(counts, "street_name", "left").fillna(0)


def station_access(streets: DataFrame, amenities: DataFrame) -> DataFrame:
    """Return the earliest station opening date, if any, per street and distance band.

    Stations never close, so these dates determine the band for every sale on the street. A
    station with a null opening date is treated as always open.
    """
    stations = amenities_to_sites(amenities, STATION).selectExpr(
        "site", "coalesce(opened_on, DATE '0001-01-01') AS opened_on"
    )
    radii = list(DISTANCE_BANDS.values())
    nearby = spatial.totals_within(
        streets_to_places(streets), stations, radii, {"opened_on": "min"}
    )
    opening_dates = nearby.groupBy("street_name").agg(
        *[
            F.expr(
                f"min(opened_on) FILTER (WHERE distance_m <= {radius}) AS {band}_since"
            )
            for band, radius in DISTANCE_BANDS.items()
        ]
    )
    return streets.selectExpr("street_name", "true AS located").join(
        opening_dates, "street_name", "left"
    )


def with_distance_band(sales: DataFrame, access: DataFrame) -> DataFrame:
    """Add the `distance_band` of the nearest station open at the start of the sale month."""
    band = F.when(F.col("located").isNull(), "unknown")
    for name in DISTANCE_BANDS:
        band = band.when(F.expr(f"{name}_since <= month"), name)
    joined = join_lookup(sales, access, ["street_name"])
    return joined.select(*sales.columns, band.otherwise("none").alias("distance_band"))


def station_premium(
    sales: DataFrame, streets: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Return the median price per sqm by year, flat type and distance to an open station."""
    banded_sales = with_distance_band(
        with_sale_year(sales), station_access(streets, amenities)
    )
    keys = ["sale_year", "flat_type", "distance_band"]
    fractions = {"median_price_per_sqm": MEDIAN}
    medians = large_group_quantiles(banded_sales, keys, "price_per_sqm", fractions)
    return medians.selectExpr(*keys, "row_count AS sale_count", *fractions)


def price_hotspots(
    sales: DataFrame,
    streets: DataFrame,
    start_date: date,
    link_distance_m: float = HOTSPOT_LINK_M,
    min_sales: int = HOTSPOT_MIN_SALES,
) -> DataFrame:
    """Cluster streets in the top price quartile; label each cluster by its minimum street name."""
    price_col = "median_price_per_sqm"
    recent_sales = sales.filter(F.col("month") >= start_date)
    medians = exact_median(recent_sales, ["street_name"], "price_per_sqm", price_col)
    street_prices = materialize(
        medians.filter(F.col("sale_count") >= min_sales).join(
            streets_to_places(streets), "street_name"
        )
    )
    threshold = (
        exact_quantiles(street_prices, [], price_col, {"cut": UPPER_QUARTILE})
        .select("cut")
        .scalar()
    )
    clustered_streets = materialize(
        spatial.clusters(
            street_prices.filter(F.col(price_col) >= threshold), link_distance_m
        )
    )
    hotspots = clustered_streets.groupBy("cluster").agg(
        F.min("street_name").alias("hotspot"), F.count("*").alias("hotspot_size")
    )
    return join_lookup(clustered_streets, hotspots, ["cluster"], "inner").select(
        "street_name", price_col, "hotspot", "hotspot_size"
    )
