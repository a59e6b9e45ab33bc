"""Points and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build the point struct used throughout this module from coordinates in degrees."""
    return F.named_struct(F.lit("latitude"), latitude, F.lit("longitude"), longitude)


def is_valid(place: Column) -> Column:
    """Check that both coordinates are non-null and within range."""
    return place["latitude"].between(-90, 90) & place["longitude"].between(-180, 180)


def distance_m(start: Column, end: Column) -> Column:
    """Return the great-circle distance in metres. Haversine stays accurate for nearby points."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    lon_scale = F.cos(F.radians(start["latitude"])) * F.cos(F.radians(end["latitude"]))
    return chord_to_arc_m(
        2 * EARTH_RADIUS_M * F.sqrt(sin_half_dlat**2 + lon_scale * sin_half_dlon**2)
    )


def cartesian_m(place: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in metres.

    Grids on these coordinates have no discontinuity at the poles or the antimeridian.
    """
    latitude = F.radians(place["latitude"])
    longitude = F.radians(place["longitude"])
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return (
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    )


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    # Rounding error can make the chord exceed the diameter, in which case asin returns NaN.
    half_angle = F.nanvl(F.asin(chord_m / (2 * EARTH_RADIUS_M)), F.lit(math.pi / 2))
    return 2 * EARTH_RADIUS_M * half_angle
