"""A 3D Cartesian grid enclosing the Earth, with no discontinuity at the poles or antimeridian."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.functions import geo

AXES = ("x", "y", "z")
# Margin added to every bound used to prune cells; much larger than any rounding error.
TOLERANCE_M = 1.0
# Cells are not subdivided below this size, where points differ by little more than rounding error.
MIN_CELL_SIZE_M = 1e-6


def with_cartesian_coordinates(df: DataFrame, column: str) -> DataFrame:
    """Add x, y and z, shifted to be positive so that one large cell can hold the whole Earth."""
    coordinates = geo.cartesian_m(F.col(column))
    offset_m = geo.EARTH_RADIUS_M + TOLERANCE_M
    return df.withColumns(
        {axis: value + offset_m for axis, value in zip(AXES, coordinates)}
    )


def grid_cell(cell_size_m: float | Column) -> Column:
    """Return the index of the cubic cell with edge length `cell_size_m` that contains (x, y, z)."""
    return F.struct(*[F.floor(F.col(axis) / cell_size_m).alias(axis) for axis in AXES])


def bounding_box_aggregates() -> list[Column]:
    """Return aggregates for the bounding box of a group of points: `min_x`, `max_x` and so on."""
    return [
        F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in AXES
        for agg_func in ("min", "max")
    ]


def surface_distance(axis_template: str) -> Column:
    """Convert a chord vector, given as a SQL template for each axis, to a surface distance."""
    sum_of_squares = " + ".join(
        f"pow({axis_template.format(axis=axis)}, 2)" for axis in AXES
    )
    return geo.chord_to_arc_m(F.expr(f"sqrt({sum_of_squares})"))


def with_distance(pairs: DataFrame, site: str = "site") -> DataFrame:
    """Add `distance_m`, the distance in metres from `point` to `site`."""
    return pairs.withColumn("distance_m", _distance_to(site))


@cache
def _distance_to(site: str) -> Column:
    return geo.distance_m(F.col("point"), F.col(site))
