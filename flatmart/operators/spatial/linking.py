"""Single-linkage clustering of places by distance."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions import geo
from flatmart.operators.components import connected_components
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize
from flatmart.operators.spatial.grid import (
    AXES,
    MIN_CELL_SIZE_M,
    grid_cell,
    bounding_box_aggregates,
    surface_distance,
    with_cartesian_coordinates,
    with_distance,
)

# Compare two cells by brute force up to this many point pairs; subdivide larger cells.
_MAX_BRUTE_FORCE_PAIRS = 1_024


def clusters(
    places: DataFrame,
    radius_m: float,
    max_brute_force_pairs: int = _MAX_BRUTE_FORCE_PAIRS,
) -> DataFrame:
    """Add a `cluster` id shared by places connected through hops of at most `radius_m`.

    Cells are small enough that all points in a cell are linked to each other. The graph therefore
    has one node per cell and at most one edge per pair of cells, regardless of point density.
    """
    cell_size_m = (
        0.57 * radius_m
    )  # just under radius / sqrt(3), so the diagonal is within the radius
    indexed_df = materialize(
        with_cartesian_coordinates(places, "point").withColumn(
            "node", grid_cell(cell_size_m)
        )
    )
    points = indexed_df.select("point", *AXES).distinct()
    components = connected_components(
        _find_linked_cells(points, cell_size_m, radius_m, max_brute_force_pairs)
    )
    return join_lookup(indexed_df, components, ["node"]).select(
        *places.columns, F.coalesce("component", "node").alias("cluster")
    )


def _compute_bounding_boxes(points: DataFrame, cell_size_m: float) -> DataFrame:
    """Return a `box` struct per cell with its point count, a sample point and its bounding box."""
    boxes = points.groupBy(
        grid_cell(2 * cell_size_m).alias("parent"), grid_cell(cell_size_m).alias("cell")
    ).agg(
        F.count("*").alias("size"),
        F.min("point").alias("point"),
        *bounding_box_aggregates(),
    )
    return boxes.selectExpr("struct(*) AS box")


def _pair_neighbouring_boxes(boxes: DataFrame) -> DataFrame:
    """Return each unordered pair of boxes at most two cells apart, as `first` and `second`."""
    offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    neighbour_cell_sql = ", ".join(
        f"first.cell.{axis} + {axis} AS {axis}" for axis in AXES
    )
    exploded_df = boxes.selectExpr(
        "box AS first",
        f"inline(array({', '.join(f'struct{offset}' for offset in offsets)})) AS (x, y, z)",
    )
    return exploded_df.join(
        boxes.toDF("second"), F.expr(f"struct({neighbour_cell_sql}) = second.cell")
    )


def _find_linked_cells(
    points: DataFrame, cell_size_m: float, radius_m: float, max_brute_force_pairs: int
) -> DataFrame:
    """Find the cell pairs (`a`, `b`) whose closest points are at most `radius_m` apart.

    Dense pairs that cannot be resolved from their bounding boxes or sample points are subdivided
    until they are resolved or small enough to compare by brute force.
    """
    min_distance = surface_distance(
        "greatest(first.min_{axis} - second.max_{axis}, second.min_{axis} - first.max_{axis}, 0)"
    )
    samples_linked = (
        geo.distance_m(F.col("first.point"), F.col("second.point")) <= radius_m
    )
    pairs = _pair_neighbouring_boxes(
        _compute_bounding_boxes(points, cell_size_m)
    ).selectExpr("first.cell AS a", "second.cell AS b", "first", "second")
    edges = pairs.select("a", "b").limit(0)
    while True:
        is_small_sql = f"double(first.size) * second.size <= {max_brute_force_pairs} OR {cell_size_m < MIN_CELL_SIZE_M}"
        candidates = materialize(
            pairs.filter(min_distance <= radius_m + MIN_CELL_SIZE_M)
            .withColumn("linked", samples_linked)
            .selectExpr(
                "a",
                "b",
                "first.cell one",
                "second.cell other",
                "linked",
                f"{is_small_sql} small",
            )
        )
        brute_force_edges = _compare_points(
            candidates.filter("small AND NOT linked"), points, cell_size_m, radius_m
        )
        edges = edges.unionByName(
            candidates.filter("linked").select("a", "b")
        ).unionByName(brute_force_edges)

        unresolved_pairs = candidates.filter("NOT small AND NOT linked")
        if unresolved_pairs.isEmpty():
            return edges.distinct()
        cell_size_m /= 2
        child_boxes = _compute_bounding_boxes(points, cell_size_m)
        pairs = (
            unresolved_pairs.join(
                candidates.filter("linked").select("a", "b"), ["a", "b"], "anti"
            )
            .join(child_boxes.toDF("first"), F.expr("one = first.parent"))
            .join(child_boxes.toDF("second"), F.expr("other = second.parent"))
        )


def _compare_points(
    pairs: DataFrame, points: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    cell_points = points.select(grid_cell(cell_size_m), "point")
    point_pairs = pairs.join(cell_points.toDF("one", "point"), "one").join(
        cell_points.toDF("other", "site"), "other"
    )
    return (
        with_distance(point_pairs)
        .filter(F.col("distance_m") <= radius_m)
        .select("a", "b")
    )
