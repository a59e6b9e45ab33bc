"""Proximity queries between places and sites: radius join, radius aggregation and nearest neighbour.

Where sites are dense, joining every place to each of them would be quadratic. They are then
aggregated into a tree of progressively smaller grid cells. A tree *node* summarises the sites in
one `cell` with a representative `site`, a `span` bounding the distance to all the others, and their
aggregates. A query expands a node only when this summary is not enough to determine the result.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.numeric import Totals, build_aggregates
from flatmart.operators.joins import join_lookup, with_source_partition
from flatmart.operators.reuse import materialize
from flatmart.operators.spatial import grid

# Cells with more sites than this are subdivided.
MAX_SITES_PER_CELL = 32

_BRANCHING_FACTOR = 4
# Cell sizes in metres: one that contains the Earth, and the starting sizes for the density check.
_EARTH_SIDE_M = 2.0**24
_DISTRICT_SIDE_M = 2.0**12
_BLOCK_SIDE_M = 2.0**9


def within_radius(places: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Join each place to the sites at most `radius_m` away, and add `distance_m`."""
    search_radius = radius_m + grid.TOLERANCE_M
    cell_size = 2 * search_radius
    site_cells = grid.with_cartesian_coordinates(sites, "site")
    for axis in grid.AXES:
        min_index = F.floor((F.col(axis) - search_radius) / cell_size)
        site_cells = site_cells.withColumn(
            axis, F.explode(F.array(min_index, min_index + 1))
        )
    site_cells = site_cells.select(*sites.columns, F.struct(*grid.AXES).alias("cell"))
    place_cells = grid.with_cartesian_coordinates(places, "point").select(
        *places.columns, grid.grid_cell(cell_size).alias("cell")
    )
    pairs = grid.with_distance(
        join_lookup(place_cells, site_cells, ["cell"], "inner").drop("cell")
    )
    return pairs.filter(F.col("distance_m") <= radius_m)


def totals_within(
    places: DataFrame,
    sites: DataFrame,
    radii_m: Sequence[float],
    totals: Totals,
    max_sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Join each place to partial `totals` of the sites within the largest radius.

    For each radius, all sites aggregated in a row are on the same side of it as the row's
    `distance_m`.
    """
    sites = _merge_duplicate_points(sites, totals)
    leaf_size = _find_leaf_cell_size(sites, _BLOCK_SIDE_M, max_sites_per_cell)
    if leaf_size == _BLOCK_SIDE_M:
        return within_radius(places, sites, max(radii_m)).drop("site")

    distance = F.col("distance_m")
    error_bound = F.col("node.span") + grid.TOLERANCE_M
    near_boundary = reduce(
        operator.or_, [F.abs(distance - radius) <= error_bound for radius in radii_m]
    )
    blocks, *levels = _build_tree(sites, totals, _BLOCK_SIDE_M, leaf_size)
    search_radius = max(radii_m) + 2 * _BLOCK_SIDE_M
    query_points = with_source_partition(places)
    pairs = within_radius(
        query_points, blocks.select("node", "node.site"), search_radius
    )
    for level in levels:
        keyed_pairs = pairs.withColumn(
            "parent", F.when(near_boundary, F.col("node.cell"))
        )
        expanded = join_lookup(
            keyed_pairs, level.withColumnRenamed("node", "child"), ["parent"]
        )
        nodes = expanded.select(
            *query_points.columns, F.coalesce("child", "node").alias("node")
        )
        pairs = grid.with_distance(nodes, "node.site")
    return pairs.filter(distance <= max(radii_m)).select(
        *places.columns, *[f"node.{column}" for column in totals], distance
    )


def nearest(
    places: DataFrame,
    sites: DataFrame,
    place_id: str,
    site_id: str,
    max_sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Return the nearest site and its `distance_m` for each `place_id`, with no distance limit.

    Ties are broken by the lowest `site_id`. The site columns are null if there are no sites. A
    search of neighbouring cells resolves most places; only the rest fall back to a tree search.
    """
    detail_columns = [
        site_id,
        *(column for column in sites.columns if column not in (site_id, "site")),
    ]
    tie_breaker = {"details": "min"}
    sites = _merge_duplicate_points(
        sites.select("site", F.struct(*detail_columns).alias("details")), tie_breaker
    )
    leaf_size = _find_leaf_cell_size(sites, _DISTRICT_SIDE_M, max_sites_per_cell)
    places = materialize(places.select(place_id, "point"))
    closest = F.min(F.struct("distance_m", "details")).alias("closest")

    nearby_matches = materialize(
        within_radius(places, sites, leaf_size / 2).groupBy(place_id).agg(closest)
    )
    tree = _build_tree(sites, tie_breaker, _EARTH_SIDE_M / _BRANCHING_FACTOR, leaf_size)
    distant_candidates = _search_tree(
        places.join(nearby_matches, place_id, "anti"), tree, place_id
    )
    matches = nearby_matches.unionByName(
        distant_candidates.groupBy(place_id).agg(closest)
    )
    return places.join(matches, place_id, "left").select(
        place_id, "closest.details.*", "closest.distance_m"
    )


def _search_tree(places: DataFrame, tree: list[DataFrame], place_id: str) -> DataFrame:
    """Find nearest-site candidates by branch and bound, pruning nodes that cannot be closer."""
    min_distance = F.min("distance_m").over(Window.partitionBy(place_id))
    pairs = grid.with_cartesian_coordinates(places, "point").withColumn(
        "parent", grid.grid_cell(_EARTH_SIDE_M)
    )
    for level in tree:
        expanded = join_lookup(
            pairs.select(place_id, "point", "parent"), level, ["parent"], "inner"
        )
        pairs = (
            grid.with_distance(expanded, "node.site")
            .withColumns({"best": min_distance, "parent": F.col("node.cell")})
            .filter(
                F.col("distance_m") - F.col("node.span")
                <= F.col("best") + grid.TOLERANCE_M
            )
        )
    return pairs.select(place_id, "distance_m", "node.details")


def _merge_duplicate_points(sites: DataFrame, totals: Totals) -> DataFrame:
    return materialize(sites.groupBy("site").agg(*build_aggregates(totals)))


def _find_leaf_cell_size(
    sites: DataFrame, cell_size: float, max_sites_per_cell: int
) -> float:
    """Reduce `cell_size` until no cell exceeds `max_sites_per_cell` or the size limit is reached."""
    site_coords = grid.with_cartesian_coordinates(sites, "site")
    while cell_size > grid.MIN_CELL_SIZE_M:
        if (
            site_coords.groupBy(grid.grid_cell(cell_size))
            .count()
            .filter(F.col("count") > max_sites_per_cell)
            .isEmpty()
        ):
            break
        cell_size /= _BRANCHING_FACTOR
    return cell_size


def _build_tree(
    sites: DataFrame, totals: Totals, top_size: float, leaf_size: float
) -> list[DataFrame]:
    """Return a DataFrame of `parent` and `node` per level, from the largest cells to single sites."""
    cell_sizes = [top_size]
    while cell_sizes[-1] > leaf_size:
        cell_sizes.append(cell_sizes[-1] / _BRANCHING_FACTOR)
    site_coords = grid.with_cartesian_coordinates(sites, "site")
    size_col = F.col("side")
    node = F.struct("cell", "site", "span", *totals).alias("node")
    cells = materialize(
        site_coords.withColumn("side", F.explode(F.lit(cell_sizes)))
        .groupBy(
            size_col,
            grid.grid_cell(size_col * _BRANCHING_FACTOR).alias("parent"),
            grid.grid_cell(size_col).alias("cell"),
        )
        .agg(
            F.min("site").alias("site"),
            *grid.bounding_box_aggregates(),
            *build_aggregates(totals),
        )
        .withColumn("span", grid.surface_distance("max_{axis} - min_{axis}"))
        .select(size_col, "parent", node)
    )
    leaf_sites = site_coords.withColumns(
        {"cell": grid.grid_cell(leaf_size), "span": F.lit(0.0)}
    )
    leaves = leaf_sites.select(F.col("cell").alias("parent"), node)
    return [
        *(cells.filter(size_col == size).drop("side") for size in cell_sizes),
        leaves,
    ]
