"""Test spatial joins against brute-force pairwise comparison in Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from flatmart.functions import geo
from flatmart.operators import spatial
from tests.support import assert_same_rows, make_df


def distance_metres(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)
    return 2 * geo.EARTH_RADIUS_M * math.asin(min(half_chord, 1))


def generate_points(seed: int, count: int, spread: float) -> list[tuple]:
    """Generate random points around the origin, across the antimeridian and near the south pole."""
    rng = random.Random(seed)

    def sample_offset() -> float:
        return rng.uniform(-spread, spread)

    return [
        point
        for _ in range(count)
        for point in [
            (sample_offset(), sample_offset()),
            (40 + sample_offset(), sample_offset() % 360 - 180),
            (-90 + abs(sample_offset()), rng.uniform(-180, 180)),
        ]
    ]


def make_points_df(spark, points: list[tuple], id_col: str, point_col: str):
    rows = [(index, *point) for index, point in enumerate(points)]
    df = make_df(spark, rows, f"{id_col} int, latitude double, longitude double")
    return df.select(id_col, geo.point().alias(point_col))


def test_radius_join_matches_brute_force(spark):
    places = generate_points(1, 40, 0.03)
    sites = generate_points(2, 40, 0.03)
    pairs_df = spatial.within_radius(
        make_points_df(spark, places, "place", "point"),
        make_points_df(spark, sites, "id", "site"),
        1_500,
    )
    all_pairs = [
        (i, j, distance_metres(p, s))
        for i, p in enumerate(places)
        for j, s in enumerate(sites)
    ]
    expected = [pair for pair in all_pairs if pair[2] <= 1_500]
    assert_same_rows(
        pairs_df.select("place", "id", "distance_m"), expected, tolerance=1e-6
    )


@pytest.mark.parametrize("crowd", [1_000, 3], ids=["site by site", "by the tree"])
def test_totals_within_each_radius_match_brute_force(spark, crowd):
    places = generate_points(1, 20, 0.01)
    sites = [*generate_points(2, 60, 0.006), *generate_points(2, 5, 0.006)]
    radii = (300, 900)
    sites_df = make_points_df(spark, sites, "id", "site").withColumn("sites", F.lit(1))
    pairs_df = spatial.totals_within(
        make_points_df(spark, places, "place", "point"),
        sites_df,
        radii,
        {"sites": "sum"},
        crowd,
    )
    count_exprs = [
        F.expr(f"sum(if(distance_m <= {radius}, sites, 0))") for radius in radii
    ]
    expected = [
        (
            i,
            *[
                sum(distance_metres(place, site) <= radius for site in sites)
                for radius in radii
            ],
        )
        for i, place in enumerate(places)
    ]
    assert_same_rows(
        pairs_df.groupBy("place").agg(*count_exprs),
        [row for row in expected if row[-1]],
    )


def test_dense_sites_are_preaggregated_to_avoid_join_explosion(spark):
    point_expr = geo.point(
        F.expr("1 + id % 100 / 1e6"), F.expr("2 + (id div 100) / 1e6")
    )
    dense_df = spark.range(10_000).select("id", point_expr.alias("point"))
    sites_df = dense_df.selectExpr("point AS site", "1 AS sites")
    pairs_df = spatial.totals_within(dense_df, sites_df, [500], {"sites": "sum"})
    row_count, total_sites = pairs_df.agg(F.count("*"), F.sum("sites")).first()
    assert total_sites == 10_000**2 and row_count <= 8 * 10_000


@pytest.mark.parametrize("crowd", [1_000, 2], ids=["sparse", "crowded"])
def test_nearest_finds_site_at_any_distance_and_breaks_ties_by_lowest_id(spark, crowd):
    places = [
        *generate_points(3, 15, 0.03),
        *generate_points(4, 15, 2),
        *generate_points(5, 15, 49),
        (90, 0),
        (-40, 0),
    ]
    sites = [*generate_points(6, 15, 0.03), *generate_points(7, 40, 1)] * 2
    input_dfs = make_points_df(spark, places, "place", "point"), make_points_df(
        spark, sites, "id", "site"
    )
    actual_df = spatial.nearest(*input_dfs, "place", "id", crowd)
    expected = [
        (i, *min((distance_metres(place, site), j) for j, site in enumerate(sites)))
        for i, place in enumerate(places)
    ]
    assert_same_rows(
        actual_df.select("place", "distance_m", "id"), expected, tolerance=1e-6
    )


def test_nearest_keeps_unmatched_places_when_there_are_no_sites(spark):
    places_df = make_points_df(spark, [(1, 2)], "place", "point")
    sites_df = make_points_df(spark, [], "id", "site")
    assert_same_rows(
        spatial.nearest(places_df, sites_df, "place", "id"), [(0, None, None)]
    )


def brute_force_clusters(points: list[tuple], radius: float) -> list[list[int]]:
    clusters = []
    for i, point in enumerate(points):
        adjacent = [
            c
            for c in clusters
            if any(distance_metres(point, points[j]) <= radius for j in c)
        ]
        clusters = [c for c in clusters if c not in adjacent] + [
            sorted(sum(adjacent, [i]))
        ]
    return sorted(clusters)


@pytest.mark.parametrize("direct_pairs", [1_024, 20])
def test_clusters_match_brute_force_for_sparse_and_dense_points(spark, direct_pairs):
    rng = random.Random(8)
    # Dense groups about 110 m wide, separated by gaps just under or just over 500 m.
    dense_points = [
        (10 + rng.uniform(0, 0.001), start_lon + rng.uniform(0, 0.001))
        for start_lon in (0, 0.0054, 0.0110, 0.0163)
        for _ in range(30)
    ]
    points = [*generate_points(9, 30, 0.015), *dense_points, *[(5.0, 5.0)] * 20]
    clustered_df = spatial.clusters(
        make_points_df(spark, points, "place", "point"), 500, direct_pairs
    )
    clusters = (
        clustered_df.groupBy("cluster")
        .agg(F.sort_array(F.collect_list("place")))
        .collect()
    )
    assert sorted(members for _, members in clusters) == brute_force_clusters(
        points, 500
    )
