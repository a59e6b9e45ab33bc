"""Market segments: k-means over price level, size and remaining lease.

Each k-means iteration scans all sales. The initial centroids are therefore optimised on a small
grid first, so that one or two iterations are enough to converge.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flatmart.learning.seeding import initialise_centroids
from flatmart.models.features import filter_not_null
from flatmart.operators.reuse import materialize
from flatmart.schemas import REAL, build_schema
from flatmart.sources.tables import Table

NUM_SEGMENTS = 6
FEATURES = {
    "price_level": "ln(price_per_sqm)",
    "size": "ln(floor_area_sqm)",
    "lease": "double(lease_months)",
}
SEGMENT_MODEL_SCHEMA = build_schema(
    means=ArrayType(REAL),
    deviations=ArrayType(REAL),
    centres=ArrayType(ArrayType(REAL)),
)

# The fit has converged once a centroid update would reassign at most this fraction of sales.
CONVERGENCE_FRACTION = 0.01
# Lloyd's algorithm always converges in theory, so reaching this limit is an error.
_MAX_ITERATIONS = 1_000

Vector = list[float]


@dataclass(frozen=True)
class SegmentModel:
    """Per-feature scaling parameters and the centroids, ordered by segment number."""

    means: Vector
    deviations: Vector
    centres: list[Vector]

    def assign(self, sales: DataFrame) -> DataFrame:
        """Add a 1-based `segment` column, dropping sales whose remaining lease is null."""
        points = self._standardise(_with_features(sales))
        return points.select(
            *sales.columns, _nearest_centroid(self.centres).alias("segment")
        )

    def save(self, table: Table) -> None:
        values = [
            F.lit(getattr(self, field.name)).cast(field.dataType).alias(field.name)
            for field in SEGMENT_MODEL_SCHEMA
        ]
        table.rewrite(table.location.spark.range(0, 1, 1, 1).select(*values))

    @classmethod
    def load(cls, table: Table) -> "SegmentModel":
        return cls(**table.read().first().asDict())

    def _standardise(self, features: DataFrame) -> DataFrame:
        return features.withColumns(
            {
                name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
                for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
            }
        )


def fit_segments(sales: DataFrame, k: int = NUM_SEGMENTS) -> SegmentModel:
    """Fit `k` segments, numbered by ascending price level.

    Fewer segments are returned only if there are fewer than `k` distinct points.
    """
    features = materialize(_with_features(sales).select(*FEATURES))
    means = ", ".join(f"avg({name})" for name in FEATURES)
    stddevs = ", ".join(
        f"if(min({name}) < max({name}), stddev_pop({name}), 0)" for name in FEATURES
    )
    scaling = features.selectExpr(f"array({means})", f"array({stddevs})").first()
    model = SegmentModel(*scaling, centres=[[0.0] * len(FEATURES)])
    if not any(model.deviations):
        return model
    points = model._standardise(features)
    return replace(
        model, centres=_refine_centroids(points, initialise_centroids(points, k), k)
    )


def _with_features(sales: DataFrame) -> DataFrame:
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    return filter_not_null(sales, "lease_months").selectExpr("*", *feature_exprs)


def _squared_distances(centroids: list[Vector]) -> list[str]:
    return [
        " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(FEATURES, centroid)
        )
        for centroid in centroids
    ]


def _nearest_centroid(centroids: list[Vector]) -> Column:
    distances = f"array({', '.join(_squared_distances(centroids))})"
    return F.expr(f"int(array_position({distances}, array_min({distances})))")


def _refine_centroids(
    points: DataFrame, centroids: list[Vector], k: int
) -> list[Vector]:
    """Run Lloyd's algorithm on the full data, reseeding empty segments with the furthest point."""
    for _ in range(_MAX_ITERATIONS):
        segments = (
            points.groupBy(_nearest_centroid(centroids).alias("number"))
            .avg(*FEATURES)
            .collect()
        )
        segments.sort(key=lambda segment: segment[1:])
        centroids = [centroids[segment.number - 1] for segment in segments]
        means = [list(segment[1:]) for segment in segments]

        if len(means) < k and (
            furthest_point := _find_furthest_point(points, centroids)
        ):
            centroids = [*means, furthest_point]
            continue
        reassigned = (_nearest_centroid(centroids) != _nearest_centroid(means)).cast(
            "double"
        )
        if points.agg(F.avg(reassigned)).first()[0] <= CONVERGENCE_FRACTION:
            return centroids
        centroids = means
    raise RuntimeError(f"the segments have not settled in {_MAX_ITERATIONS} passes")


def _find_furthest_point(points: DataFrame, centroids: list[Vector]) -> Vector | None:
    """Return the point furthest from its centroid, among segments with multiple distinct points."""
    point = f"array({', '.join(FEATURES)})"
    distance = f"array_min(array({', '.join(_squared_distances(centroids))}))"
    segments = points.groupBy(_nearest_centroid(centroids)).agg(
        F.expr(f"min({point}) != max({point}) AS divisible"),
        F.expr(f"max(struct({distance} AS distance, {point} AS point)) AS furthest"),
    )
    return segments.filter("divisible").selectExpr("max(furthest).point").first()[0]
