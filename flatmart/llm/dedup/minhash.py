"""MinHash LSH banding (Broder, 1997) with exact Jaccard verification of candidate paragraphs."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    iter_batch_slices,
    from_lists,
    mix64,
    offsets_to_parent_indices,
    spanning_edges,
)
from flatmart.operators.joins import join_lookup, join_materialized_lookup, prefilter
from flatmart.operators.reuse import materialize

# Shingles per batch for hashing and for comparison, sized to keep the working set in the CPU cache.
_HASHED, _COMPARED = 2**15, 2**12


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Choose the longest bands (fewest false positives) that achieve `recall` at `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give recall {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each non-empty list of well-mixed shingle hashes."""
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)) | 1
        )
        signatures = np.empty((len(multipliers), len(offsets) - 1), np.uint64)
        for batch in iter_batch_slices(np.diff(offsets), _HASHED):
            batch_shingles = shingles[offsets[batch.start] : offsets[batch.stop]]
            starts = offsets[batch] - offsets[batch.start]
            for min_hashes, multiplier in zip(signatures, multipliers):
                min_hashes[batch] = np.minimum.reduceat(
                    batch_shingles * multiplier, starts
                )
        return (
            mix64(signatures)
            .reshape(self.bands, self.rows, len(offsets) - 1)
            .sum(axis=1)
            .T
        )


def find_similar_edges(
    paragraphs: DataFrame,
    load_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return edges (`a`, `b`) between the digests of similar paragraphs.

    The edges give the same connected components as all colliding pairs with a Jaccard similarity of
    at least `threshold`.

    `paragraphs` has `digest` and `bands`; `load_shingles` adds the distinct `shingles` to digests.
    Each member of a bucket is first compared only with the hub, the bucket's minimum digest.
    Members that match their hub are connected through it, so only pairs that include an unmatched
    member are left to compare.
    """
    bands = paragraphs.select("digest", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("digest").alias("hub"), F.max("digest").alias("last")
    )
    hubs = materialize(buckets.filter("hub != last").drop("last"))
    candidates = join_materialized_lookup(
        prefilter(bands, hubs, ["band"]), hubs, ["band"], "inner"
    )
    members = materialize(candidates.select("hub", "digest").distinct())

    shingle_sets = materialize(load_shingles(members.select("digest").distinct()))
    pairs = join_materialized_lookup(
        members.filter("hub != digest"),
        shingle_sets.toDF("hub", "hub_shingles"),
        ["hub"],
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles"))
    matches_hub = (
        overlap / (F.size("shingles") + F.size("hub_shingles") - overlap) >= threshold
    )
    hub_comparisons = materialize(
        pairs.join(shingle_sets, "digest").select(
            "hub", "digest", "shingles", matches_hub.alias("attached")
        )
    )

    def compare_cells(
        cell_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in cell_batches:
            yield pa.record_batch(
                list(_find_cell_edges(batch["members"], threshold)), ["a", "b"]
            )

    cell_edges = _build_comparison_cells(hub_comparisons, tile_size).mapInArrow(
        compare_cells, "a long, b long"
    )
    return cell_edges.union(hub_comparisons.filter("attached").select("digest", "hub"))


def _build_comparison_cells(hub_comparisons: DataFrame, tile_size: int) -> DataFrame:
    """Group `members` into cells of about two tiles for pairwise comparison.

    Each unmatched member shares a cell with every other member of its hub.
    """
    unmatched_tiles = F.ceil(F.count_if(~F.col("attached")) / tile_size)
    hub_stats = hub_comparisons.groupBy("hub").agg(
        F.count("*").alias("size"),
        unmatched_tiles.alias("stray_tiles"),
        (unmatched_tiles + F.ceil(F.count_if("attached") / tile_size)).alias("tiles"),
    )
    unresolved = join_lookup(
        hub_comparisons,
        hub_stats.filter("size > 1 AND stray_tiles > 0"),
        ["hub"],
        "inner",
    )
    tiled = unresolved.selectExpr(
        "*",
        "if(attached, stray_tiles + pmod(digest, tiles - stray_tiles), pmod(digest, stray_tiles))"
        " AS tile",
        "explode(sequence(0, if(attached, stray_tiles, tiles) - 1)) AS partner",
    ).filter("tile != partner OR tiles = 1")
    cells = tiled.groupBy(
        "hub", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    members = F.collect_list(F.struct("digest", "shingles"))
    return cells.agg(members.alias("members")).select("members")


def _find_cell_edges(
    cells: pa.Array, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    members, cell_offsets = from_lists(cells)
    shingles, offsets = from_lists(members.field("shingles"))
    digests = members.field("digest").to_numpy()
    shingles = shingles.to_numpy()
    edges = [(digests[:0], digests[:0])]
    for start, stop in zip(cell_offsets[:-1], cell_offsets[1:]):
        set_offsets = offsets[start : stop + 1]
        overlap = _intersection_sizes(
            shingles[set_offsets[0] : set_offsets[-1]], set_offsets
        )
        sizes = np.diff(set_offsets)
        a, b = np.nonzero(overlap / (sizes[:, None] + sizes - overlap) >= threshold)
        edges.append(
            tuple(
                digests[start + endpoints]
                for endpoints in spanning_edges(a[a < b], b[a < b])
            )
        )
    return spanning_edges(*np.hstack(edges))


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from their incidence matrix."""
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = offsets_to_parent_indices(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlap = np.zeros((len(offsets) - 1,) * 2)
    for batch_idx in range(math.ceil(is_shared.sum() / _COMPARED)):
        in_batch = columns // _COMPARED == batch_idx
        incidence = np.zeros(
            (len(overlap), min(_COMPARED, is_shared.sum())), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] % _COMPARED] = 1
        overlap += incidence @ incidence.T
    return overlap
