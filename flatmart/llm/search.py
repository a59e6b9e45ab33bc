"""Exact top-k inner product search with pivot-based candidate pruning.

By the triangle inequality, two vectors' distances to a pivot differ by at most the distance between
them (Micó, Oncina and Vidal's LAESA, 1994). The largest such difference is a lower bound on that
distance, and since `2 q·x = |q|² + |x|² - |q - x|²`, it gives an upper bound on the score.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart.llm.arrays import from_lists, to_lists
from flatmart.operators.reuse import materialize

# Number of vectors sampled for pivot selection. Pivots affect only pruning, never the result.
PIVOT_SAMPLE_SIZE = 1024
# Queries per batch within a task, and candidates scored per query between early-termination checks.
_QUERY_BATCH, _STEP = 32, 64
# Bounds are relaxed by this fraction of the squared norms, which far exceeds the rounding error.
_TOLERANCE = 1e-9
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or return null unless all are finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    *,
    pivots: int = 32,
    block_rows: int = 4096
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` highest inner products.

    Both inputs need an integer `vec_id` and a `vector` of integers; other columns are ignored. A
    query never matches its own id, and returns fewer than `k` rows if there are too few candidates.
    Ties go to the smaller id. Rows with a null id, vector or component are dropped, and ids are
    deduplicated by keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    Scores are clipped to ±(2**63 - 1).

    Both inputs are hash-partitioned into blocks of about `block_rows` rows, and each task searches
    one pair of blocks. Only the pivots are broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = _clean_vectors(queries), materialize(_clean_vectors(corpus))
    sample = (
        corpus.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(PIVOT_SAMPLE_SIZE)
        .toArrow()
    )
    pivot_vectors = _choose_pivots(sample["vector"].combine_chunks(), pivots)

    @F.arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = _compute_pivot_distances(
            *_to_padded_matrices(vectors, pivot_vectors)
        )
        return to_lists(
            distances.ravel(), np.arange(len(vectors) + 1) * len(pivot_vectors)
        )

    def search_block_pair(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, corpus_block.sort_by("vec_id"), k)

    queries, corpus = (
        materialize(df.withColumn("distances", compute_distances("vector")))
        for df in (queries, corpus)
    )
    grid_rows, grid_cols = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, corpus)
    )
    left = queries.select(
        "*",
        _assign_block(grid_rows).alias("row"),
        _explode_blocks(grid_cols).alias("column"),
    )
    right = corpus.select(
        "*",
        _explode_blocks(grid_rows).alias("row"),
        _assign_block(grid_cols).alias("column"),
    )
    block_pairs = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = block_pairs.applyInArrow(search_block_pair, _RESULT_SCHEMA).withColumn(
        "rank", rank
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    non_null = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    return non_null.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_padded_matrices(*arrays: pa.Array) -> list[np.ndarray]:
    """Convert list arrays to matrices, zero-padded to a common width."""
    flat = [
        (values.to_numpy(), np.diff(offsets))
        for values, offsets in map(from_lists, arrays)
    ]
    width = max(lengths.max(initial=0) for _, lengths in flat)
    matrices = [
        np.zeros((len(lengths), width), values.dtype) for values, lengths in flat
    ]
    for matrix, (values, lengths) in zip(matrices, flat):
        matrix[np.arange(width) < lengths[:, None]] = values
    return matrices


def _compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    distances = np.empty((len(vectors), len(pivots)))
    for index, pivot in enumerate(pivots.astype(float)):
        distances[:, index] = np.linalg.norm(vectors - pivot, axis=1)
    return distances


def _choose_pivots(sample: pa.Array, num_pivots: int) -> pa.Array:
    """Select pivots by farthest-first traversal, maximizing the distance to the nearest pivot."""
    (vectors,) = _to_padded_matrices(sample)
    min_distances = np.full(len(vectors), np.inf)
    indices = []
    for _ in range(min(num_pivots, len(vectors))):
        indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances,
            _compute_pivot_distances(vectors, vectors[indices[-1:]])[:, 0],
        )
    return sample.take(pa.array(indices, pa.int64()))


def _search_blocks(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(corpus):
        query_ids = queries["vec_id"].to_numpy()
        corpus_ids = corpus["vec_id"].to_numpy()
        (query_vectors, corpus_vectors), (query_distances, corpus_distances) = (
            _to_padded_matrices(
                queries[name].combine_chunks(), corpus[name].combine_chunks()
            )
            for name in ("vector", "distances")
        )
        for start in range(0, len(queries), _QUERY_BATCH):
            batch = slice(start, start + _QUERY_BATCH)
            bounds = compute_upper_bounds(
                query_vectors[batch],
                query_distances[batch],
                corpus_vectors,
                corpus_distances,
            )
            bounds[query_ids[batch, None] == corpus_ids] = -np.inf
            scores = score_with_pruning(query_vectors[batch], corpus_vectors, bounds, k)
            for query_id, query_scores in zip(query_ids[batch], scores):
                scored_idx = np.flatnonzero(query_scores > _LOWEST)
                top_idx = scored_idx[
                    np.argsort(-query_scores[scored_idx], kind="stable")[:k]
                ]
                results.append(
                    np.stack(
                        [
                            np.full(len(top_idx), query_id),
                            corpus_ids[top_idx],
                            query_scores[top_idx],
                        ]
                    )
                )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def compute_upper_bounds(
    queries: np.ndarray,
    query_distances: np.ndarray,
    vectors: np.ndarray,
    vector_distances: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on each query-vector inner product from their pivot distances."""
    distance_bounds = np.zeros((len(queries), len(vectors)))
    for query_to_pivot, vector_to_pivot in zip(
        query_distances.T, np.ascontiguousarray(vector_distances.T)
    ):
        np.maximum(
            distance_bounds,
            np.abs(query_to_pivot[:, None] - vector_to_pivot),
            out=distance_bounds,
        )
    sq_norm_sums = np.add.outer(
        *(np.square(matrix, dtype=float).sum(1) for matrix in (queries, vectors))
    )
    slack = _TOLERANCE * (
        sq_norm_sums + np.square(query_distances).max(1, initial=0)[:, None]
    )
    return (sq_norm_sums - distance_bounds**2) / 2 + slack


def score_with_pruning(
    queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return the scores at or above each query's k-th best, with the int64 minimum elsewhere.

    A query terminates early once its next upper bound is below that score, since no remaining
    vector can beat or tie it. A bound of negative infinity excludes a vector.
    """
    order = np.argsort(-bounds, axis=1)
    scores = np.full(bounds.shape, _LOWEST)
    top_scores = np.full((len(queries), min(k, len(vectors))), _LOWEST)
    max_norms = [np.linalg.norm(matrix, axis=1).max() for matrix in (queries, vectors)]
    active = np.arange(len(queries))
    for start in range(0, len(vectors), _STEP):
        active = active[bounds[active, order[active, start]] >= top_scores[active, 0]]
        if not len(active):
            break
        pair_idx = active[:, None], order[active, start : start + _STEP]
        batch_scores = _inner_products(
            queries[active], vectors[pair_idx[1]], math.prod(max_norms) >= 2**62
        )
        scores[pair_idx] = np.where(bounds[pair_idx] > -np.inf, batch_scores, _LOWEST)
        top_scores[active] = np.sort(np.hstack([top_scores[active], scores[pair_idx]]))[
            :, -top_scores.shape[1] :
        ]
    return np.where(scores >= top_scores[:, :1], scores, _LOWEST)


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, may_overflow: bool
) -> np.ndarray:
    if not may_overflow:
        return np.einsum("qd,qcd->qc", queries, candidates)
    exact = (queries[:, None].astype(object) * candidates.astype(object)).sum(axis=2)
    return np.clip(exact, -_HIGHEST, _HIGHEST).astype(np.int64)
