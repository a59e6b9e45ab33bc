"""BK-trees over 64-bit values under the Hamming distance (Burkhard and Keller, 1973).

A tree is a list of nodes, root first. Every other node is the only child of its `parent` at its
`distance`. Building and searching are vectorised across trees and proceed one level at a time.
"""

import numpy as np
import pyarrow as pa

from flatmart.llm.arrays import (
    iter_batch_slices,
    from_lists,
    offsets_to_parent_indices,
    concat_ranges,
    spanning_edges,
    to_lists,
    to_structs,
)

TREE_TYPE = "array<struct<value: long, parent: int, distance: tinyint>>"
_FINGERPRINT_BITS = 64
# Probes are batched to limit the worst-case number of node visits to this value.
_VISITS_PER_BATCH = 2**20


def build_trees(value_lists: pa.Array) -> pa.Array:
    """Build one BK-tree for each list of distinct values."""
    values, offsets = from_lists(value_lists)
    values = values.to_numpy()
    roots = offsets[offsets_to_parent_indices(offsets)]
    parent = roots.copy()
    distance = np.zeros(len(values), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    while len(pending):
        distance[pending] = _hamming(values[pending], values[parent[pending]])
        edge_keys = _edge_key(parent[pending], distance[pending])
        _, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child = pending[first_indices][edge_indices]
        has_collision = child != pending
        pending = pending[has_collision]
        parent[pending] = child[has_collision]
    nodes = to_structs(
        value=values, parent=(parent - roots).astype(np.int32), distance=distance
    )
    return to_lists(nodes, offsets)


def search_trees(
    trees: pa.Array, probe_lists: pa.Array, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges connecting each probe to all values within `radius` in the same row's tree.

    By the triangle inequality, only tree edges within `radius` of the probe's distance to a node
    can lead to a match. Matches are reduced to a spanning forest with at most one edge per value.
    """
    nodes, offsets = from_lists(trees)
    values, parent, distance = (field.to_numpy() for field in nodes.flatten())
    edge_keys = _edge_key(
        parent + offsets[offsets_to_parent_indices(offsets)], distance
    )
    edge_keys[offsets[:-1]] = -1
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    probes, probe_offsets = from_lists(probe_lists)
    probes = probes.to_numpy()
    tree_indices = offsets_to_parent_indices(probe_offsets)
    match_edges = [(values[:0], values[:0])]
    for batch in iter_batch_slices(np.diff(offsets)[tree_indices], _VISITS_PER_BATCH):
        probe = probes[batch]
        node = offsets[tree_indices[batch]]
        matches = []
        while len(node):
            probe_dist = _hamming(probe, values[node])
            matches.append(
                (probe[probe_dist <= radius], values[node[probe_dist <= radius]])
            )
            low = np.searchsorted(
                edge_keys, _edge_key(node, np.maximum(probe_dist - radius, 0))
            )
            high = np.searchsorted(
                edge_keys,
                _edge_key(node, np.minimum(probe_dist + radius, _FINGERPRINT_BITS)),
                "right",
            )
            probe = np.repeat(probe, high - low)
            node = children[concat_ranges(low, high - low)]
        match_edges.append(spanning_edges(*np.hstack(matches)))
    return spanning_edges(*np.hstack(match_edges))


def _hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parent * (_FINGERPRINT_BITS + 1) + distance
