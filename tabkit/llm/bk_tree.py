"""A Burkhard-Keller tree (BK-tree) over 64-bit fingerprints, built and searched breadth-first."""

from collections.abc import Iterator

import numpy as np

# A node can have a child at each Hamming distance from 0 to 64.
_FANOUT = 65
_QUERY_BATCH_SIZE = 512


def build_tree(values: np.ndarray) -> np.ndarray:
    """Return each value's incoming edge as parent * 65 + distance, or -1 for the root (index 0)."""
    edges = np.full(len(values), -1, np.int32)
    pending = np.arange(1, len(values))
    parents = np.zeros_like(pending)
    while len(pending):
        candidate_edges = parents * _FANOUT + _hamming_distances(
            values[pending], values[parents]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        parents = pending[first_idx][inverse_idx]
        is_pending = parents != pending
        pending = pending[is_pending]
        parents = parents[is_pending]
    return edges


def search_tree(
    values: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, value indices) for pairs within Hamming distance `radius`.

    From a node at distance d, only edges from d - radius to d + radius are traversed: by the
    triangle inequality, no other subtree can contain a match.
    """
    children = np.zeros((len(values), _FANOUT + 2 * radius), np.int32)
    children[edges[1:] // _FANOUT, edges[1:] % _FANOUT + radius] = np.arange(
        1, len(values)
    )
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        nodes = np.zeros_like(query_idx)
        while len(query_idx):
            distances = _hamming_distances(queries[query_idx], values[nodes])
            if (is_match := distances <= radius).any():
                yield query_idx[is_match], nodes[is_match]
            candidates = child_windows[nodes, distances].ravel()
            child_idx = np.flatnonzero(candidates)
            query_idx = query_idx[child_idx // (2 * radius + 1)]
            nodes = candidates[child_idx]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
