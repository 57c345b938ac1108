"""Task-local connected components, used to minimise edges while preserving connectivity."""

import numpy as np


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component. Node IDs are zero-based."""
    roots = np.arange(n_nodes, dtype=np.int32)
    while len(src):
        np.minimum.at(
            roots, np.maximum(src, dst), np.minimum(src, dst).astype(np.int32)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
