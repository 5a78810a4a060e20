"""Iterative kernels for connected components and bin packing. Each runs within a task on input of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_BATCH = 500_000


def local_forests(
    batches: Iterable[pd.DataFrame],
    links_per_forest: int = MAX_EDGES_PER_BATCH,
    seed: int = 0,
) -> Iterator[pd.DataFrame]:
    """For each bounded chunk of edges, map every `node` to the lowest-`rank` `root` of its connected component."""
    buffer, edge_count = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= links_per_forest:
            yield _build_spanning_forest(pd.concat(buffer), seed)
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_spanning_forest(pd.concat(buffer), seed)


def _build_spanning_forest(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    ranks = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
        np.int64
    )
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    src, dst = np.split(np.argsort(rank_order)[codes], 2)

    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return pd.DataFrame({"node": nodes, "root": nodes[parent], "rank": ranks[parent]})


def first_fit(
    volumes: list[int], weights: list[int], max_volume: int, max_weight: int
) -> list[int]:
    """Run first-fit bin packing and return, for each item, the index of the first item in its bin."""
    free_volume = np.full(len(volumes), max_volume)
    free_weight = np.full(len(volumes), max_weight)
    bin_leaders, assignments = [], []
    for item_idx, (volume, weight) in enumerate(zip(volumes, weights, strict=True)):
        n_candidates = len(bin_leaders) + 1
        bin_idx = np.argmax(
            (free_volume[:n_candidates] >= volume)
            & (free_weight[:n_candidates] >= weight)
        )
        if bin_idx == len(bin_leaders):
            bin_leaders.append(item_idx)
        free_volume[bin_idx] -= volume
        free_weight[bin_idx] -= weight
        assignments.append(bin_leaders[bin_idx])
    return assignments
