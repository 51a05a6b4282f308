"""Connected components of the near-duplicate graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pumphouse.llm.batches import Batches, map_batches
from pumphouse.operators.lockstep import connected_components
from pumphouse.sources.scratch import materialise

EDGES_PER_TASK = 1 << 20


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into ``labels`` in place, mapping each node to its component's lowest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _contract_to_stars(batches: Batches):
    """Replace a partition's edges with one from each non-root id to its component's lowest id."""
    if edge_batches := list(batches):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(edge_batches).columns]
        )
        ids, positions = np.unique(endpoints, return_inverse=True)
        labels = np.arange(len(ids))
        union_components(labels, *positions.reshape(endpoints.shape))
        is_child = ids[labels] < ids
        yield ids[is_child], ids[labels[is_child]]


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component_id`` for every id that is connected to a lower one.

    ``edges`` should be a materialised DataFrame of id pairs. Edges are first contracted locally
    within partitions of bounded size. If there are several partitions, the distributed star
    algorithm then merges their results.
    """
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    stars = map_batches(
        edges.repartition(n_partitions), _contract_to_stars, "node long, parent long"
    )
    components = (
        connected_components(stars)
        if n_partitions > 1
        else materialise(stars, "components")
    )
    return components.toDF("id", "component_id")
