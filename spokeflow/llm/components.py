"""Connected components of the duplicate graph, computed in few rounds.

Before each round of star contraction, every task reduces a bounded subset of the edges to stars in memory, as in
Lattanzi et al., "Filtering: A Method for Solving Graph Problems in MapReduce" (2011). This preserves the components
without increasing the edge count, and leaves the rounds only the work that requires a shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow.operators.components import is_forest_of_stars, star_round
from spokeflow.sinks.scratch import materialize


def find_connected_components(
    edges: DataFrame, num_nodes: int, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` in a two-column edge list to `parent`, the lowest ID in its connected component.

    Component roots have no row of their own. `num_nodes` may be an estimate.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= edges_per_task:
                yield _build_star_edges(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    def contract_edges(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(max(math.ceil(num_nodes / edges_per_task), 1))
        return materialize(
            partitioned.mapInArrow(contract_partition, "node long, parent long")
        )

    stars = contract_edges(edges)
    while not is_forest_of_stars(stars):
        stars = contract_edges(star_round(stars))
    return stars


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left` and `right` pair and return the updated `roots`, the lowest index in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    ids, indices = np.unique(endpoints, return_inverse=True)
    parents = ids[union_components(np.arange(len(ids)), *indices.reshape(2, -1))]
    return pa.record_batch(
        [ids[ids != parents], parents[ids != parents]], ["node", "parent"]
    )
