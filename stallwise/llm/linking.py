"""Connected components of the sparse graph produced by the similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallwise.llm.frames import Columns, map_batches, checkpoint_and_cleanup
from stallwise.operators.components import find_connected_components

_LINKS_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, map each ``node`` to its component's minimum node, ``root``.

    Root nodes have no output row. Each task first contracts its local edges into star graphs. Most
    components fall within a single partition, so this saves several iterations of the distributed
    algorithm.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
            )
            if sum(chunk.shape[1] for chunk in buffer) >= _LINKS_PER_BATCH:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    checkpointed_edges = checkpoint_and_cleanup(edges, least_tasks=1)
    return checkpoint_and_cleanup(
        find_connected_components(
            map_batches(checkpointed_edges, contract_partition, "node long, other long")
        )
    )


def _contract_to_stars(edges: np.ndarray) -> Columns:
    """Link each node to its component's minimum node, using union-find with path compression."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (
        (edge_roots := roots[node_indices.reshape(edges.shape)])[0] != edge_roots[1]
    ).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return {"node": nodes, "other": nodes[roots]}
