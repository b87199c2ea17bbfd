"""Connected components of a graph with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadpulse.llm.frames import n_parts, materialize
from threadpulse.operators.graphs import connected_components

EDGES_PER_TASK = 2**20


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to the smallest node reachable through ``edges``."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch([nodes[roots][is_leaf], nodes[is_leaf]], ["a", "b"])


def components(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node id in its ``component``.

    Each task first contracts bounded chunks of edges to stars, which reduces the number of passes
    over the full graph.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    edges = materialize(edges, "links")
    coalesced_edges = edges.coalesce(n_parts(edges.count(), links_per_task))
    return materialize(
        connected_components(
            coalesced_edges.mapInArrow(contract_partition, "a long, b long")
        ),
        "components",
    )
