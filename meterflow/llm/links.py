"""Connected components for edge tables of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.frames import stored
from meterflow.operators.components import connected_components


def linked_groups(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Return connected components (node, component) for edges given as long columns a and b.

    A component's id is its smallest node, which has no row of its own. Each task first contracts
    a bounded partition of the edges to star graphs, so few distributed iterations are needed.
    """
    edges = stored(edges.select("a", "b"))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(
            _contract_to_stars, "a long, b long"
        )
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"a": nodes, "b": nodes[parent]})
