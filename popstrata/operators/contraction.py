"""The partition-local step of graph contraction: each task merges the nodes connected by its own edges, without a shuffle."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest index in its component, given a (2, n_edges) array of 0-based endpoints."""
    labels = np.arange(n_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
    return labels


def _elect_local_leaders(edges: pa.RecordBatch) -> pa.RecordBatch:
    encoded = pa.concat_arrays([edges["node"], edges["neighbour"]]).dictionary_encode()
    nodes = encoded.dictionary
    endpoints = encoded.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[endpoints] = np.concatenate([edges["node_draw"], edges["neighbour_draw"]])
    hash_order = np.argsort(hashes)
    leaders = hash_order[
        label_components(np.argsort(hash_order)[endpoints].reshape(2, -1), len(nodes))
    ]
    return pa.record_batch(
        {
            "node": nodes.take(hash_order),
            "leader": nodes.take(leaders),
            "draw": hashes[leaders],
        }
    )


def elect_leaders(
    edges: DataFrame, n_edges: int, seed: int, edges_per_task: int
) -> DataFrame:
    """Assign each ``node`` at either end of ``edges`` a ``leader`` from the same connected component.

    Within each chunk of about ``edges_per_task`` edges, a component's leader is the node with the smallest seeded hash.
    A node in several chunks takes the leader with the smallest hash, so a hub's edges never need to be colocated.
    """

    def elect_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_task:
                yield _elect_local_leaders(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _elect_local_leaders(pa.concat_batches(chunk))

    hashed_edges = edges.withColumns(
        {
            f"{endpoint}_draw": xxhash64(lit(seed), endpoint)
            for endpoint in ("node", "neighbour")
        }
    )
    schema = hashed_edges.selectExpr(
        "node", "node AS leader", "node_draw AS draw"
    ).schema
    local_leaders = hashed_edges.coalesce(
        math.ceil(n_edges / edges_per_task)
    ).mapInArrow(elect_per_chunk, schema)
    return local_leaders.groupBy("node").agg(min_by("leader", "draw").alias("leader"))
