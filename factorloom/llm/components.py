"""Connected components of a graph stored as an edge DataFrame.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star
centred on its smallest id. The number of steps is polylogarithmic in the component size. After
each step, edges are also contracted within each partition, so most components usually converge
immediately. No step collects all of a node's neighbours in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrow import prepare_worker
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join

EDGE_SCHEMA = "node long, smaller long"
_EDGES_PER_BATCH = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows, where ``component`` is the smallest reachable node id.

    The smallest node of each component has no row of its own.

    Args:
        edges: ``(node, smaller)`` rows of non-null ids.
    """
    for step in cycle([_large_star, _small_star]):
        edges = materialize(edges.mapInArrow(_contract_partition, EDGE_SCHEMA))
        # A node has converged if it has one smaller neighbour and no larger, or only larger ones.
        endpoints = edges.selectExpr("explode(array(node, smaller)) AS node", "smaller")
        unsettled = materialize(
            endpoints.groupBy("node")
            .agg(F.min("smaller").alias("least"), F.max("smaller").alias("greatest"))
            .filter("least < greatest")
            .drop("greatest")
        )
        if unsettled.isEmpty():
            break
        edges = step(edges, unsettled)
    return materialize(edges.distinct().withColumnRenamed("smaller", "component"))


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, unsettled.withColumnRenamed("node", "smaller"), "smaller", "left"
    )
    return joined.selectExpr("node", "coalesce(least, smaller) AS smaller")


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    return lookup_join(edges, unsettled, "node", "left").selectExpr(
        "if(smaller > least, smaller, node) AS node",
        "coalesce(least, smaller) AS smaller",
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prepare_worker()
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer.clear()
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite edges so each node points directly to the smallest node in its local component."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_child = parents < np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "smaller": nodes[parents[is_child]]}
    )
