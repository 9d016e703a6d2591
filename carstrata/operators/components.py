"""Connected components of a graph of 64-bit ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), so the number of iterations is logarithmic in the path length. After each iteration,
every task also contracts its partition's edges locally, which makes most components converge much sooner.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.operators.joins import build_lookup_table
from carstrata.shipping import ship_package
from carstrata.storage.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its ``root``, the smallest id in its component.

    Root nodes have no row of their own.
    """
    contracted = _contract_partitions(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    while not _is_star_forest(contracted):
        contracted = _contract_partitions(_small_star(_large_star(contracted)))
    return contracted


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one ``(node, root)`` edge per non-root node, preserving connectivity."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([ids, ids[parent]])[:, ids[parent] != ids]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    joined = edges.join(
        _smallest_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(_smallest_neighbours(edges), "node")
        .select(source_node, "smallest")
        .toDF("node", "root")
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return build_lookup_table(edges, ["node"], F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    is_unresolved = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with equivalent star edges and materialize the result."""
    ship_package(edges.sparkSession)
    # Rebalancing limits each partition to the session's advisory partition size, even for a heavily skewed root.
    rebalanced = edges.filter(F.col("node") != F.col("root")).hint("rebalance", "root")
    return materialize(
        rebalanced.mapInArrow(_contract_edge_batches, "node bigint, root bigint")
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["node"], batch["root"]]) for batch in batches]:
        yield pa.record_batch(
            list(to_star_edges(np.concatenate(edges, axis=1))), ["node", "root"]
        )
