"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every
node merges into the neighbour with the lowest hash. This is a plain aggregation, so high-degree
nodes are combined map-side before the shuffle. It shrinks any graph, including long chains, by a
constant factor per iteration on average.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.joins import lookup
from turnstile.session import get_round_row_limit
from turnstile.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its component's ``label``.

    Nodes are numbers or strings, and the label is an arbitrary node of the component.
    """
    label_maps = []
    for iteration in count():
        label_maps.append(materialize(_merge_into_neighbours(edges, seed=iteration)))
        edges = materialize(_contract(edges, label_maps[-1]))
        edge_count = edges.count()
        if edge_count <= get_round_row_limit(edges.sparkSession):
            break
    if edge_count:
        label_maps.append(
            edges.coalesce(1).mapInArrow(_union_find, label_maps[-1].schema)
        )

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        joined = lookup(label_map, final_labels, "label")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ("a", "b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["label"].alias("label"))


def _contract(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        labels = label_map.select(F.col("node").alias(endpoint), "label")
        edges = (
            lookup(edges, labels, endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _union_find(batches):
    """Run union-find on the remaining edges, which the caller has checked fit in one task."""
    edges = pa.Table.from_batches(list(batches))
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_pylist()
    parent = list(range(len(nodes)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(indices, indices[edges.num_rows :]):
        parent[find_root(a)] = find_root(b)
    labels = nodes.take([find_root(node) for node in range(len(nodes))])
    yield pa.record_batch({"node": nodes, "label": labels})
