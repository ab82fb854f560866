"""Approximate nearest neighbours using greedy beam search over an NN-descent graph.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures" (WWW 2011). A neighbour of a neighbour is likely to be a neighbour, so each
iteration joins every node to its neighbours' vectors and generates candidate edges between them.

Distances are Euclidean, in double precision. Identical vectors are deduplicated into one node,
keyed by hash, so duplicates cannot displace other neighbours. Rows are skipped if ``vec_id`` is
null, or if ``embedding`` is null, empty or all zeros, has a null or non-finite component, or does
not have the most common dimension.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.llm.arrays import (
    GOLDEN_GAMMA,
    search_sorted_keys,
    group_hashes,
    mix64,
    position_in_run,
    stable_argsort,
)
from turnstile.llm.blocks import (
    MESSAGE_SCHEMA,
    Blocks,
    ColumnArrays,
    BlockContents,
    BlockMessage,
    BlockRouter,
    BlockFunction,
    get_entries_per_block,
    deliver,
    encode_message,
    messages_to_arrow,
    map_blocks,
    create_router,
    store_blocks,
    take,
)
from turnstile.llm.frames import materialize_to_scratch
from turnstile.llm.keyed import join_table, hash_to_shard
from turnstile.operators.joins import lookup
from turnstile.operators.rows import union_all

_log = logging.getLogger(__name__)

# Lower bounds for the default degree and initial beam width. Both defaults grow with the row count.
_LEAST_DEGREE, _LEAST_BEAM = 32, 128

# Each neighbour's candidates are the nearest 1/16 of the neighbourhood, but at least this many.
_CANDIDATE_SAMPLE_SIZE = 4

# Minimum number of pseudorandom entry points per search, in addition to the query's own node, if any.
_ENTRY_POINTS = 8

# Number of queries also searched by brute force to estimate recall.
_RECALL_SAMPLE_SIZE = 256

_SEARCH_RESULT_SCHEMA = "query long, node long, score double"

# Nodes per local join batch, sized so the distance matrices stay in the CPU cache.
_NODES_PER_BATCH = 32


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN index in the scratch directory. Exiting a ``with`` block deletes its graph.

    ``members`` maps each ``vec_id`` to its ``node``. Each block of ``graph`` holds ``nodes`` and
    their neighbourhoods (``circles``): forward neighbours plus the nearest reverse neighbours.
    """

    members: DataFrame
    graph: Blocks
    dimension: int
    degree: int

    def __enter__(self) -> "NeighbourGraph":
        return self

    def __exit__(self, *_) -> None:
        self.graph.drop()


def build_graph(
    vectors: DataFrame,
    degree: int | None = None,
    tolerance: float = 0.1,
    max_iterations: int = 30,
) -> NeighbourGraph:
    """Build a k-NN graph of (``vec_id``, ``embedding``) rows with ``degree`` neighbours per node.

    The default degree grows logarithmically with the row count.

    NN-descent stops when the fraction of edges replaced in an iteration is at most ``tolerance``,
    or with a warning after ``max_iterations``. Rows are deduplicated and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, row_count = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    valid_vectors = materialize_to_scratch(
        valid_vectors.filter(F.size("vector") == dimension)
    )
    degree = degree or max(_LEAST_DEGREE, 2 * row_count.bit_length())
    # Size blocks by the neighbourhood vectors or their pairwise distances, whichever is larger.
    router = create_router(
        vectors.sparkSession, row_count * degree * max(dimension, 2 * degree) / 6
    )

    def initialize_block(block, contents):
        nodes = _deduplicate_nodes(contents["nodes"])
        yield encode_message(block, "nodes", nodes)
        initial_edges = _random_edges(nodes["key"], 1, degree + 1)
        yield from _emit_reverse_edges(router, block, initial_edges, degree)

    graph = _shuffle_and_store(
        _apply_by_node(valid_vectors, router, initialize_block), router
    )
    edge_count = graph.size("nodes") * degree
    for _ in range(max_iterations):
        with graph as previous_graph:
            graph = _nn_descent_step(previous_graph, degree)
        if graph.size("replaced") <= tolerance * edge_count:
            break
    else:
        _log.warning("NN-descent had not settled after %d iterations", max_iterations)

    def finalize_block(block, contents):
        if "nodes" in contents:
            yield encode_message(block, "nodes", contents["nodes"])
            yield encode_message(
                block,
                "circles",
                {"members": _build_neighbourhoods(contents, degree)[0]},
            )

    with graph:
        final_graph = store_blocks(graph.apply(finalize_block), router)
    return NeighbourGraph(
        valid_vectors.select("vec_id", "node").distinct(),
        final_graph,
        dimension,
        degree,
    )


def nearest_neighbours(
    index: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = None,
    recall: float = 0.95,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact distance.
    Ties are broken by ascending ``vec_id``, and a query's own id is excluded. The search keeps the
    ``beam`` nearest visited nodes and expands them until it finds no closer node; a wider beam
    improves recall. Queries are deduplicated, and distinct vectors that share an id are ranked
    separately.

    The initial beam width defaults to the square root of the node count. It is doubled until a
    sample of the queries reaches the target ``recall``, measured against a brute-force search.
    Raises ``RuntimeError`` if even a beam covering the whole graph misses the target.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall must be from 0 to 1")
    valid_queries = materialize_to_scratch(
        _filter_valid_vectors(queries).filter(F.size("vector") == index.dimension)
    )
    node_count = index.graph.size("nodes")
    beam = max(beam or max(_LEAST_BEAM, math.isqrt(node_count)), k + 1)
    ground_truth = _compute_exact_radii(index.graph, valid_queries, k)
    entry_points = _ENTRY_POINTS
    while True:
        candidates = _run_beam_search(index, valid_queries, beam, entry_points)
        measured_recall = _compute_recall(candidates, ground_truth)
        _log.info(
            "Recall %.3f with a beam of %d among %d nodes",
            measured_recall,
            beam,
            node_count,
        )
        if measured_recall >= recall:
            break
        if entry_points >= _ENTRY_POINTS * node_count:
            raise RuntimeError(
                f"recall stays at {measured_recall:.3f}: the graph needs a larger degree"
            )
        # Add entry points too: a wider beam alone cannot reach a cluster with no incoming edges.
        entry_points = beam = 2 * beam

    # Among duplicate vectors, only the smallest ids can appear in the top k.
    duplicate_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    top_members = index.members.withColumn("place", duplicate_rank).filter(
        F.col("place") <= k + 1
    )
    query_ids = valid_queries.select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("query")
    ).distinct()
    pairs = lookup(
        query_ids, lookup(candidates, top_members, "node", "inner"), "query", "inner"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    )
    ranked = pairs.filter(F.col("vec_id") != F.col("query_id")).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _run_beam_search(
    index: NeighbourGraph, queries: DataFrame, beam: int, entry_points: int
) -> DataFrame:
    """Return each ``query``'s final beam, batching queries so a block's visits fit in one task."""
    spark = queries.sparkSession
    total_beam_entries = queries.count() * beam
    visits_per_block = total_beam_entries * 2 * index.degree / index.graph.router.blocks
    num_batches = max(1, math.ceil(visits_per_block / get_entries_per_block(spark)))
    router = create_router(spark, total_beam_entries * index.dimension / num_batches)

    def initialize_block(block, contents):
        nodes = _deduplicate_nodes(contents["nodes"])
        yield encode_message(block, "nodes", nodes)
        yield encode_message(
            block, "frontier", _random_edges(nodes["key"], 0, entry_points + 1)
        )

    def emit_results(_, contents):
        if "edges" in contents:
            edges = contents["edges"]
            endpoints = {
                "query": edges["node"].view(np.int64),
                "node": edges["other"].view(np.int64),
            }
            yield endpoints | {"score": edges["distance"]}

    def search_batch(batch):
        state = store_blocks(_apply_by_node(batch, router, initialize_block), router)
        while state.size("frontier"):
            with state as previous_state:
                state = _beam_search_step(previous_state, index.graph, beam)
        with state:
            return materialize_to_scratch(
                state.apply(
                    emit_results, schema=StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
                )
            )

    return union_all(
        [
            search_batch(queries.filter(F.pmod("node", num_batches) == n))
            for n in range(num_batches)
        ]
    )


def _compute_exact_radii(graph: Blocks, queries: DataFrame, k: int) -> DataFrame:
    """Compute the exact k-NN ``radius`` and neighbour count (``wanted``) per sampled ``query``.

    Each block compares the sample against all of its nodes. A query's own node is excluded because
    the search always finds it.
    """
    sample_keys = [
        row.node
        for row in queries.select("node")
        .distinct()
        .orderBy("node")
        .take(_RECALL_SAMPLE_SIZE)
    ]
    sample_queries = (
        queries.filter(F.col("node").isin(sample_keys))
        .dropDuplicates(["node"])
        .collect()
    )
    sample_queries = {row.node: np.array(row.vector, float) for row in sample_queries}

    def scan_block(_, contents):
        if nodes := contents.get("nodes"):
            node_keys = nodes["key"].view(np.int64)
            vectors = nodes["vector"].astype(float)
            for query_key, query_vector in sample_queries.items():
                distances = _lengths(query_vector - vectors)
                candidate_idx = np.flatnonzero(
                    (node_keys != query_key) & np.isfinite(distances)
                )
                nearest_idx = candidate_idx[np.argsort(distances[candidate_idx])[:k]]
                endpoints = {
                    "query": np.full(len(nearest_idx), query_key),
                    "node": node_keys[nearest_idx],
                }
                yield endpoints | {"score": distances[nearest_idx]}

    rank = F.row_number().over(Window.partitionBy("query").orderBy("score"))
    candidates = graph.apply(
        scan_block, schema=StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
    )
    nearest = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .groupBy("query")
    )
    return materialize_to_scratch(
        nearest.agg(F.max("score").alias("radius"), F.count("*").alias("wanted"))
    )


def _compute_recall(candidates: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found. Equidistant nodes are interchangeable."""
    is_hit = (F.col("node") != F.col("query")) & (
        F.col("score") <= F.col("radius") * (1 + 1e-12)
    )
    hits = (
        candidates.join(ground_truth, "query")
        .filter(is_hit)
        .groupBy("query", "wanted")
        .count()
    )
    total_hits = sum(min(expected, count) for _, expected, count in hits.collect())
    total_expected = sum(row.wanted for row in ground_truth.collect())
    return total_hits / total_expected if total_expected else 1.0


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.select(
        "vec_id",
        F.xxhash64("embedding").alias("node"),
        F.col("embedding").alias("vector"),
    )


def _apply_by_node(
    df: DataFrame, router: BlockRouter, block_fn: BlockFunction
) -> DataFrame:
    """Shuffle vectors by node key as ``nodes`` messages and apply ``block_fn`` to each block."""

    def route_vectors(batches):
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            keys = batch["node"].view(pa.uint64()).to_numpy()
            nodes = _deduplicate_nodes({"key": keys, "vector": vectors})
            sender = TaskContext.get().partitionId()
            destinations = hash_to_shard(nodes["key"], router)
            yield from messages_to_arrow(
                router.send(sender, "nodes", destinations, nodes)
            ).to_batches()

    return map_blocks(
        deliver(df.mapInArrow(route_vectors, MESSAGE_SCHEMA), router), block_fn
    )


def _deduplicate_nodes(nodes: ColumnArrays) -> ColumnArrays:
    return take(nodes, group_hashes(nodes["key"]).firsts())


def _shuffle_and_store(messages: DataFrame, router: BlockRouter) -> Blocks:
    return store_blocks(deliver(messages, router).repartition("block"), router)


def _random_edges(node_keys: np.ndarray, start: int, stop: int) -> ColumnArrays:
    """Generate edges to pseudorandom keys, each resolving to the next node. Edge 0 is a self-loop."""
    src_keys = np.repeat(node_keys, stop - start)
    edge_idx = np.tile(np.arange(start, stop), len(node_keys))
    dst_keys = np.where(
        edge_idx == 0,
        src_keys,
        mix64(src_keys + edge_idx.astype(np.uint64) * GOLDEN_GAMMA),
    )
    initial_distances = np.full(len(src_keys), np.inf, np.float32)
    return {
        "node": src_keys,
        "other": dst_keys,
        "distance": initial_distances,
        "new": np.ones(len(src_keys), bool),
    }


def _top_k_edges(limit: int, *edge_lists: ColumnArrays | None) -> ColumnArrays:
    """Return each node's ``limit`` shortest edges, sorted by node and distance.

    Duplicate edges are dropped, keeping the first occurrence.
    """
    batches = [edges for edges in edge_lists if edges]
    edges = {
        name: np.concatenate([edges[name] for edges in batches]) for name in batches[0]
    }
    unique_idx = group_hashes(mix64(edges["node"]) + edges["other"]).firsts()
    distance_order = unique_idx[np.argsort(edges["distance"][unique_idx])]
    sorted_idx = distance_order[group_hashes(edges["node"][distance_order]).order]
    return take(edges, sorted_idx[position_in_run(edges["node"][sorted_idx]) < limit])


def _merge_candidate_edges(contents: BlockContents, limit: int) -> ColumnArrays | None:
    """Merge the best ``proposed`` edges into a block's ``edges``, flagging additions as ``new``."""
    edges = contents.get("edges")
    candidates = contents.get("proposed")
    for columns, is_new in ((edges, False), (candidates, True)):
        if columns:
            columns["new"] = np.full(len(columns["node"]), is_new)
    return _top_k_edges(limit, edges, candidates) if edges or candidates else None


def _emit_reverse_edges(
    router: BlockRouter, block: int, edges: ColumnArrays, degree: int
) -> Iterator[BlockMessage]:
    """Send each node its reverse edges. Hub nodes receive only the ``degree`` shortest per block."""
    reverse_edges = _top_k_edges(
        degree, edges | {"node": edges["other"], "other": edges["node"]}
    )
    return router.send(
        block, "reverse", hash_to_shard(reverse_edges["node"], router), reverse_edges
    )


def _build_neighbourhoods(
    contents: BlockContents, degree: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of keys per node (itself, then its neighbours), plus valid and new entry masks."""
    keys = contents["nodes"]["key"]
    reverse_edges = contents.get("reverse")
    neighbourhoods = np.repeat(keys[:, None], 2 * degree, axis=1)
    is_valid, is_new = np.zeros((2, *neighbourhoods.shape), bool)
    is_valid[:, 0] = True
    if reverse_edges:
        reverse_edges["node"] = keys[search_sorted_keys(keys, reverse_edges["node"])[0]]
        reverse_edges = take(
            reverse_edges, reverse_edges["node"] != reverse_edges["other"]
        )
    if reverse_edges or "edges" in contents:
        edges = _top_k_edges(2 * degree - 1, contents.get("edges"), reverse_edges)
        indices = (
            np.searchsorted(keys, edges["node"]),
            position_in_run(edges["node"]) + 1,
        )
        neighbourhoods[indices], is_valid[indices], is_new[indices] = (
            edges["other"],
            True,
            edges["new"],
        )
    return neighbourhoods, is_valid, is_new


def _nn_descent_step(graph: Blocks, degree: int) -> Blocks:
    """Run one iteration: join nodes to their neighbours' vectors and merge in candidate edges."""
    router = graph.router

    def emit_neighbour_keys(contents):
        if "nodes" in contents:
            yield "nodes", _build_neighbourhoods(contents, degree)[0].ravel()

    def emit_candidates(block, contents, lookup_results):
        if lookup_results:
            candidates = _top_k_edges(
                degree,
                _local_join(
                    *_build_neighbourhoods(contents, degree), lookup_results["nodes"]
                ),
            )
            yield from router.send(
                block, "proposed", hash_to_shard(candidates["node"], router), candidates
            )

    def update_edges(block, contents):
        if "nodes" not in contents:
            return
        nodes = contents["nodes"]
        edges = _merge_candidate_edges(contents, degree)
        nodes["radius"] = np.zeros(len(nodes["key"]), np.float32)
        if edges:
            longest_edges = take(edges, position_in_run(edges["node"]) == degree - 1)
            nodes["radius"][np.searchsorted(nodes["key"], longest_edges["node"])] = (
                longest_edges["distance"]
            )
            yield encode_message(block, "edges", edges)
            yield encode_message(
                block, "replaced", {"edge": np.flatnonzero(edges["new"])}
            )
            yield from _emit_reverse_edges(router, block, edges, degree)
        yield encode_message(block, "nodes", nodes)

    return _shuffle_and_store(
        graph.apply(
            update_edges, join_table(graph, graph, emit_neighbour_keys, emit_candidates)
        ),
        router,
    )


def _local_join(
    neighbourhoods: np.ndarray,
    is_valid: np.ndarray,
    is_new: np.ndarray,
    nodes: ColumnArrays,
) -> ColumnArrays:
    """Generate candidate edges within each node's neighbourhood.

    A candidate has at least one endpoint that is new to the neighbourhood, and lies within its
    source node's ``radius``. The radius is the length of that node's longest current edge, or 0
    (unbounded) while its neighbour list is not full.
    """
    vectors = nodes["vector"].reshape(*neighbourhoods.shape, -1)
    radii = nodes["radius"].reshape(neighbourhoods.shape).astype(np.float64)
    sq_radii = np.where(
        is_valid, np.where(radii > 0, radii**2, np.finfo(float).max), -np.inf
    )
    width = neighbourhoods.shape[1]
    cutoff_idx = min(max(_CANDIDATE_SAMPLE_SIZE, math.ceil(width / 16)), width) - 1
    diagonal = np.arange(width)
    flat_indices, distances = [], []
    for batch_start in range(0, len(neighbourhoods), _NODES_PER_BATCH):
        batch = slice(batch_start, batch_start + _NODES_PER_BATCH)
        centred = np.subtract(vectors[batch], vectors[batch, :1], dtype=np.float64)
        sq_distances = centred @ (-2 * centred).transpose(0, 2, 1)
        sq_norms = np.where(
            is_valid[batch], sq_distances[:, diagonal, diagonal] / -2, np.inf
        )
        sq_distances += sq_norms[:, :, None]
        sq_distances += sq_norms[:, None, :]
        np.putmask(
            sq_distances, ~(is_new[batch, :, None] | is_new[batch, None, :]), np.inf
        )
        sq_distances[:, diagonal, diagonal] = np.inf
        thresholds = np.minimum(
            np.sort(sq_distances)[:, :, cutoff_idx], sq_radii[batch]
        )
        thresholds[:, 0] = sq_radii[batch, 0]
        candidate_idx = np.flatnonzero(sq_distances <= thresholds[:, :, None])
        flat_indices.append(candidate_idx + batch_start * width * width)
        distances.append(
            np.sqrt(np.maximum(sq_distances.ravel()[candidate_idx], 0)).astype(
                np.float32
            )
        )
    src_idx, dst_position = np.divmod(np.concatenate(flat_indices), width)
    endpoints = {
        "node": neighbourhoods.ravel()[src_idx],
        "other": neighbourhoods[src_idx // width, dst_position],
    }
    return endpoints | {"distance": np.concatenate(distances)}


def _beam_search_step(state: Blocks, graph: Blocks, beam: int) -> Blocks:
    """Expand each query's frontier by one hop, score the visited nodes and update its beam."""
    graph_router = graph.router
    query_router = state.router

    def route_visits(block, queries, query_keys, node_keys):
        destinations = hash_to_shard(node_keys, graph_router)
        order = stable_argsort(destinations)
        visits = {"query": query_keys, "node": node_keys}
        yield from graph_router.send(
            block, "visits", destinations[order], take(visits, order)
        )
        unique_idx = group_hashes(query_keys + mix64(destinations)).firsts()
        routed_queries = take(
            queries, np.searchsorted(queries["key"], query_keys[unique_idx])
        )
        yield from graph_router.send(
            block, "queries", destinations[unique_idx], routed_queries
        )

    def route_frontier(block, contents):
        queries = contents["nodes"]
        frontier = contents["frontier"]
        queries["radius"] = np.full(len(queries["key"]), np.inf)
        if edges := contents.get("edges"):
            longest_edges = take(edges, position_in_run(edges["node"]) == beam - 1)
            queries["radius"][
                np.searchsorted(queries["key"], longest_edges["node"])
            ] = longest_edges["distance"]
        return route_visits(block, queries, frontier["node"], frontier["other"])

    def expand_frontier(block, contents):
        if "visits" in contents and "circles" in contents:
            visits = contents["visits"]
            neighbourhoods = contents["circles"]["members"]
            node_keys = neighbourhoods[
                search_sorted_keys(neighbourhoods[:, 0], visits["node"])[0]
            ].ravel()
            query_keys = np.repeat(visits["query"], neighbourhoods.shape[1])
            unique_idx = group_hashes(mix64(query_keys) + node_keys).firsts()
            yield from route_visits(
                block,
                _deduplicate_nodes(contents["queries"]),
                query_keys[unique_idx],
                node_keys[unique_idx],
            )

    def score_candidates(block, contents):
        if "visits" in contents:
            candidates = _top_k_edges(beam, _score_visited_nodes(contents))
            yield from query_router.send(
                block,
                "proposed",
                hash_to_shard(candidates["node"], query_router),
                candidates,
            )

    def update_beams(block, contents):
        yield encode_message(block, "nodes", contents["nodes"])
        frontier = {"node": np.empty(0, np.uint64), "other": np.empty(0, np.uint64)}
        if edges := _merge_candidate_edges(contents, beam):
            yield encode_message(block, "edges", edges)
            frontier = take(edges, edges["new"])
        yield encode_message(block, "frontier", frontier)

    scored_candidates = graph.apply(
        score_candidates, graph.apply(expand_frontier, state.apply(route_frontier))
    )
    return store_blocks(state.apply(update_beams, scored_candidates), query_router)


def _score_visited_nodes(contents: BlockContents) -> ColumnArrays:
    """Compute query-to-node distances and return the edges short enough to enter each beam."""
    nodes = contents["nodes"]
    visits = contents["visits"]
    queries = _deduplicate_nodes(contents["queries"])
    visits = take(
        visits, group_hashes(mix64(visits["query"]) + visits["node"]).firsts()
    )
    query_idx = np.searchsorted(queries["key"], visits["query"])
    node_idx = np.searchsorted(nodes["key"], visits["node"])
    distances = np.empty(len(query_idx))
    for batch_start in range(0, len(query_idx), 1024):
        batch = slice(batch_start, batch_start + 1024)
        differences = np.subtract(
            queries["vector"][query_idx[batch]],
            nodes["vector"][node_idx[batch]],
            dtype=float,
        )
        distances[batch] = _lengths(differences)
    edges = {"node": visits["query"], "other": visits["node"], "distance": distances}
    return take(edges, distances < queries["radius"][query_idx])
