"""An exact Jaccard self-join on word shingles, using T-occurrence search.

1. Count shingles over the whole corpus. Shingles unique to one document cannot contribute to any
   overlap and are excluded from the inverted lists. Documents with equal sets become one *node*.
2. Partition nodes into task-sized blocks, co-locating likely matches. A group of near duplicates
   that is too large for one block is split across several.
3. Build each block's inverted lists and query them with DivideSkip, for both local nodes and
   *probes* from other blocks. Two matching sets share one of their rarest shingles (the prefix
   filter), so a node probes only blocks that contain one of those.

Shingles are word n-grams with A-Z lower-cased, and are compared by 64-bit hashes. A text shorter
than the shingle width forms a single shingle. A null or wordless text has no shingles and matches
nothing.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnstile.llm.arrays import (
    is_run_start,
    group_hashes,
    mix64,
    stable_argsort,
    start_offsets,
)
from turnstile.llm.blocks import (
    BlockContents,
    get_entries_per_block,
    deliver,
    map_blocks,
    create_router,
    take,
)
from turnstile.llm.corpus import (
    read_packed_rows,
    estimate_word_count,
    build_word_blocks,
)
from turnstile.llm.divide_skip import InvertedLists
from turnstile.llm.frames import (
    pack_row,
    packed_row_schema,
    materialize_to_scratch,
    unpack_row,
)
from turnstile.llm.keyed import build_reply_address, hash_to_shard
from turnstile.llm.words import shingle_hashes
from turnstile.operators.components import connected_components
from turnstile.operators.joins import lookup

# Fixed overhead per node, in block entries. Each of the node's shingles adds four more.
_ENTRIES_PER_NODE = 256

_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


class JaccardJoinResult(NamedTuple):
    """``members``: the input rows, without ``text``, with ``n_shingles`` and their ``set_id``
    (null for an empty set). ``links``: ``set_a``, ``set_b`` and ``jaccard``, one row per pair.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> JaccardJoinResult:
    """Find all pairs of distinct shingle sets with Jaccard similarity of at least ``percent`` / 100.

    Rows with equal sets, including duplicate rows, share a ``set_id`` and are not paired. Near
    duplicates are paired, so the link count is quadratic in group size;
    ``find_near_duplicate_groups`` avoids that.
    """
    members, nodes = _build_shingle_sets(docs, width, percent)
    singletons = nodes.withColumns({"label": F.col("node"), "rank": F.col("node")})
    links = _find_links(
        singletons,
        _plan_higher_rank_probes(singletons, percent),
        percent,
        spanning=False,
    )
    for endpoint in ("a", "b"):
        set_ids = nodes.select(
            F.col("node").alias(endpoint), F.col("set_id").alias(f"set_{endpoint}")
        )
        links = lookup(links, set_ids, endpoint, "inner")
    return JaccardJoinResult(
        unpack_row(members), links.select("set_a", "set_b", "jaccard")
    )


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Replace each row's ``text`` with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of the
    ``jaccard_join`` graph. Groups are exact, but pairs already known to be connected are never
    compared. Rows are matched on text alone: ids may repeat, and null ids are ignored, so a group
    with only null ids gets null.
    """
    members, nodes = _build_shingle_sets(docs, width, percent)
    nodes = nodes.withColumn("label", F.col("node"))
    nodes = materialize_to_scratch(
        _merge_component_labels(
            nodes, _find_links(nodes, _plan_initial_probes(nodes), percent)
        )
    )
    probes = _plan_remaining_probes(nodes, percent)
    nodes = _merge_component_labels(
        nodes, _find_links(nodes, probes, percent, at_home=False)
    )

    non_empty = members.where(F.col("n_shingles") > 0)
    sets = non_empty.groupBy("set_id").agg(F.min("row.doc_id").alias("first"))
    sets = materialize_to_scratch(
        sets.join(nodes.select("set_id", "label"), "set_id", "left")
    )
    component_ids = (
        sets.dropna(subset="label")
        .groupBy("label")
        .agg(F.min("first").alias("component_id"))
    )
    linked = lookup(sets, component_ids, "label", "inner").select(
        "set_id", "component_id"
    )
    components = linked.union(sets.where(F.isnull("label")).select("set_id", "first"))
    assigned = lookup(non_empty, components, "set_id", "inner")
    empty = members.where(F.col("n_shingles") == 0).withColumn(
        "component_id", F.col("row.doc_id")
    )
    return unpack_row(
        assigned.unionByName(empty).select("row", "n_shingles", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    Rows are returned unchanged, and null ids sort last. Wordless texts belong to no group and are
    all kept, except for duplicate rows.
    """
    key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")
    )
    groups = find_near_duplicate_groups(
        docs.select(key.alias("doc_id"), "text"), width, percent
    )
    canonical_ids = (
        groups.where(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("tie"))
    tiebreaker = F.xxhash64(F.to_json(pack_row(docs, "text"))).alias("tie")
    keyed = docs.select(pack_row(docs), key.alias("doc_id"), tiebreaker).withColumn(
        "repeat", row_number
    )
    return (
        keyed.where(F.col("repeat") == 1)
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def _build_shingle_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set, and the distinct sets that could match with their assigned blocks.

    Blocks are assigned by ``anchor``, the minimum hash among a set's shared shingles, which is
    usually the same for near duplicates.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    set_metadata = _compute_set_metadata(
        docs.select(pack_row(docs, "text"), "text"), width, percent
    )
    candidate_sets = (
        set_metadata.dropna(subset="shared").drop("row").dropDuplicates(["set_id"])
    )
    nodes = materialize_to_scratch(
        candidate_sets.select(
            "*",
            F.monotonically_increasing_id().alias("node"),
            F.array_min("shared").alias("anchor"),
            (4 * F.size("shared") + _ENTRIES_PER_NODE).alias("weight"),
        )
    )

    spark = docs.sparkSession
    num_blocks = create_router(spark, nodes.agg(F.sum("weight")).first()[0] or 0).blocks
    salt_counts = nodes.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / get_entries_per_block(spark)).alias("n")
    )
    block = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), F.col("n"))), num_blocks
    )
    assigned_nodes = lookup(nodes, salt_counts, "anchor", "inner").select(
        "node", "set_id", "n_shingles", "shared", "prefix_size", block.alias("block")
    )
    return set_metadata.select("row", "n_shingles", "set_id"), materialize_to_scratch(
        assigned_nodes
    )


def _compute_set_metadata(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute the size and 128-bit ``set_id`` of each row's shingle set.

    If the set shares enough shingles with other rows to match, ``shared`` lists them, rarest
    first. The first ``prefix_size`` of them form its prefix.
    """
    with build_word_blocks(texts, estimate_word_count(texts)) as word_blocks:
        router = word_blocks.router

        def send_shingle_counts(block, contents):
            shingles, _ = _postings(contents, width)
            starts = np.flatnonzero(is_run_start(shingles))
            counts = {
                "key": shingles[starts],
                "count": np.diff(starts, append=len(shingles)),
            }
            request = counts | build_reply_address(block, len(starts))
            return router.send(
                block, "shingles", hash_to_shard(request["key"], router), request
            )

        def reply_if_shared(shard, contents):
            request = contents["shingles"]
            groups = group_hashes(request.pop("key"))
            request["count"] = groups.sums(request["count"])[groups.numbers()]
            shared = take(request, np.flatnonzero(request["count"] > 1))
            return router.send(shard, "shared", shared.pop("sender"), shared)

        def compute_metadata(_, contents):
            yield _compute_block_set_metadata(contents, width, percent)

        replies = map_blocks(
            deliver(word_blocks.apply(send_shingle_counts), router), reply_if_shared
        )
        columns_ddl = (
            "n_shingles long, set_id binary, shared array<long>, prefix_size long"
        )
        return materialize_to_scratch(
            word_blocks.apply(
                compute_metadata, replies, packed_row_schema(texts, columns_ddl)
            )
        )


def _postings(contents: BlockContents, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct (shingle, document) pairs, sorted by shingle."""
    words = contents["words"]
    hashes, counts = shingle_hashes(
        words["distinct"].take(words["index"]), words["count"], width
    )
    order = group_hashes(hashes).order
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    shingles = hashes[order]
    doc_indices = doc_indices[order]
    is_distinct = is_run_start(shingles) | is_run_start(doc_indices)
    return shingles[is_distinct], doc_indices[is_distinct]


def _compute_block_set_metadata(
    contents: BlockContents, width: int, percent: int
) -> dict:
    rows = read_packed_rows(contents)
    shingles, doc_indices = _postings(contents, width)
    sizes = np.bincount(doc_indices, minlength=len(rows))
    digests = np.zeros((2, len(rows)), np.uint64)
    np.add.at(digests[0], doc_indices, mix64(shingles))
    np.add.at(digests[1], doc_indices, mix64(~shingles))
    set_ids = [
        digest.tobytes() if size else None for digest, size in zip(digests.T, sizes)
    ]

    counts_by_slot = np.zeros(len(shingles), np.int64)
    if reply := contents.get("shared"):
        counts_by_slot[reply["slot"]] = reply["count"]
    frequencies = counts_by_slot[np.cumsum(is_run_start(shingles)) - 1]
    shared_postings = np.flatnonzero(frequencies)
    shared_postings = shared_postings[stable_argsort(doc_indices[shared_postings])]
    counts = np.bincount(doc_indices[shared_postings], minlength=len(rows))
    starts = start_offsets(counts)
    prefix_sizes = counts - (sizes * percent + 99) // 100 + 1

    shared = [None] * len(rows)
    candidate_rows = np.flatnonzero((prefix_sizes > 0) & (sizes > 0))
    for row in {set_ids[row]: row for row in candidate_rows}.values():
        row_postings = shared_postings[starts[row] : starts[row] + counts[row]]
        shared[row] = shingles[
            row_postings[np.argsort(frequencies[row_postings], kind="stable")]
        ].view(np.int64)
    return {
        "row": rows,
        "n_shingles": sizes,
        "set_id": set_ids,
        "shared": shared,
        "prefix_size": prefix_sizes,
    }


def _explode_prefixes(nodes: DataFrame) -> DataFrame:
    """Return one row per node and prefix ``shingle``; ``left`` counts the shingles from it onward."""
    prefix = F.posexplode(F.slice("shared", 1, F.col("prefix_size").cast("int")))
    with_counts = nodes.withColumn("left", F.size("shared").cast("long"))
    exploded = with_counts.select("*", prefix.alias("place", "shingle")).drop("shared")
    return exploded.withColumn("left", F.col("left") - F.col("place"))


def _plan_initial_probes(nodes: DataFrame) -> DataFrame:
    """For each prefix shingle, pick one representative node to probe all other blocks that have it.

    These few probes connect most of a large group, whose members then need not probe each other.
    """
    remaining_ratio = F.col("left") / F.col("n_shingles")
    grouped = _explode_prefixes(nodes).groupBy("shingle", "block")
    best_per_block = grouped.agg(
        F.max_by("node", remaining_ratio).alias("node"),
        F.max(remaining_ratio).alias("typical"),
    )
    shingle_window = Window.partitionBy("shingle").orderBy(F.desc("typical"), "node")
    representatives = best_per_block.withColumn(
        "scout", F.first("node").over(shingle_window)
    )
    return (
        representatives.where("scout != node")
        .select(F.col("scout").alias("node"), "block")
        .distinct()
    )


def _plan_remaining_probes(nodes: DataFrame, percent: int) -> DataFrame:
    """Plan all probes that could still connect two components, from the smaller to the larger."""
    sizes = nodes.groupBy("label").agg(
        F.struct(F.count("*").alias("size"), "label").alias("rank")
    )
    ranks = lookup(nodes.select("node", "label"), sizes, "label", "inner").drop("label")
    return _plan_higher_rank_probes(nodes.join(ranks, "node"), percent)


def _plan_higher_rank_probes(nodes: DataFrame, percent: int) -> DataFrame:
    """Plan each node's probes of other blocks that may contain a match of higher ``rank``.

    The overlap of two sets is at most either set's remaining shingle count (``left``) at their
    first common shingle. This gives ``reach``, the maximum size of a match first found there.
    """
    max_match_size = F.expr(f"`left` * {100 + percent} div {percent} - n_shingles")
    prefixes = _explode_prefixes(nodes).withColumn("reach", max_match_size)
    block_stats = prefixes.groupBy("shingle", F.col("block").alias("host")).agg(
        F.max("rank").alias("top_rank"),
        F.min("rank").alias("low_rank"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("top_reach"),
    )
    # At most one row per shingle and block. Most shingles occur in only one block or one group.
    shingle_window = Window.partitionBy("shingle")
    is_candidate = (
        (F.count("*").over(shingle_window) > 1)
        & (F.col("top_rank") > F.min("low_rank").over(shingle_window))
        & (F.col("least_size") <= F.max("top_reach").over(shingle_window))
    )
    candidate_blocks = block_stats.withColumn("of_use", is_candidate).where("of_use")
    probes = lookup(prefixes, candidate_blocks, "shingle", "inner").where(
        (F.col("host") != F.col("block"))
        & (F.col("top_rank") > F.col("rank"))
        & (F.col("least_size") <= F.col("reach"))
        & (F.col("n_shingles") <= F.col("top_reach"))
    )
    return probes.select("node", F.col("host").alias("block")).distinct()


def _find_links(
    nodes: DataFrame,
    probes: DataFrame,
    percent: int,
    spanning: bool = True,
    at_home: bool = True,
) -> DataFrame:
    """Find links (``a``, ``b``, ``jaccard``) for the probes and, if ``at_home``, among local nodes.

    If ``spanning``, search only for links between different labels, and make each connection
    once. A block with more probes than fit in one task is replicated across several batches.
    """
    queries = nodes.select("node", "label", "n_shingles", "shared")
    probe_nodes = materialize_to_scratch(lookup(probes, queries, "node", "inner"))
    load = F.sum(F.size("shared") + _ENTRIES_PER_NODE) / get_entries_per_block(
        nodes.sparkSession
    )
    batch_counts = probe_nodes.groupBy("block").agg(F.ceil(load).alias("sittings"))
    batched_probes = lookup(probe_nodes, batch_counts, "block", "inner").withColumns(
        {
            "sitting": F.pmod(F.xxhash64("node"), F.col("sittings")),
            "visits": F.lit(True),
        }
    )
    local_nodes = lookup(
        nodes, batch_counts, "block", "left" if at_home else "inner"
    ).withColumns(
        {
            "sitting": F.explode(
                F.sequence(F.lit(0), F.zeroifnull(F.col("sittings") - 1))
            ),
            "visits": F.lit(False),
        }
    )

    def search_batch(key, batch):
        query_local_nodes = at_home and key[1].as_py() == 0
        links = list(_find_block_links(batch, percent, spanning, query_local_nodes))
        return pa.Table.from_pylist(links, _LINK_SCHEMA)

    batches = (
        local_nodes.select(batched_probes.columns)
        .union(batched_probes)
        .groupBy("block", "sitting")
    )
    return materialize_to_scratch(
        batches.applyInArrow(search_batch, from_arrow_schema(_LINK_SCHEMA))
    )


def _find_block_links(
    batch: pa.Table, percent: int, spanning: bool, query_local_nodes: bool
):
    sets = [shingles.values.to_numpy().view(np.uint64) for shingles in batch["shared"]]
    nodes, labels, sizes, is_probe = (
        batch[name].to_numpy() for name in ("node", "label", "n_shingles", "visits")
    )
    shared_counts = np.array([len(shingles) for shingles in sets])

    # Sets with the highest fraction of shared shingles go first: one search links most of their group.
    order = np.lexsort((nodes, -shared_counts / sizes))
    local_rows = order[~is_probe[order]]
    inverted_index = InvertedLists([sets[row] for row in local_rows])
    local_sizes = sizes[local_rows]
    local_shared_counts = shared_counts[local_rows]
    is_pending = ~is_probe

    def find_next_candidate(set_index):
        position = candidates.searchsorted(set_index)
        return (
            int(candidates[position])
            if position < len(candidates)
            else inverted_index.sets
        )

    for query in order if query_local_nodes else order[is_probe[order]]:
        is_pending[query] = False
        min_overlaps = -(-percent * (sizes[query] + local_sizes) // (100 + percent))
        can_match = (
            np.minimum(shared_counts[query], local_shared_counts) >= min_overlaps
        )
        if not is_probe[query]:
            can_match &= is_pending[local_rows]
        elif not spanning:
            can_match &= nodes[local_rows] > nodes[query]
        candidates = np.flatnonzero(can_match & (labels[local_rows] != labels[query]))
        if not len(candidates):
            continue
        for set_index, overlap in inverted_index.search(
            sets[query], int(min_overlaps[candidates].min()), find_next_candidate
        ):
            if overlap >= min_overlaps[set_index]:
                match_row = local_rows[set_index]
                jaccard = overlap / (sizes[query] + sizes[match_row] - overlap)
                yield {"a": nodes[query], "b": nodes[match_row], "jaccard": jaccard}
                if spanning:
                    labels = np.where(
                        labels == labels[match_row], labels[query], labels
                    )
                    candidates = candidates[
                        labels[local_rows[candidates]] != labels[query]
                    ]


def _merge_component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel the nodes so that components connected by ``links`` share one ``label``."""
    if links.isEmpty():
        return nodes
    for endpoint in ("a", "b"):
        labels = nodes.select(F.col("node").alias(endpoint), "label")
        links = (
            lookup(links, labels, endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    label_mapping = connected_components(
        materialize_to_scratch(links.select("a", "b"))
    ).toDF("label", "merged")
    merged = lookup(nodes, label_mapping, "label")
    return merged.withColumn("label", F.coalesce("merged", "label")).drop("merged")
