"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011), extended to find all close pairs.

Vectors are only compared within candidate groups, keyed by the ``meeting`` column. The initial groups are the leaves
of random projection trees. After that, each node defines a group of its neighbours and reverse neighbours, so that
neighbours of neighbours are compared. This local join shuffles one vector per member instead of one per pair. The
search is incremental: after one full pass, a group is recomputed only if a node that requested it gained links.

A node's neighbour list holds all its links (neighbours at or above the threshold) and is padded to ``k`` with the
next nearest nodes. Lists are unbounded: every link found in a group is kept, since the two nodes may never be
compared again. A node with more than ``k`` links explores only a sample of them (its hubs) per round, so its list is
considered converged only after two consecutive samples add nothing.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    ceil,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from trendscore.llm.frames import (
    Columns,
    map_batches,
    materialize,
    align_batches_to_groups,
)
from trendscore.llm.ragged import (
    as_lists,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from trendscore.operators.skew import join_dimension, get_shuffle_parallelism
from trendscore.sources.scratch import IterationState, releasing_shuffles

_OFFERS = "node long, neighbours array<long>, cosines array<double>"
_LISTS = f"{_OFFERS}, n_links long, visits_due long"

_LEAF_SIZE = 64
# Acceptable probability that a pair exactly at the threshold shares no leaf in any tree.
_MISS_CHANCE = 0.002
_MAX_TREES = 64
# Besides its nearest neighbours, a node explores its lowest-hash links, so nodes in a cluster pick the same hubs.
_HUBS = 3
_OTHERS_PER_MEETING = 2


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for the NN-descent search.

    ``k`` is the initial neighbour list length. Descent stops when every list has converged. Then ``audit_size``
    random nodes, and as many with the longest lists, are compared with all rows; if the recall of their links is
    below ``min_recall``, more trees are built and descent resumes. Candidate groups larger than
    ``block_size`` are split into blocks for separate tasks.
    """

    k: int = 6
    audit_size: int = 1000
    min_recall: float = 0.98
    block_size: int = 512
    max_rounds: int = 50


def build_neighbour_graph(
    vectors: DataFrame,
    threshold: float,
    settings: NNDescentSettings = NNDescentSettings(),
) -> tuple[DataFrame, float | None]:
    """Return the neighbour graph and its estimated recall.

    The graph lists each ``node``'s ``neighbours``, nearest first, of which ``n_links`` reach the threshold.
    ``vectors`` must be materialized, with a unique ``node`` and a finite, non-zero ``vector``. The recall is ``None``
    if the audit finds no links. Raises if the lists do not converge with the required recall within ``max_rounds``.
    """
    size = vectors.count()
    state = IterationState()
    graph = None
    tree_step = 0
    for step in range(settings.max_rounds):
        members = _with_similarity_floor(vectors, graph, settings.k)
        if step == tree_step:
            memberships = _leaves(vectors, size, threshold, step)
        else:
            memberships = _build_neighbourhoods(
                graph, settings.k, step, everywhere=step == tree_step + 1
            )
        candidates = _find_candidate_neighbours(
            _assign_block_pairs(memberships, settings.block_size).join(members, "node"),
            threshold,
        )
        with releasing_shuffles(vectors.sparkSession):
            graph = state.advance(
                _merge_neighbour_lists(graph, candidates, threshold, settings.k)
            )
        if step == tree_step:
            continue
        if graph.filter("visits_due > 0").isEmpty():
            recall = _estimate_recall(
                vectors, graph, threshold, settings.audit_size, step
            )
            if recall is None or recall >= settings.min_recall:
                return graph.select("node", "neighbours", "cosines", "n_links"), recall
            tree_step = step + 1
    raise RuntimeError(
        f"no settled lists with a recall of {settings.min_recall} within {settings.max_rounds} rounds"
    )


def _with_similarity_floor(
    vectors: DataFrame, graph: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floor``, the similarity that a candidate must exceed to enter the node's list unless it is a link."""
    if graph is None:
        return vectors.select("node", "vector", lit(-1.0).alias("floor"))
    floors = graph.select("node", get("cosines", k - 1).alias("floor"))
    return vectors.join(floors, "node", "left").fillna({"floor": -1.0})


def _leaves(vectors: DataFrame, size: int, threshold: float, seed: int) -> DataFrame:
    """Assign each vector to a leaf of each random projection tree. Each level splits on one random hyperplane."""
    depth = max(1, round(math.log2(max(size, 1) / _LEAF_SIZE)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** depth
    n_trees = next(
        n
        for n in count(1)
        if (1 - collision_prob) ** n <= _MISS_CHANCE or n == _MAX_TREES
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for nodes, unit_vectors in _group_by_dimension(batch):
                rng = np.random.default_rng([seed, unit_vectors.shape[1]])
                for _ in range(n_trees):
                    sides = (
                        unit_vectors
                        @ rng.standard_normal((unit_vectors.shape[1], depth))
                        > 0
                    )
                    yield rng.integers(1 << 62) ^ sides @ (1 << np.arange(depth)), nodes

    return map_batches(
        vectors.select("node", "vector"), assign_leaves, "meeting long, node long"
    )


def _build_neighbourhoods(
    graph: DataFrame, k: int, seed: int, everywhere: bool
) -> DataFrame:
    """Assign each node to the groups of its nearest neighbours and hubs, and its nearest neighbours to its group."""

    def make_membership(group: Column, member: Column) -> Column:
        return struct(group.alias("meeting"), member.alias("node"))

    node = col("node")
    nearest = F.slice("neighbours", 1, k)
    links = F.slice("neighbours", 1, col("n_links").cast("int"))
    links_by_hash = sort_array(
        transform(links, lambda hub: struct(xxhash64(hub, lit(seed)), hub.alias("hub")))
    )
    reverse = transform(
        array_union(nearest, F.slice(links_by_hash, 1, _HUBS).hub),
        lambda group: make_membership(group, node),
    )
    forward = transform(
        array_append(nearest, node), lambda member: make_membership(node, member)
    )
    memberships = graph.select(inline(concat(reverse, forward)))
    if not everywhere:
        unconverged = graph.filter("visits_due > 0")
        active_groups = unconverged.select(
            explode(array_append(reverse.meeting, node)).alias("meeting")
        ).distinct()
        memberships = join_dimension(
            memberships, materialize(active_groups), ["meeting"], "semi"
        )
    return memberships.repartition("meeting").distinct()


def _assign_block_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Split each group into blocks and replicate each member to every block pair (``table``) containing its block."""
    n_blocks = ceil(F.count("*").over(Window.partitionBy("meeting")) / block_size)
    replicated = memberships.withColumn("blocks", n_blocks).selectExpr(
        "meeting",
        "node",
        "pmod(xxhash64(node), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return replicated.selectExpr(
        "meeting",
        "node",
        "least(own, other) << 32 | greatest(own, other) AS table",
        "int(sign(own - other)) AS side",
    )


def _find_candidate_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Return each member's candidates per block pair: all its links, plus a few other nodes above its floor."""

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, pair_offsets in align_batches_to_groups(
            batches, ["meeting", "table"]
        ):
            unit_vectors, vector_offsets = _unit_vectors(batch["vector"])
            nodes = batch["node"].to_numpy()
            sides = batch["side"].to_numpy()
            matches = []
            for start, end in zip(
                pair_offsets[:-1].tolist(), pair_offsets[1:].tolist()
            ):
                matrix = unit_vectors[
                    vector_offsets[start] : vector_offsets[end]
                ].reshape(end - start, -1)
                cosines = matrix @ matrix.T
                np.fill_diagonal(cosines, -np.inf)
                if sides[start]:
                    cosines[sides[start:end, None] == sides[start:end]] = -np.inf
                n_candidates = np.maximum(
                    (cosines >= threshold).sum(axis=1), _OTHERS_PER_MEETING
                )
                nearest = np.argsort(-cosines, axis=1)[:, : n_candidates.max()]
                row, rank = np.nonzero(
                    np.arange(nearest.shape[1]) < n_candidates[:, None]
                )
                matches.append(
                    (
                        start + row,
                        start + nearest[row, rank],
                        cosines[row, nearest[row, rank]],
                    )
                )
            row, neighbour_row, cosine = map(np.concatenate, zip(*matches))
            mask = (cosine >= threshold) | (cosine > batch["floor"].to_numpy()[row])
            source_rows, sizes = np.unique(row[mask], return_counts=True)
            offsets = lengths_to_offsets(sizes)
            yield nodes[source_rows], as_lists(
                nodes[neighbour_row[mask]], offsets
            ), as_lists(cosine[mask], offsets)

    # Comparison is CPU-heavy for its input size, so set the partition count to prevent size-based coalescing.
    partitioned = members.repartition(
        get_shuffle_parallelism(members.sparkSession), "meeting", "table"
    )
    return map_batches(
        partitioned.sortWithinPartitions("meeting", "table", "node"),
        compare_blocks,
        _OFFERS,
    )


def _merge_neighbour_lists(
    graph: DataFrame | None, candidates: DataFrame, threshold: float, k: int
) -> DataFrame:
    def merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, group_offsets in align_batches_to_groups(batches, ["node"]):
            node_index = np.repeat(
                parent_indices(np.diff(group_offsets)),
                batch["neighbours"].value_lengths().to_numpy(),
            )
            neighbour = batch["neighbours"].flatten().to_numpy()
            cosine = batch["cosines"].flatten().to_numpy()
            codes = pa.array(neighbour).dictionary_encode().indices.to_numpy()
            _, order = np.unique(node_index << 32 | codes, return_index=True)
            order = order[
                np.lexsort((neighbour[order], -cosine[order], node_index[order]))
            ]
            candidate_offsets = lengths_to_offsets(
                np.bincount(node_index[order], minlength=len(group_offsets) - 1)
            )
            n_links = list_sums(cosine[order] >= threshold, candidate_offsets)
            sizes = np.minimum(np.maximum(n_links, k), np.diff(candidate_offsets))
            selected = order[concat_ranges(candidate_offsets[:-1], sizes)]
            prev_n_links = np.maximum.reduceat(
                batch["n_links"].to_numpy(), group_offsets[:-1]
            )
            prev_visits_due = np.maximum.reduceat(
                batch["visits_due"].to_numpy(), group_offsets[:-1]
            )
            yield (
                batch["node"].take(group_offsets[:-1]),
                as_lists(neighbour[selected], lengths_to_offsets(sizes)),
                as_lists(cosine[selected], lengths_to_offsets(sizes)),
                n_links,
                np.where(
                    n_links > prev_n_links,
                    1 + (n_links > k),
                    np.maximum(prev_visits_due - 1, 0),
                ),
            )

    rows = candidates.withColumns(
        {name: lit(0).cast("long") for name in ("n_links", "visits_due")}
    )
    rows = rows if graph is None else rows.unionByName(graph)
    partitioned = rows.repartition(get_shuffle_parallelism(rows.sparkSession), "node")
    return map_batches(partitioned.sortWithinPartitions("node"), merge_lists, _LISTS)


def _estimate_recall(
    vectors: DataFrame, graph: DataFrame, threshold: float, audit_size: int, seed: int
) -> float | None:
    """Return the lower of micro- and macro-averaged recall, or ``None`` if the audited nodes have no true links.

    The micro average counts every link of the random nodes and the longest lists, so many complete pairs cannot mask
    an incomplete cluster. The macro average is over the random nodes, so one large cluster cannot mask missed pairs.
    """
    sample_key = xxhash64("node", lit(seed))
    random_nodes = {
        row.node
        for row in vectors.select("node")
        .orderBy(sample_key)
        .limit(audit_size)
        .collect()
    }
    highest_degree = (
        graph.filter("n_links > 0")
        .orderBy(desc("n_links"), sample_key)
        .select("node")
        .limit(audit_size)
    )
    audited_nodes = random_nodes | {row.node for row in highest_degree.collect()}
    sample = vectors.select("node", "vector").filter(_node_in(audited_nodes)).toArrow()
    sample_batches = sample.combine_chunks().to_batches()
    probes = {
        matrix.shape[1]: (nodes, matrix)
        for batch in sample_batches
        for nodes, matrix in _group_by_dimension(batch)
    }
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probes)

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for nodes, matrix in _group_by_dimension(batch):
                if matrix.shape[1] in broadcast_probes.value:
                    query_nodes, queries = broadcast_probes.value[matrix.shape[1]]
                    for chunk in np.array_split(
                        np.arange(len(query_nodes)), 1 + len(query_nodes) // 128
                    ):
                        n_links = (
                            (queries[chunk] @ matrix.T >= threshold)
                            & (query_nodes[chunk, None] != nodes)
                        ).sum(axis=1)
                        yield query_nodes[chunk][n_links > 0], n_links[n_links > 0]

    partial_counts = map_batches(
        vectors.select("node", "vector"), count_true_links, "node long, links long"
    )
    true_counts = dict(partial_counts.groupBy("node").sum("links").collect())
    broadcast_probes.destroy()
    if not true_counts:
        return None
    graph_counts = dict(
        graph.filter(_node_in(true_counts)).select("node", "n_links").collect()
    )
    found_counts = {
        node: min(graph_counts.get(node, 0), n_links)
        for node, n_links in true_counts.items()
    }
    micro_recall = sum(found_counts.values()) / sum(true_counts.values())
    node_recalls = [
        found_counts[node] / true_counts[node]
        for node in sorted(random_nodes & true_counts.keys())
    ]
    return (
        min(micro_recall, sum(node_recalls) / len(node_recalls))
        if node_recalls
        else micro_recall
    )


def _node_in(nodes: Iterable[int]) -> Column:
    """Build an IN predicate as a single SQL expression, since ``isin`` makes one JVM call per value."""
    return expr(f"node IN ({', '.join(map(str, nodes)) or 'NULL'})")


def _unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat float64 unit vectors and their offsets. Scaling by the largest component first avoids overflow."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    offsets = lengths_to_offsets(lengths)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return (
        values / np.repeat(np.sqrt(list_sums(values * values, offsets)), lengths),
        offsets,
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the nodes and their matrix of unit vectors for each vector dimension in the batch."""
    unit_vectors, offsets = _unit_vectors(batch["vector"])
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        mask = lengths == length
        yield batch["node"].to_numpy()[mask], unit_vectors[
            np.repeat(mask, lengths)
        ].reshape(-1, length)
