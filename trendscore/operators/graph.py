"""Connected components by random contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from trendscore.operators.skew import join_dimension
from trendscore.sources.scratch import materialize_to_scratch

# Number of Arrow batches a task holds in memory at once: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, identified by a representative node.

    Each iteration labels every node with the minimum-hash node reachable within a chunk of edges, then
    contracts nodes with the same label. This removes at least a constant fraction of the nodes on
    average, so the number of iterations is logarithmic even for a long path graph.
    """
    edges_df = edges_df.select(src_col, dst_col).toDF("a", "b")
    label_dfs = []
    while not label_dfs or not edges_df.isEmpty():
        label_dfs.append(_label_by_min_hash(edges_df, seed=len(label_dfs)))
        edges_df = _contract_edges(edges_df, label_dfs[-1])
    components_df = label_dfs.pop()
    for prev_labels_df in reversed(label_dfs):
        joined_df = join_dimension(
            prev_labels_df, components_df.toDF("component", "final"), ["component"]
        )
        components_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components_df


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    relabelled_df = edges_df
    for endpoint in ("a", "b"):
        relabelled_df = join_dimension(
            relabelled_df,
            labels_df.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            keyed_like=edges_df,
        )
    cross_edges_df = relabelled_df.where(col("new_a") != col("new_b"))
    canonical_edges_df = cross_edges_df.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    return materialize_to_scratch(canonical_edges_df.distinct())


def _label_by_min_hash(edges_df: DataFrame, seed: int) -> DataFrame:
    def find_candidate_labels(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk = pd.concat(chunk_batches)
            endpoints = pd.DataFrame(
                {
                    "node": np.append(chunk.a, chunk.b),
                    "hash": np.append(chunk.hash_a, chunk.hash_b),
                }
            )
            nodes = endpoints.drop_duplicates("node").sort_values(
                "hash", ignore_index=True
            )
            a, b = pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield nodes.assign(
                offer=nodes.node.to_numpy()[parent], hash=nodes.hash.to_numpy()[parent]
            )

    node_type = edges_df.schema["a"].dataType.simpleString()
    hashed_df = edges_df.withColumns(
        {f"hash_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")}
    )
    candidates_df = hashed_df.mapInPandas(
        find_candidate_labels, f"node {node_type}, offer {node_type}, hash bigint"
    )
    return materialize_to_scratch(
        candidates_df.groupBy("node").agg(min_by("offer", "hash").alias("component"))
    )
