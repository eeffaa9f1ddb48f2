from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import table, with_conflicting_columns
from trendscore.llm import neighbours
from trendscore.llm.embeddings import group_similar_vectors
from trendscore.llm.neighbours import NNDescentSettings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
NODES_SCHEMA = "node long, vector array<double>"


def make_clustered_vectors() -> np.ndarray:
    """Generate random vectors plus a tight and a loose cluster, a chain, near-threshold pairs and exact duplicates."""
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((900, 48))
    angles = np.arange(12)[:, None] * 0.25
    injected = [
        noise[0] + 0.1 * rng.standard_normal((300, 48)),
        noise[1] + 0.24 * rng.standard_normal((80, 48)),
        np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1],
        noise[100:200] + 0.3 * rng.standard_normal((100, 48)),
        noise[[0] * 40 + [100] * 3],
    ]
    return rng.permutation(np.vstack([noise, *injected]))


def test_edges_and_components_match_brute_force(spark):
    vectors = make_clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = np.arange(len(vectors))
    for _ in range(20):
        labels = np.where(adjacency, labels, len(vectors)).min(axis=1)
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = sorted(
        group_similar_vectors(df, settings=NNDescentSettings(block_size=100)).collect()
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [(row.component_id, row.kept) for row in actual] == [
        (label, label == vec_id) for vec_id, label in enumerate(labels)
    ]
    assert actual[0].audited_recall == 1


def make_similar_pairs(rng: np.random.Generator, n_pairs: int) -> np.ndarray:
    return np.repeat(
        rng.standard_normal((n_pairs, 32)), 2, axis=0
    ) + 0.01 * rng.standard_normal((2 * n_pairs, 32))


def test_adjacent_tight_clusters_are_fully_connected(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[1, 0], [0.97, np.sqrt(1 - 0.97**2)]]) @ np.eye(2, 32)
    clusters = np.repeat(centres, 10, axis=0) + 1e-6 * rng.standard_normal((20, 32))
    # The pairs are orthogonal to both clusters, so none can bridge them as a shared neighbour.
    vectors = np.vstack(
        [clusters, make_similar_pairs(rng, 1000) * (np.arange(32) >= 2)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = sorted(
        group_similar_vectors(
            table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        ).collect()
    )
    assert [(row.n_links, row.component_id) for row in actual[:20]] == [(19, 0)] * 20
    assert [row.n_links for row in actual] == (
        (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    ).tolist()


def test_search_completes_cluster_when_most_neighbour_lists_have_converged(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [1 + 0.01 * rng.standard_normal((8, 32)), make_similar_pairs(rng, 5000)]
    )
    # The leaves resolve every isolated pair but connect the cluster only as a chain; NN-Descent must find the rest.
    leaves = [
        (start, start + offset)
        for start in (*range(7), *range(8, len(vectors), 2))
        for offset in (0, 1)
    ]
    monkeypatch.setattr(
        neighbours,
        "_leaves",
        lambda *_: table(spark, leaves, "meeting long, node long"),
    )
    neighbour_lists, recall = neighbours.build_neighbour_graph(
        table(spark, enumerate(vectors.tolist()), NODES_SCHEMA), 0.95
    )
    assert (
        [row.n_links for row in neighbour_lists.filter("node < 8").collect()],
        recall,
    ) == ([7] * 8, 1)


def test_recall_estimate_counts_edges_missing_from_longest_neighbour_lists(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [1 + 0.01 * rng.standard_normal((20, 32)), make_similar_pairs(rng, 1000)]
    )
    neighbour_lists = table(
        spark, enumerate([6] * 20 + [1] * 2000), "node long, n_links long"
    )
    assert (
        neighbours._estimate_recall(
            table(spark, enumerate(vectors.tolist()), NODES_SCHEMA),
            neighbour_lists,
            0.95,
            20,
            0,
        )
        < 0.4
    )


def test_recall_is_null_without_edges(spark):
    actual = group_similar_vectors(
        table(spark, enumerate(np.eye(3).tolist()), VECTORS_SCHEMA)
    )
    assert [row.audited_recall for row in actual.collect()] == [None] * 3
    assert dict(actual.dtypes)["audited_recall"] == "double"


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.01]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 1.0]),
        (23, [0.0, 1.0]),
        (None, [-1.0, 0.0]),
    ]
    actual = group_similar_vectors(
        with_conflicting_columns(
            table(spark, rows, VECTORS_SCHEMA), "vector", "node", "kept"
        )
    )
    assert Counter(row[:4] for row in actual.collect()) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (None, 0, None, False),
        ]
        + [(23, 1, 23, True)] * 2
    )


def test_raises_when_search_does_not_converge(spark):
    df = table(spark, enumerate(make_clustered_vectors().tolist()), VECTORS_SCHEMA)
    with pytest.raises(RuntimeError, match="recall"):
        group_similar_vectors(df, settings=NNDescentSettings(max_rounds=2))


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
