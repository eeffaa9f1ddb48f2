"""Detect near-duplicate embeddings as connected components of a cosine similarity neighbour graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from trendscore.llm.frames import find_link_components, materialize
from trendscore.llm.neighbours import NNDescentSettings, build_neighbour_graph
from trendscore.operators.skew import join_dimension


def group_similar_vectors(
    df: DataFrame,
    *,
    threshold: float = 0.95,
    settings: NNDescentSettings = NNDescentSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold`` and find the connected components.

    Returns each row's id, ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id
    in its component), ``kept`` (whether it has that id) and the ``audited_recall`` of the search; other columns are
    ignored. The recall is null if the audit found no links to measure it on.
    The search has no false positives but may miss a few links: see ``NNDescentSettings``. Identical vectors are
    deduplicated before the search and always link. Counting links is quadratic in the number of distinct vectors
    in a cluster; that work is distributed across tasks.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of
    different lengths never link. Duplicate rows link to each other. A row with a null id is never kept, and a
    component containing only such rows has a null ``component_id``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    vector = col(vector_col)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    # Identify duplicate vectors by a 128-bit hash, so the join back to the input rows needs only the digest.
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
    )
    hashed_vectors = df.select(
        col(id_col).alias("id"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )
    distinct_vectors = (
        hashed_vectors.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
    )
    nodes = materialize(
        distinct_vectors.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    neighbour_lists, recall = build_neighbour_graph(
        nodes.select("node", "vector"), threshold, settings
    )
    pairs = neighbour_lists.selectExpr(
        "node", "explode(slice(neighbours, 1, int(n_links))) AS other"
    )
    links = materialize(
        pairs.select(
            least("node", "other").alias("a"), greatest("node", "other").alias("b")
        ).distinct()
    )
    link_summary = materialize(_summarize_links_and_groups(nodes.drop("vector"), links))

    row_digests = materialize(hashed_vectors.drop("vector"))
    joined = join_dimension(
        row_digests.dropna(subset="digest"), link_summary, ["digest"]
    )
    component_id = coalesce("component_id", "id")
    return joined.unionByName(
        row_digests.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("id"), lit(False)).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _summarize_links_and_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return, per distinct vector, the number of rows linked to each copy and the smallest id in its component."""
    directed_edges = links.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    duplicate_counts = materialize(
        nodes.filter("copies > 1").select(col("node").alias("other"), "copies")
    )
    degrees = (
        join_dimension(directed_edges, duplicate_counts, ["other"])
        .groupBy("node")
        .agg(F.sum(coalesce("copies", lit(1))).alias("others"))
    )
    components = find_link_components(links)
    component_min_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("leader"))
    )
    linked_nodes = join_dimension(components, component_min_ids, ["component"]).join(
        degrees, "node"
    )
    return nodes.join(linked_nodes, "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(others, 0) AS n_links",
        "coalesce(leader, first_id) AS component_id",
    )
