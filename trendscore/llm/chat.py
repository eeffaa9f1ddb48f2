"""Convert reply trees into training conversations using only built-in Spark functions.

Pointer jumping doubles the distance to a known ancestor with each self-join, so a tree of depth d needs log2(d)
joins. This gives the path score of every leaf. The top-ranked leaves are then expanded into full paths using the
same jump tables. Message text is excluded from these joins and joined back once, at the end.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    nanvl,
    nullif,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from trendscore.llm.frames import materialize
from trendscore.operators.ranking import top_per_group
from trendscore.operators.skew import join_dimension

# The ChatML markers. A turn is TURN_START, the role, a line break, the text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BLOCK_CHARS = 1024


def escape(text: Column) -> Column:
    """Escape ChatML markers by inserting an extra backslash between ``<`` and ``|``. Other text is unchanged."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        role = substring_index(raw_turn, "\n", 1)
        text = raw_turn.substr(
            length(role) + 2, length(raw_turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the original texts covered by the loss mask, in order and without separators.

    ``substr`` scans from the start of the string, so each span is extracted from only the blocks it overlaps.
    """

    def concat_spans(blocks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            offset = span.start % _BLOCK_CHARS
            first_block = floor(span.start / _BLOCK_CHARS)
            n_blocks = ceil((offset + span.size) / _BLOCK_CHARS)
            return unescape(
                array_join(F.slice(blocks, first_block + 1, n_blocks), "").substr(
                    offset + 1, span.size
                )
            )

        return array_join(transform(loss_spans, extract_span), "")

    # Wrap the blocks in a single-element array so they are computed once rather than per span.
    return transform(
        array(regexp_extract_all(formatted, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)),
        concat_spans,
    )[0]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into single-branch trees where each row replies to the previous one.

    Every row becomes a turn, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    return turns.select(
        "conv_id", row_number().over(turn_window).alias("place"), "role", "text"
    ).select(
        col("conv_id").alias("tree_id"),
        col("place").alias("message_id"),
        nullif(col("place") - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_reply_trees(
    messages: DataFrame,
    *,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one conversation for each of the top ``branches`` root-to-leaf paths per tree, or for all paths if None.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are ignored. Paths rank
    by highest mean message score, then by most turns, then by smallest leaf id. The result has ``tree_id, leaf_id,
    branch`` (1-based), ``score``, ``n_turns``, the ChatML string ``formatted`` and ``loss_spans``: the ``start``
    (0-based) and ``size``, in code points, of each text whose role is in ``loss_roles``.

    A null role or text is treated as empty, and a null or NaN score as 0. Roles are percent-encoded. Null is a valid
    tree or message id. A message whose parent is null or missing is a root; one whose ancestors form a cycle has no
    root and is excluded from all paths. Rows with duplicate ids are deduplicated, keeping the highest score. Texts
    are never truncated. Trees can be any size, but each conversation is a single value and must fit in one task.
    """
    messages = materialize(_deduplicate_messages(messages))
    replies = messages.select("node", "parent", "score")
    resolved, jump_tables = _compute_depths_and_ancestors(replies)
    leaves = resolved.join(
        replies.select(col("parent").alias("node")).distinct(), "node", "anti"
    ).select(
        "node.tree_id",
        col("node.message_id").alias("leaf_id"),
        "node",
        "depth",
        expr("total / depth AS score"),
    )
    rank_order = [desc("score"), desc("depth"), asc("leaf_id")]
    if branches is None:
        ranked_leaves = leaves.withColumn(
            "branch",
            row_number().over(Window.partitionBy("tree_id").orderBy(*rank_order)),
        )
    else:
        ranked_leaves = top_per_group(
            leaves, ["tree_id"], rank_order, branches, "branch"
        )
    return _format_conversations(
        join_dimension(
            _expand_leaf_paths(ranked_leaves, jump_tables),
            messages.select("node", "role", "text"),
            ["node"],
        ),
        loss_roles,
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    def build_node_key(id_col: str) -> Column:
        return struct(
            "tree_id",
            col(id_col)
            .cast(messages.schema["message_id"].dataType)
            .alias("message_id"),
        )

    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    string_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    dedup_window = Window.partitionBy("tree_id", "message_id").orderBy(
        desc("score"), "parent_id", "role", "text"
    )
    parent = when(isnotnull("parent_id"), build_node_key("parent_id"))
    return (
        messages.select(
            "tree_id", "message_id", "parent_id", score.alias("score"), *string_cols
        )
        .withColumn("version", row_number().over(dedup_window))
        .filter("version = 1")
        .select(
            build_node_key("message_id").alias("node"),
            parent.alias("parent"),
            "score",
            "role",
            "text",
        )
    )


def _compute_depths_and_ancestors(
    replies: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and ``total`` score of each node that reaches a root, and a table of 2^k-th ancestors per k."""
    parent_lookup = replies.select(
        col("node").alias("parent"), col("node").alias("ancestor")
    )
    roots = replies.filter("parent IS NULL").withColumn("ancestor", col("parent"))
    with_ancestors = join_dimension(
        replies.filter("parent IS NOT NULL"), parent_lookup, ["parent"]
    ).unionByName(roots)
    levels = [
        materialize(
            with_ancestors.select(
                "node", "ancestor", lit(1).alias("depth"), col("score").alias("total")
            )
        )
    ]
    jump_tables, previous_count = [], None
    while True:
        resolved = reduce(DataFrame.union, levels).filter("ancestor IS NULL")
        unresolved = levels[-1].filter("ancestor IS NOT NULL")
        unresolved_count = unresolved.count()
        # Each iteration resolves at least one node to its root, unless all remaining nodes lead into cycles.
        if unresolved_count in (0, previous_count):
            return resolved, jump_tables
        previous_count = unresolved_count
        jump_tables.append(unresolved.select("node", "ancestor"))
        ancestor_lookup = unresolved.union(resolved).toDF(
            "ancestor", "next", "depth_above", "total_above"
        )
        next_level = join_dimension(
            unresolved, ancestor_lookup, ["ancestor"], "inner"
        ).selectExpr(
            "node",
            "next AS ancestor",
            "depth + depth_above AS depth",
            "total + total_above AS total",
        )
        levels.append(materialize(next_level))


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return one row per node on each leaf-to-root path. Every distance is a sum of distinct power-of-two jumps."""
    paths = leaves
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        current_node = struct("node", "depth")
        ancestor_node = struct(
            col("ancestor").alias("node"), (col("depth") - 2**power).alias("depth")
        )
        # Adaptive query execution splits the skewed partition when many selected paths share an ancestor.
        joined = paths.join(jump_table, "node", "left")
        paths = joined.select(
            "tree_id",
            "leaf_id",
            "branch",
            "score",
            inline(array(current_node, ancestor_node)),
        ).filter("depth > 0")
    return materialize(paths)


def _format_conversations(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    running_window = (
        Window.partitionBy("tree_id", "leaf_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_end = F.sum(length(header) + length("text") + len(TURN_END)).over(
        running_window
    )
    text_start = (turn_end - length("text") - len(TURN_END)).cast("int")
    span = struct(text_start.alias("start"), length("text").alias("size"))
    formatted_turn = struct(
        "depth", concat(header, "text", lit(TURN_END)).alias("turn")
    )
    return (
        turns.withColumn("text", escape(col("text")))
        .withColumn("span", span)
        .groupBy("tree_id", "leaf_id", "branch", "score")
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(formatted_turn)).turn, "").alias(
                "formatted"
            ),
            sort_array(
                collect_list(when(col("role").isin(*loss_roles), col("span")))
            ).alias("loss_spans"),
        )
    )
