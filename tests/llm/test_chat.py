"""Tests for chat formatting. All messages are synthetic."""

import random

from pyspark.sql.functions import col, lit, repeat, sequence, sha2, struct, transform

from tests.llm.samples import table, with_conflicting_columns
from tests.support import physical_plan
from trendscore.llm import chat
from trendscore.llm.reports import conversation_digests

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(conversations):
    formatted = col("formatted")
    columns = {
        "turns": chat.parse_turns(formatted),
        "loss": chat.extract_loss_text(formatted, col("loss_spans")),
    }
    return conversations.withColumns(columns).collect()


def test_branch_ranking_matches_brute_force(spark, layout):
    rng, rows, expected = random.Random(1), [], set()
    for tree_id, max_lookback in enumerate((2, 6, 40)):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - max_lookback), node)
                for node in range(1, 20)
            ),
            *[0] * 25,
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, node, parent, "user", f"m{node}", scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, rank, tuple(f"m{node}" for node in path))
            for rank, path in enumerate(paths, 1)
        }
    max_branches = None if layout == "whole" else 3
    actual = parse_conversations(
        chat.format_reply_trees(
            table(spark, rows, MESSAGES_SCHEMA), branches=max_branches
        )
    )
    assert {
        (row.tree_id, row.branch, tuple(turn.text for turn in row.turns))
        for row in actual
    } == {path for path in expected if path[1] <= (max_branches or len(rows))}


def test_edge_case_messages_and_special_tokens_round_trip(spark):
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|x <\\\\| \\ <",
        "|im_start|> 🙂\n",
        "long " * 50_000,
        None,
    ]
    roles = ["user", "assistant", "assistant", "a\n<|b", None]
    rows = [
        (None, node, node - 1, role, text, None)
        for node, (role, text) in enumerate(zip(roles, texts))
    ]
    rows += [
        rows[1],
        (1, 1, 2, "user", "cycle", 1.0),
        (1, 2, 1, "user", "cycle", 1.0),
        (1, 3, 2, "user", "below", 1.0),
    ]
    rows += [
        (2, None, None, "user", "worse", float("nan")),
        (2, None, None, "user", "better", 1.0),
    ]
    messages = with_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "node", "depth", "version"
    )
    by_tree = {
        row.tree_id: row
        for row in parse_conversations(chat.format_reply_trees(messages))
    }
    assert set(by_tree) == {None, 2}
    assert by_tree[None].turns == [
        (role or "", text or "") for role, text in zip(roles, texts)
    ]
    assert by_tree[None].loss == texts[1] + texts[2]
    assert by_tree[None].formatted.count("<|") == 2 * len(texts)
    assert by_tree[2].formatted == "<|im_start|>user\nbetter<|im_end|>\n"


def test_digests_keep_duplicate_turns_sort_nulls_last_and_avoid_python_udfs(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
        (1, 5, "assistant", "a"),
    ]
    digests = conversation_digests(table(spark, rows, TURNS_SCHEMA))
    expected = sha2(lit("assistant\na\nassistant\na\nassistant\nb\nuser\nz\n"), 256)
    assert digests.select(
        "n_turns", "loss_chars", col("turns_sha256") == expected
    ).collect() == [(4, 3, True)]
    assert not any(
        name in physical_plan(digests) for name in ("Python", "Arrow", "Pandas")
    )


def test_extracts_loss_text_from_very_long_conversation(spark):
    n_turns, content = 200_000, "é🙂\r\n" * 9
    turn = f"{chat.TURN_START}assistant\n{content}{chat.TURN_END}"
    starts = sequence(
        lit(turn.index(content)), col("turns") * len(turn), lit(len(turn))
    )
    spans = transform(
        starts,
        lambda start: struct(start.alias("start"), lit(len(content)).alias("size")),
    )
    loss_text = chat.extract_loss_text(repeat(lit(turn), "turns"), spans)
    assert (
        table(spark, [(n_turns,)], "turns int")
        .select(loss_text == repeat(lit(content), "turns"))
        .first()[0]
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_reply_trees(table(spark, [], MESSAGES_SCHEMA)).collect() == []
