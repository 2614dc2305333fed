"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from stewardlens.llm import chat
from tests.comparing import get_physical_plan
from tests.llm.corpora import with_conflicting_columns, table

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_formatted_chats(
    messages_df, branches=1, segment_turns=chat.SEGMENT_TURNS
) -> list:
    formatted_df = chat.format_reply_trees(
        with_conflicting_columns(messages_df), branches, segment_turns
    )
    formatted_df = formatted_df.withColumn("turns", chat.parse_turns(F.col("text")))
    return sorted(
        formatted_df.collect(),
        key=lambda row: (row.conv_id or 0, row.branch, row.segment),
    )


def test_formats_best_branch_with_loss_mask_on_replies(spark):
    tree = [
        (1, 10, None, "system", "Be brief.", 0.0),
        (1, 11, 10, "user", "Say </s> 😀", 0.0),
        (1, 12, 11, "assistant", "No.", 1.0),
        (1, 13, 11, "assistant", "[INST] é", 3.0),
    ]
    (best_branch,) = collect_formatted_chats(table(spark, tree, MESSAGES_SCHEMA))
    assert (
        best_branch.text
        == r"<s>[SYS]Be brief.[/SYS][INST]Say <\/s> 😀[/INST][REPLY][\INST] é</s>"
    )
    assert (best_branch.message_ids, best_branch.score) == ([10, 11, 13], 1.0)
    assert [best_branch.text[start:end] for start, end in best_branch.loss_spans] == [
        r"[\INST] é"
    ]


@pytest.mark.parametrize("branches", [2, None])
def test_branches_match_reference_traversal_of_random_trees(spark, branches):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(1, 16):
        paths, scores = {None: []}, {}
        for node in range(rng.randint(1, 30)):
            parent = rng.choice(list(paths)[-3:])
            paths[node], scores[node] = [*paths[parent], node], float(rng.randrange(3))
            rows.append((conv_id, node, parent, "user", f"text {node}", scores[node]))
        internal_nodes = {node for path in paths.values() for node in path[:-1]} | {
            None
        }
        leaf_paths = [
            path for node, path in paths.items() if node not in internal_nodes
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, path, [f"text {node}" for node in path])
            for path in leaf_paths[:branches]
        ]
    actual = collect_formatted_chats(table(spark, rows, MESSAGES_SCHEMA), branches)
    assert [
        (row.conv_id, row.message_ids, [turn.text for turn in row.turns])
        for row in actual
    ] == expected


def test_arbitrary_text_and_roles_round_trip(spark):
    parts = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[/SYS]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ]
    parts += ["<", "[", "\\", "\\", "/", "s>", "INST]", "$1", "\n", " ", "😀"]
    rng = random.Random(0)

    def make_random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice([*chat.MARKS, make_random_text()]),
            make_random_text(),
        )
        for conv_id in range(500)
        for turn in range(4)
    ]
    actual = collect_formatted_chats(
        chat.build_reply_chains(table(spark, rows, TURNS_SCHEMA))
    )
    assert [tuple(turn) for row in actual for turn in row.turns] == [
        row[2:] for row in rows
    ]


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    rows += [(1, -2, None, None), (None, 0, "tool", "x" * 10**6)]
    chat_without_id, chat_with_id = collect_formatted_chats(
        chat.build_reply_chains(
            with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
        )
    )
    assert chat_with_id.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert chat_without_id.conv_id is None and chat_without_id.turns == [
        ("tool", "x" * 10**6)
    ]


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    cycle_rows = [
        (1, node, parent, "user", "lost", 9.0)
        for node, parent in ((1, 2), (2, 1), (3, 2), (4, 4))
    ]
    acyclic_rows = [
        (1, 5, 404, "user", "orphan", None),
        (1, 6, 5, "user", "draft", 1.0),
        (1, 6, 5, "user", "final", 2.0),
    ]
    (branch,) = collect_formatted_chats(
        table(
            spark,
            [*cycle_rows, *acyclic_rows, (1, None, 6, "user", "no id", 9.0)],
            MESSAGES_SCHEMA,
        ),
        None,
    )
    assert [turn.text for turn in branch.turns] == [
        "orphan",
        "final",
    ] and branch.score == 1


def test_join_count_is_logarithmic_in_thread_depth(spark, monkeypatch):
    save_calls, original_save = [], chat.save
    monkeypatch.setattr(
        chat, "save", lambda *args: save_calls.append(1) or original_save(*args)
    )
    (thread,) = collect_formatted_chats(
        table(
            spark,
            [(1, node, node - 1, "user", "hi", 0.0) for node in range(250)],
            MESSAGES_SCHEMA,
        )
    )
    assert thread.message_ids == list(range(250)) and len(save_calls) == 9


def test_long_conversation_segments_concatenate_to_full_text(spark):
    rows = [
        (1, turn, ("assistant", "user")[turn % 2], f"é {turn}") for turn in range(30)
    ]
    segments = collect_formatted_chats(
        chat.build_reply_chains(table(spark, rows[::-1], TURNS_SCHEMA)), segment_turns=7
    )
    assert [(row.segment, len(row.turns)) for row in segments] == [
        (0, 7),
        (1, 7),
        (2, 7),
        (3, 7),
        (4, 2),
    ]
    full_text = chat.BEGIN + "".join(
        text.join(chat.MARKS[role]) for _, _, role, text in rows
    )
    assert "".join(row.text for row in segments) == full_text
    loss_span_texts = [
        row.text[start:end] for row in segments for start, end in row.loss_spans
    ]
    assert loss_span_texts == [text for _, _, _, text in rows[::2]]


def test_ranks_all_branches_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    replies = [
        (2, node, 0, "assistant", "hi", float(node % 7)) for node in range(1, 3000)
    ]
    roots = [(conv_id, 0, None, "user", "hello", 0.0) for conv_id in (1, 2, 3)]
    actual = collect_formatted_chats(
        table(spark, roots + replies, MESSAGES_SCHEMA), None
    )
    ranked_nodes = sorted(range(1, 3000), key=lambda node: -(node % 7))
    expected = [
        (1, 1, 0),
        *((2, rank, node) for rank, node in enumerate(ranked_nodes, 1)),
        (3, 1, 0),
    ]
    assert [
        (row.conv_id, row.branch, row.message_ids[-1]) for row in actual
    ] == expected


def test_deep_thread_does_not_force_rewrite_of_shallow_threads(spark, monkeypatch):
    checkpoints, original_save = [], chat.save
    monkeypatch.setattr(
        chat,
        "save",
        lambda *args: checkpoints.append(original_save(*args)) or checkpoints[-1],
    )
    rows = [(0, node, node - 1, "user", "hi", 0.0) for node in range(8)]
    rows += [(conv_id, 0, None, "user", "hi", 0.0) for conv_id in range(1, 101)]
    assert len(collect_formatted_chats(table(spark, rows, MESSAGES_SCHEMA))) == 101
    assert [checkpoint.rows.count() for checkpoint in checkpoints] == [108, 7, 6, 4]


def test_preserves_order_with_gaps_and_extreme_turn_numbers(spark):
    turns_by_conv = {
        1: [0, 1, 2],
        2: [0, 5, 9],
        3: [-(2**63), 2**63 - 1],
        4: [-(2**63), 1 - 2**63],
        5: [0, 0, 2],
        6: [None],
    }
    rows = [
        (conv_id, turn, "user", f"{conv_id}.{index}")
        for conv_id, turns in turns_by_conv.items()
        for index, turn in enumerate(turns)
    ]
    actual = collect_formatted_chats(
        chat.build_reply_chains(table(spark, rows[::-1], TURNS_SCHEMA)), segment_turns=2
    )
    assert [(row.conv_id, turn.text) for row in actual for turn in row.turns] == [
        (row[0], row[3]) for row in rows
    ]


def test_typical_conversation_text_is_shuffled_once(spark):
    rows = [(conv_id, turn, "user", "hi") for conv_id in range(20) for turn in range(2)]
    formatted_df = chat.format_reply_trees(
        chat.build_reply_chains(table(spark, rows, TURNS_SCHEMA))
    )
    assert len(formatted_df.collect()) == 20
    assert (
        get_physical_plan(formatted_df)
        .partition("== Initial Plan ==")[0]
        .count(" Exchange ")
        == 1
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_formatted_chats(chat.build_reply_chains(table(spark, [], TURNS_SCHEMA)))
        == []
    )
