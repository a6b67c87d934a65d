"""Tests for reply tree traversal and chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from riskloom.llm.chat_format import (
    format_conversations,
    parse_turns,
    round_trip_digests,
)
from riskloom.llm.reply_trees import best_paths, turns_as_messages
from tests.support import NAN

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_conversation_paths(df) -> dict[tuple[int, int], list[int]]:
    paths = {}
    for row in df.orderBy("depth").collect():
        assert row.depth == len(paths.setdefault((row.conv_id, row.branch), []))
        paths[row.conv_id, row.branch].append(row.message_id)
    return paths


@pytest.mark.parametrize("branches", [2, None])
def test_paths_and_ranks_match_brute_force_traversal(table, branches):
    rng, rows, expected = random.Random(9), [], {}
    for conv_id, size in enumerate([1, 2, 5, 17, 40]):
        ids, paths = rng.sample(range(1_000), size), {None: []}
        scores = {message_id: float(rng.randrange(3)) for message_id in ids}
        parents = {
            message_id: rng.choice(ids[max(n - 2, 0) : n] or [None])
            for n, message_id in enumerate(ids)
        }
        for message_id, parent_id in parents.items():
            paths[message_id] = [*paths[parent_id], message_id]
            rows.append(
                (conv_id, message_id, parent_id, "user", "hi", scores[message_id])
            )
        leaf_paths = [
            paths[message_id]
            for message_id in ids
            if message_id not in parents.values()
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:branches], 1)
        }
    assert (
        get_conversation_paths(best_paths(table(rows, MESSAGE_SCHEMA), branches))
        == expected
    )


def test_best_paths_handles_orphans_cycles_nulls_and_duplicates(table):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, None, None, NAN),
        (1, 2, 1, None, None, NAN),
        (2, 1, 2, "user", "a", 1.0),
        (2, 2, 1, "user", "b", 1.0),
        (2, 3, 2, "user", "c", 1.0),
        (2, 4, 4, "user", "d", 1.0),
        (2, 5, None, "user", "e", 0.0),
        (None, 1, None, "user", "f", 1.0),
        (3, None, None, "user", "g", 1.0),
    ]
    messages = table(rows, MESSAGE_SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS up", "0 AS depth", "0 AS branch"
    )
    assert get_conversation_paths(best_paths(messages, None)) == {
        (1, 1): [1, 2],
        (2, 1): [5],
    }


def test_chat_template_loss_mask_and_digests(table):
    rows = [
        (1, None, None, "last"),
        (1, 0, "user", "### a"),
        *[(1, 1, "assistant", "é</turn>")] * 2,
        (1, 2, "user", None),
        (None, 0, "user", "lost"),
    ]
    turns = table(rows, TURN_SCHEMA).selectExpr("*", "'x' AS score", "0 AS message_id")
    formatted_df = format_conversations(best_paths(turns_as_messages(turns)))
    (row,) = formatted_df.collect()
    assistant_turn = "### assistant\né\\e</turn>\n"
    assert (
        row.text
        == f"### user\n\\h a</turn>\n{assistant_turn}{assistant_turn}### user\n</turn>\n### \nlast</turn>\n"
    )
    assert [row.text[span.start : span.end] for span in row.spans if span.loss] == [
        "é\\e"
    ] * 2

    expected_plain, expected_target = (
        "user\n### a\n" + "assistant\né</turn>\n" * 2 + "user\n\n\nlast\n",
        "é</turn>" * 2,
    )
    expected_plain, expected_target = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (expected_plain, expected_target)
    )
    assert round_trip_digests(formatted_df).collect() == [
        (1, 5, expected_plain, 16, expected_target, len(row.text), 1)
    ]


def test_arbitrary_roles_and_texts_round_trip(table):
    rng, fragments = random.Random(3), [
        "\\",
        "#",
        "###",
        " ",
        "</turn>",
        "</",
        "turn>",
        "\n",
        *"behn😀",
        "assistant",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        (
            n % 50,
            1,
            0.0,
            n // 50,
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(1_000)
    ]
    rows += [(50, 1, 0.0, depth, "assistant", "long " * 100) for depth in range(5_000)]
    paths_df = table(
        rows,
        "conv_id bigint, branch int, branch_score double, depth int, role string, text string",
    )
    paths_df = paths_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY conv_id) AS length"
    )
    parsed_df = parse_turns(format_conversations(paths_df)).select(
        "conv_id", "depth", "role", "text", "learned"
    )
    assert sorted(parsed_df.collect()) == sorted(
        (conv_id, depth, role, text, text if role == "assistant" else None)
        for conv_id, _, _, depth, role, text in rows
    )


def test_message_ids_are_sequential_across_turn_buckets(table):
    turns = [-(2**63), *range(-1_500, 4_000, 3), 1_023, 1_024, 1_024, 2**63 - 1]
    rows = [(1, turn, "user", str(turn)) for turn in [None, *turns]] + [
        (2, 5_000, "user", "other")
    ]
    messages = turns_as_messages(
        table(rows, TURN_SCHEMA).selectExpr(
            "*", "0 AS stretch", "0 AS before", "0 AS count"
        )
    )
    assert sorted(
        messages.select("conv_id", "message_id", "parent_id", "text").collect()
    ) == [
        *(
            (1, n + 1, n or None, str(turn))
            for n, turn in enumerate([*sorted(turns), None])
        ),
        (2, 1, None, "other"),
    ]


def test_splitting_conversations_preserves_text_and_digests(table):
    rows = [
        (size, 1, 0.0, size, depth, ["user", "assistant"][depth % 2], f"é### {depth}")
        for size in (1, 4, 5, 11)
        for depth in range(size)
    ]
    schema = "conv_id bigint, branch int, branch_score double, length int, depth int, role string, text string"
    unsplit_df, split_df = (
        format_conversations(table(rows, schema), part_turns=max_turns)
        for max_turns in (11, 4)
    )
    parts = split_df.filter("conv_id = 11").orderBy("part").collect()
    assert [(row.part, row.n_parts, len(row.spans)) for row in parts] == [
        (0, 3, 4),
        (1, 3, 4),
        (2, 3, 3),
    ]
    assert (
        "".join(row.text for row in parts)
        == unsplit_df.filter("conv_id = 11").first().text
    )
    assert sorted(round_trip_digests(split_df).collect()) == sorted(
        round_trip_digests(unsplit_df).collect()
    )


def test_message_tables_are_not_broadcast_even_when_estimated_small(
    table, monkeypatch, capsys
):
    monkeypatch.setattr("riskloom.llm.reply_trees.materialize", lambda df: df)
    best_paths(
        table(
            [(1, 1, None, "user", "a", 0.0), (1, 2, 1, "assistant", "b", 0.0)],
            MESSAGE_SCHEMA,
        )
    ).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan


def test_empty_input_returns_no_conversations(table):
    assert round_trip_digests(
        format_conversations(best_paths(turns_as_messages(table([], TURN_SCHEMA))))
    ).isEmpty()
