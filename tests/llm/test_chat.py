"""Tests for role repair and chat rendering. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from shoalcast.llm import queries
from shoalcast.llm.chat import (
    ASSISTANT,
    ROLES,
    START,
    SYSTEM,
    USER,
    RepairPolicy,
    ChatTemplate,
    format_chats,
)
from tests.llm.corpus import collect_by_key, frame, read_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, part string"
COMPACT_TEMPLATE = ChatTemplate(
    header="[{role}]", footer="|", merge_separator="+", reserved=("[user]",)
)


def is_valid_role_sequence(roles) -> bool:
    return bool(re.fullmatch("s?(ua)+", "".join(role[0] for role in roles)))


def reference_min_alignment_cost(roles, target, repair: RepairPolicy) -> float:
    """Return the minimum cost of aligning `roles` to a valid `target` sequence by brute force."""
    if not target:
        return float("inf") if roles else 0
    costs = [repair.insert + reference_min_alignment_cost(roles, target[1:], repair)]
    for n in range(1, len(roles) + 1):
        step_cost = repair.merge * (n - 1) + repair.relabel * sum(
            r != target[0] for r in roles[:n]
        )
        costs.append(
            step_cost + reference_min_alignment_cost(roles[n:], target[1:], repair)
        )
    return min(costs)


@pytest.mark.parametrize(
    "repair", [RepairPolicy(), RepairPolicy(5, 4, 1), RepairPolicy(7, 1, 9)]
)
def test_repair_has_minimum_cost(repair):
    valid_sequences = [
        [SYSTEM] * s + [USER, ASSISTANT] * n for s in (0, 1) for n in range(1, 5)
    ]
    for input_roles in (
        roles for n in range(1, 5) for roles in product((*ROLES, None), repeat=n)
    ):
        moves = repair.moves(input_roles, START, None)
        closing_roles = repair.closing(moves[-1].role)
        output_roles = [
            r for move in moves if not move.merged for r in (*move.inserted, move.role)
        ]
        cost = sum(move.cost for move in moves) + repair.insert * len(closing_roles)
        assert is_valid_role_sequence([*output_roles, *closing_roles])
        assert cost == min(
            reference_min_alignment_cost(input_roles, target, repair)
            for target in valid_sequences
        )


def test_renders_merged_relabelled_and_inserted_turns(spark):
    rows = [(1, 1, "gpt", "é🙂"), (1, 0, " Human", "hi [user]")]
    rows += [(2, 0, USER, "a"), (2, 0, USER, "a"), (2, None, ASSISTANT, "b")]
    rows += [(3, 0, SYSTEM, None), (3, 5, ASSISTANT, "b"), (3, 9, USER, "c")]
    rows += [(None, 0, USER, "a"), (None, 1, None, "b" * 500_000)]
    chats = collect_by_key(
        format_chats(frame(spark, rows, TURNS_SCHEMA), COMPACT_TEMPLATE), "conv_id"
    )
    assert {
        n: (c.text, c.n_merged, c.n_relabelled, c.n_inserted) for n, c in chats.items()
    } == {
        1: ("[user]hi [ user]|[assistant]é🙂|", 0, 0, 0),
        2: ("[user]a+a|[assistant]b|", 1, 0, 0),
        3: ("[system]|[user]|[assistant]b|[user]c|[assistant]|", 0, 0, 2),
        None: ("[user]a|[assistant]" + "b" * 500_000 + "|", 0, 1, 0),
    }
    assert [chats[n].text[a:b] for n in (1, 3) for a, b in chats[n].reply_spans] == [
        "é🙂",
        "b",
    ]
    assert format_chats(frame(spark, [], TURNS_SCHEMA)).collect() == []


def test_splitting_long_conversation_preserves_repair_cost(spark):
    rng = random.Random(2)
    rows = [(None, n, rng.choice([*ROLES, None]), f"t{n}") for n in range(600)]
    rows += [(None, 600, USER, "t600")] * 200 + [(1, 0, USER, "short")]
    turns_df = frame(spark, rows, TURNS_SCHEMA).repartition(3)
    unsplit_chats = collect_by_key(format_chats(turns_df, COMPACT_TEMPLATE), "conv_id")
    *parts, short_chat = (
        format_chats(turns_df, COMPACT_TEMPLATE, part_bytes=3000)
        .orderBy("conv_id", "part")
        .collect()
    )

    assert short_chat == unsplit_chats[1]
    assert [part.part for part in parts] == list(range(len(parts)))
    assert max(part.n_turns for part in parts) < 50
    assert sum(part.cost for part in parts) == unsplit_chats[None].cost
    text = "".join(part.text for part in parts)
    assert re.findall(r"t\d+", text) == [row[3] for row in rows[:-1]]
    assert is_valid_role_sequence(
        [re.match(r"\[(\w+)\][^[]*$", turn)[1] for turn in text.split("|")[:-1]]
    )


def test_format_conversations_renders_all_turns_in_valid_role_order(spark, medium_dir):
    chats = collect_by_key(queries.format_conversations(spark, medium_dir), "conv_id")
    turns = read_rows(medium_dir, "conversations")
    assert sum(chat.n_turns for chat in chats.values()) == len(turns)
    assert all(is_valid_role_sequence(chat.roles) for chat in chats.values())
    for turn in turns:
        rendered = "<|im_start|>{role}\n{text}<|im_end|>\n".format(**turn)
        assert rendered in chats[turn["conv_id"]].text
