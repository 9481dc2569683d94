"""Render conversations with a chat template after a minimum-cost repair of their role sequence.

A valid conversation is an optional system turn followed by alternating user and assistant turns.
Invalid ones are repaired by merging a turn into the previous one, relabelling it, or inserting an
empty turn. Dynamic programming over the state machine minimises the edit cost; no text is dropped.

A conversation too large for one task is split into parts. Each part yields a state-to-state cost
matrix, a second dynamic programming pass picks the boundary states, and the parts are rendered
independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shoalcast.llm.frames import broadcast_if_small, limit_arrow_batch_size
from shoalcast.sources.scratch import freeze

START = "start"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
ROLES = (SYSTEM, USER, ASSISTANT)

# State machine of valid role transitions. The state is the role of the previous turn.
ROLE_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Role aliases used by chat datasets.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
}

PART_BYTES = 4 << 20
TURN_OVERHEAD_BYTES = 64

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_COUNT_FIELDS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
_RENDERED_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("roles", pa.list_(pa.string())),
        ("reply_spans", pa.list_(_SPAN_TYPE)),
        *((name, pa.int64()) for name in _COUNT_FIELDS),
    ]
)


@dataclass(frozen=True)
class TurnEdit:
    """The edit to one turn: empty turns inserted before it, its new role, and whether it is merged."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    merged: bool = False


@dataclass(frozen=True)
class RepairPolicy:
    """The cost of each edit and the roles allowed to end a conversation.

    The defaults prefer merging consecutive user turns or inserting a missing turn over assigning
    text to a different role. Merging into another role's turn also counts as a relabelling.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    final_roles: Sequence[str] = (ASSISTANT,)

    def costs(self, roles: Sequence[str | None], entry_state: str) -> list[float]:
        """Return the minimum edit cost from `entry_state` to each state, in `ROLE_TRANSITIONS` order."""
        min_costs, _ = self._search(roles, entry_state)
        return [min_costs.get(state, math.inf) for state in ROLE_TRANSITIONS]

    def moves(
        self, roles: Sequence[str | None], entry_state: str, exit_state: str | None
    ) -> list[TurnEdit]:
        """Return the optimal edit per turn, ending in `exit_state` or, if None, the best final state."""
        min_costs, backpointers = self._search(roles, entry_state)
        state = exit_state or self.best_to_close(min_costs)
        edits = []
        for predecessors in reversed(backpointers):
            state, edit = predecessors[state]
            edits.append(edit)
        return edits[::-1]

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty turns needed to end a conversation from `state`."""
        return next(
            path
            for path in _valid_role_paths(state)
            if (state, *path)[-1] in self.final_roles
        )

    def best_to_close(self, min_costs: Mapping[str, float]) -> str:
        """Return the state with the lowest total cost, including its closing turns."""
        return min(
            min_costs, key=lambda s: min_costs[s] + self.insert * len(self.closing(s))
        )

    def _search(
        self, roles: Sequence[str | None], entry_state: str
    ) -> tuple[dict[str, int], list[dict[str, tuple[str, TurnEdit]]]]:
        min_costs, backpointers = {entry_state: 0}, []
        for role in roles:
            prev_costs = min_costs
            min_costs = {}
            predecessors = {}
            for state, cost in prev_costs.items():
                for edit in self._options[state, role]:
                    if cost + edit.cost < min_costs.get(edit.role, math.inf):
                        min_costs[edit.role], predecessors[edit.role] = (
                            cost + edit.cost,
                            (state, edit),
                        )
            backpointers.append(predecessors)
        return min_costs, backpointers

    @cached_property
    def _options(self) -> dict[tuple[str, str | None], list[TurnEdit]]:
        options = {}
        for state in ROLE_TRANSITIONS:
            for input_role in (*ROLES, None):
                edits = options[state, input_role] = [
                    TurnEdit(
                        self.insert * len(inserted)
                        + self.relabel * (role != input_role),
                        tuple(inserted),
                        role,
                    )
                    for *inserted, role in _valid_role_paths(state)[1:]
                ]
                if state != START:
                    cost = self.merge + self.relabel * (state != input_role)
                    edits.append(TurnEdit(cost, (), state, merged=True))
        return options


@dataclass(frozen=True)
class ChatTemplate:
    """The format used to render a turn. Defaults to ChatML.

    Any `reserved` marker in a turn's text is escaped with a space after its first character, so
    that the text cannot inject a turn boundary.
    """

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"
    reserved: Sequence[str] = ("<|im_start|>", "<|im_end|>")

    def defuse(self, text: str) -> str:
        """Escape all reserved markers in the text."""
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    policy: RepairPolicy = RepairPolicy(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one row per conversation.

    The result has `conv_id`, `part`, `text`, the repaired `roles`, `reply_spans`, `n_turns` (input
    rows), `n_merged`, `n_relabelled`, `n_inserted` and `cost`. The spans are half-open code point
    ranges covering the assistant's content, which is the training target. A conversation larger
    than `part_bytes` is returned as parts 0, 1, ..., whose texts concatenate to the full text.

    Turns are ordered by `turn`, nulls last, and then by role and text. Roles are matched against
    `ROLE_ALIASES` case-insensitively; unknown and null roles are relabelled. Null text is treated
    as empty. Duplicate rows are kept as separate turns, and rows with a null `conv_id` form one
    conversation. Other columns are ignored. Empty input yields an empty result.
    """
    limit_arrow_batch_size(turns_df.sparkSession)
    text = coalesce("text", lit(""))
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        _normalize_role(),
        text.alias("text"),
    )
    n_bytes = octet_length(text).cast("long") + TURN_OVERHEAD_BYTES
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(struct("conv_id"), turn, n_bytes).toDF(
        "chat", "turn", "bytes"
    )

    sizes_df = keyed_df.groupBy("chat").agg(F.sum("bytes").alias("bytes"))
    oversized_df = freeze(sizes_df.where(col("bytes") > part_bytes).select("chat"))
    lookup_df = broadcast_if_small(oversized_df)
    parts_df = (
        keyed_df.join(lookup_df, "chat", "left_anti")
        .groupBy("chat")
        .agg(_collect_sorted_turns())
    )
    single_part_cols = {
        "part": lit(0),
        "entry": lit(START),
        "exit": lit(None).cast("string"),
    }
    parts_df = parts_df.withColumns(single_part_cols)
    if not oversized_df.isEmpty():
        split_df = freeze(
            _split_into_parts(keyed_df.join(lookup_df, "chat", "left_semi"), part_bytes)
        )
        parts_df = parts_df.unionByName(_resolve_part_states(split_df, policy))

    def render(
        roles: pa.Array, texts: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        parts = zip(
            *(
                column.to_pylist()
                for column in (roles, texts, entry_states, exit_states)
            )
        )
        return pa.array(
            [_render_part(*part, template, policy) for part in parts], _RENDERED_TYPE
        )

    render_udf = arrow_udf(render, from_arrow_type(_RENDERED_TYPE))
    result = render_udf("turns.role", "turns.text", "entry", "exit").alias("result")
    return parts_df.select("chat.conv_id", "part", result).select(
        "conv_id", "part", "result.*"
    )


def _valid_role_paths(state: str) -> list[tuple[str, ...]]:
    """Return valid paths of up to two roles from `state`, shortest first. Longer ones only cycle."""
    steps = [(role,) for role in ROLE_TRANSITIONS[state]]
    return [
        (),
        *steps,
        *((*step, role) for step in steps for role in ROLE_TRANSITIONS[step[0]]),
    ]


def _render_part(
    roles: list[str | None],
    texts: list[str],
    entry_state: str,
    exit_state: str | None,
    template: ChatTemplate,
    policy: RepairPolicy,
) -> tuple:
    """Render one part. A turn stays open until the next begins, so a later part can merge into it."""
    edits = policy.moves(roles, entry_state, exit_state)
    closing_roles = () if exit_state else policy.closing(edits[-1].role)
    fragments = []
    output_roles = []
    spans = []
    length = 0

    def open_turns(new_roles: Iterable[str]) -> str:
        prefix = ""
        for role in new_roles:
            prefix += template.footer * bool(output_roles or entry_state != START)
            prefix += template.header.format(role=role)
            output_roles.append(role)
        return prefix

    for edit, text in zip(edits, map(template.defuse, texts)):
        prefix = (
            template.merge_separator
            if edit.merged
            else open_turns((*edit.inserted, edit.role))
        )
        fragments += prefix, text
        length += len(prefix) + len(text)
        if edit.role == ASSISTANT and text:
            spans.append((length - len(text), length))
    if exit_state is None:
        fragments += open_turns(closing_roles), template.footer

    n_merged = sum(edit.merged for edit in edits)
    n_relabelled = sum(edit.role != role for edit, role in zip(edits, roles))
    n_inserted = sum(len(edit.inserted) for edit in edits) + len(closing_roles)
    cost = sum(edit.cost for edit in edits) + policy.insert * len(closing_roles)
    return (
        "".join(fragments),
        output_roles,
        spans,
        len(edits),
        n_merged,
        n_relabelled,
        n_inserted,
        cost,
    )


def _normalize_role() -> Column:
    name = lower(trim("role"))
    matches = (
        when(name.isin(*aliases), role) for role, aliases in ROLE_ALIASES.items()
    )
    return coalesce(*matches).alias("role")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("turn")).alias("turns")


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Group turns by byte offset in the conversation, using a prefix sum over range partitions."""
    # The tiebreaker avoids partition skew even when a turn is duplicated millions of times.
    turns_df = freeze(turns_df.withColumn("tie", monotonically_increasing_id()))
    partitioned_df = turns_df.repartitionByRange("chat", "turn", "tie")
    partitioned_df = freeze(partitioned_df.withColumn("range", spark_partition_id()))

    def sum_preceding_bytes(partition_cols: list[str], *order_cols: str) -> Column:
        return F.sum("bytes").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("bytes")

    sizes_df = partitioned_df.groupBy("chat", "range").agg(
        F.sum("bytes").alias("bytes")
    )
    starts_df = sizes_df.select(
        "chat", "range", sum_preceding_bytes(["chat"], "range").alias("start")
    )
    offset = col("start") + sum_preceding_bytes(["chat", "range"], "turn", "tie")
    assigned_df = partitioned_df.join(starts_df, ["chat", "range"]).withColumn(
        "at", floor(offset / part_bytes)
    )
    return assigned_df.groupBy("chat", "at").agg(_collect_sorted_turns())


def _resolve_part_states(parts_df: DataFrame, policy: RepairPolicy) -> DataFrame:
    """Add each part's index and its entry and exit states.

    Each conversation is resolved in a single task, which receives only 16 costs per part.
    """
    states = list(ROLE_TRANSITIONS)

    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        matrices = [
            [policy.costs(part, entry_state) for entry_state in states]
            for part in roles.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def select_boundary_states(part_costs: pa.Table) -> pa.Table:
        part_costs = part_costs.sort_by("at")
        min_costs, backpointers = {START: 0.0}, []
        for matrix in part_costs["costs"].to_pylist():
            predecessors = {
                state: min(
                    (cost + matrix[states.index(s)][exit_index], s)
                    for s, cost in min_costs.items()
                )
                for exit_index, state in enumerate(states)
            }
            min_costs = {state: cost for state, (cost, _) in predecessors.items()}
            backpointers.append(predecessors)
        reverse_path = [policy.best_to_close(min_costs)]
        for predecessors in reversed(backpointers):
            reverse_path.append(predecessors[reverse_path[-1]][1])
        entry_states, exit_states = zip(*pairwise([*reverse_path[:0:-1], None]))
        part_indices = pa.array(range(len(part_costs)), pa.int32())
        columns = {
            "part": part_indices,
            "entry": entry_states,
            "exit": pa.array(exit_states, pa.string()),
        }
        return pa.table({"chat": part_costs["chat"], "at": part_costs["at"], **columns})

    costs = arrow_udf(compute_cost_matrices, "array<array<double>>")(
        "turns.role"
    ).alias("costs")
    schema = parts_df.select("chat", "at").schema.toNullable()
    schema = schema.add("part", "integer").add("entry", "string").add("exit", "string")
    states_df = (
        parts_df.select("chat", "at", costs)
        .groupBy("chat")
        .applyInArrow(select_boundary_states, schema)
    )
    return parts_df.join(freeze(states_df), ["chat", "at"]).drop("at")
