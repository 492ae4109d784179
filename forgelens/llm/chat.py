"""Minimum-cost repair of conversation role sequences, and ChatML rendering for training.

A state machine defines the valid role transitions. A turn can be kept, relabelled, merged into the previous turn, or
preceded by inserted empty turns. Dynamic programming finds the minimum-cost path through the state machine.

Very long conversations are split into parts. Each part yields a table of costs between entry and exit states. The same
search over those tables resolves the boundary states, and each part is then repaired and rendered independently.
"""

from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forgelens.llm.arrays import Batches
from forgelens.llm.corpus import read_conversations, store, text_or_empty
from forgelens.operators.joins import join_skewed
from forgelens.operators.ranking import number_rows

TURNS_PER_PART = 1024

# Role state machine. The state is the role of the last turn, and a conversation must end with an assistant turn.
START, FINAL = "start", "assistant"
ROLE_TRANSITIONS = {
    START: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
# Alternative role names used by chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}
# ChatML turn delimiters.
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"

_RENDERED_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.int64(),
        "text": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
    }
)


class RepairCosts(NamedTuple):
    """Cost of each repair. Merging is cheapest as it adds no content; one relabel costs less than any two repairs."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5


class Transition(NamedTuple):
    """Assigns a turn the role ``state``, after any ``inserted`` empty turns or ``merged`` into the previous turn."""

    cost: int
    state: str
    inserted: tuple[str, ...] = ()
    merged: bool = False


TransitionTable = Mapping[str, Sequence[Transition]]


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair conversations and render them as ChatML ``text``, with one row per ``conv_id`` and zero-based ``part``.

    Most conversations have a single part; otherwise, concatenating the parts in order gives the full text. Each row
    also has the repair ``cost``, repair counts and the ``assistant_spans`` to train on, as code point offsets into
    its text. The spans exclude inserted turns.

    Turns are ordered by ``turn`` (nulls first), then role and text. Rows are deduplicated, null text is treated as
    empty, null or unknown roles are always relabelled, and rows with a null ``conv_id`` form one conversation. Pipes
    are stripped from ChatML delimiters inside a text to prevent turn injection; text is otherwise unchanged and never
    truncated. Other columns are ignored, and empty input yields empty output.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        _normalize_role().alias("role"),
        text_or_empty().alias("text"),
    )
    role_tables = {
        role: _build_transition_table(role, costs) for role in (None, *ROLE_TRANSITIONS)
    }
    final_table = {
        state: [Transition(costs.insert * len(path), FINAL, path)]
        for state, path in _closing_insertions().items()
    }

    long_conv_ids = store(
        turns.groupBy("conv_id").count().where(F.col("count") > turns_per_part),
        "long-chats",
    )
    parts = _collect_turns(
        join_skewed(turns, long_conv_ids, ["conv_id"], "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    parts = parts.withColumns(
        {"entry": F.lit(START), "exit": F.lit(None).cast("string")}
    )
    if not long_conv_ids.isEmpty():
        long_conv_turns = join_skewed(
            turns, long_conv_ids, ["conv_id"], "left_semi"
        ).distinct()
        numbered = number_rows(
            long_conv_turns, ["conv_id"], ["turn", "role", "text"], "place"
        )
        split_parts = store(
            _collect_turns(
                numbered.withColumn("part", F.expr(f"(place - 1) div {turns_per_part}"))
            ),
            "chat-parts",
        )
        parts = parts.unionByName(
            join_skewed(
                split_parts,
                _resolve_boundary_states(split_parts, role_tables, final_table),
                ["conv_id", "part"],
            )
        )

    def repair_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                _repair_part(part, role_tables, final_table)
                for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _RENDERED_SCHEMA).add_column(
                0, "conv_id", batch["conv_id"]
            )

    schema = parts.select("conv_id").schema.toNullable()
    for field in from_arrow_schema(_RENDERED_SCHEMA):
        schema.add(field)
    return parts.mapInArrow(repair_batches, schema)


def find_min_cost_paths(
    entry_state: str, tables: Iterable[TransitionTable]
) -> dict[str, list[Transition]]:
    """Find the minimum-cost path from ``entry_state`` to each reachable end state. Ties keep the first path found."""
    best: dict[str, tuple[int, tuple]] = {entry_state: (0, ())}
    for table in tables:
        next_best: dict[str, tuple[int, tuple]] = {}
        for state, (cost, backpointer) in best.items():
            for transition in table[state]:
                if (
                    transition.state not in next_best
                    or cost + transition.cost < next_best[transition.state][0]
                ):
                    next_best[transition.state] = (
                        cost + transition.cost,
                        (transition, backpointer),
                    )
        best = next_best
    paths: dict[str, list[Transition]] = {}
    for state, (_, backpointer) in best.items():
        transitions = []
        while backpointer:
            transition, backpointer = backpointer
            transitions.append(transition)
        paths[state] = transitions[::-1]
    return paths


def _normalize_role() -> Column:
    role_map = {role: role for role in ROLE_TRANSITIONS if role != START} | ROLE_ALIASES
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(role_map)), F.lit(list(role_map.values()))),
        F.lower(F.trim("role")),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    parts = turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return parts.select(
        "conv_id",
        "part",
        F.col("turns.role").alias("roles"),
        F.col("turns.text").alias("texts"),
    )


def _shortest_insertions(state: str) -> dict[str, tuple[str, ...]]:
    """Find the fewest turns to insert between ``state`` and each reachable role, using breadth-first search."""
    insertions: dict[str, tuple[str, ...]] = {}
    frontier = deque([(state, ())])
    while frontier:
        current_state, path = frontier.popleft()
        for role in ROLE_TRANSITIONS[current_state]:
            if role not in insertions:
                insertions[role] = path
                frontier.append((role, (*path, role)))
    return insertions


def _closing_insertions() -> dict[str, tuple[str, ...]]:
    return {
        state: () if state == FINAL else (*_shortest_insertions(state)[FINAL], FINAL)
        for state in ROLE_TRANSITIONS
    }


def _build_transition_table(
    input_role: str | None, costs: RepairCosts
) -> TransitionTable:
    """Build the candidate transitions from each state for a turn labelled ``input_role``."""
    table = {}
    for state in ROLE_TRANSITIONS:
        transitions = [
            Transition(costs.insert * len(path), role, path)
            for role, path in _shortest_insertions(state).items()
        ]
        if state != START:
            transitions.append(Transition(costs.merge, state, merged=True))
        table[state] = [
            t._replace(cost=t.cost + costs.relabel * (t.state != input_role))
            for t in transitions
        ]
    return table


def _resolve_boundary_states(
    parts: DataFrame,
    role_tables: Mapping[str | None, TransitionTable],
    final_table: TransitionTable,
) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` state on its conversation's minimum-cost path.

    The last part has a null ``exit``.
    """

    @F.arrow_udf("array<struct<entry: string, exit: string, cost: long>>")
    def compute_part_costs(roles: pa.Array) -> pa.Array:
        cost_tables = [
            [
                (entry_state, exit_state, sum(t.cost for t in transitions))
                for entry_state in ROLE_TRANSITIONS
                for exit_state, transitions in find_min_cost_paths(
                    entry_state, map(role_tables.get, part)
                ).items()
            ]
            for part in roles.to_pylist()
        ]
        return pa.array(
            cost_tables,
            pa.list_(
                pa.struct(
                    {"entry": pa.string(), "exit": pa.string(), "cost": pa.int64()}
                )
            ),
        )

    def to_transition_table(cost_table: pa.Scalar) -> TransitionTable:
        edges = cost_table.as_py()
        return {
            state: [
                Transition(edge["cost"], edge["exit"])
                for edge in edges
                if edge["entry"] == state
            ]
            for state in ROLE_TRANSITIONS
        }

    def assign_states(conversation: pa.Table) -> pa.Table:
        conversation = conversation.sort_by("part")
        transitions = find_min_cost_paths(
            START, [*map(to_transition_table, conversation["crossings"]), final_table]
        )[FINAL]
        boundary_states = [t.state for t in transitions[:-2]]
        result = conversation.select(["conv_id", "part"]).append_column(
            "entry", pa.array([START, *boundary_states])
        )
        return result.append_column(
            "exit", pa.array([*boundary_states, None], pa.string())
        )

    schema = (
        parts.select("conv_id", "part")
        .schema.add("entry", "string")
        .add("exit", "string")
    )
    part_costs = parts.select(
        "conv_id", "part", compute_part_costs("roles").alias("crossings")
    )
    return part_costs.groupBy("conv_id").applyInArrow(assign_states, schema)


def _repair_part(
    part: dict,
    role_tables: Mapping[str | None, TransitionTable],
    final_table: TransitionTable,
) -> dict:
    roles = part["roles"]
    is_last = part["exit"] is None
    transitions = find_min_cost_paths(
        part["entry"], [*map(role_tables.get, roles), *[final_table] * is_last]
    )[part["exit"] or FINAL]
    text, spans = _render(
        transitions, part["texts"], is_open=part["entry"] != START, closes=is_last
    )
    return {
        "part": part["part"],
        "n_turns": len(roles),
        "n_merged": sum(t.merged for t in transitions),
        "n_relabelled": sum(t.state != role for t, role in zip(transitions, roles)),
        "n_inserted": sum(len(t.inserted) for t in transitions),
        "cost": sum(t.cost for t in transitions),
        "text": text,
        "assistant_spans": spans,
    }


def _render(
    transitions: Sequence[Transition], texts: Sequence[str], is_open: bool, closes: bool
) -> tuple[str, list[tuple]]:
    """Render a part as ChatML and return its text and assistant spans.

    A turn is closed only when the next one opens, since the next part may still merge into it.
    """
    rendered, spans = "", []

    def render_headers(roles: Iterable[str]) -> str:
        headers = "".join(f"{CLOSING}\n{OPENING}{role}\n" for role in roles)
        return headers if is_open or rendered else headers.removeprefix(f"{CLOSING}\n")

    for transition, text in zip(transitions, texts):
        rendered += (
            "\n\n"
            if transition.merged
            else render_headers([*transition.inserted, transition.state])
        )
        start = len(rendered)
        for delimiter in (OPENING, CLOSING):
            text = text.replace(delimiter, delimiter.replace("|", ""))
        rendered += text
        if transition.state == "assistant" and text:
            spans.append((start, len(rendered)))
    if closes:
        rendered += f"{render_headers(transitions[-1].inserted)}{CLOSING}\n"
    return rendered, spans


def query_chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML with a valid role sequence, repair counts and training spans."""
    spans = F.transform(
        "assistant_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return format_conversations(read_conversations(spark, data_dir)).withColumn(
        "assistant_spans", F.array_join(spans, ",")
    )
