"""Repairing and rendering conversations for training.

A well-formed conversation is an optional system turn, then user and assistant turns in alternation, the assistant
last.  Real ones break that rule.  A dynamic programme over the automaton of legal turns finds the cheapest repair:
merging a turn into the one before it, giving it another role, or inserting an empty turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.llm.texts import ROWS_AT_ONCE
from oplabel.sources.tables import table_path

SYSTEM, USER, ASSISTANT = ROLES = ("system", "user", "assistant")
START = "start"
#: The turns that may follow each state.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
TURN_FORMAT = "<|{role}|>\n{text}\n<|end|>\n"


class Step(NamedTuple):
    """How a turn joins what is there: merged, or after inserted empty turns."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False


def _steps() -> dict[tuple[str, str], Step]:
    """The cheapest way from each state to a turn of each role.  One inserted turn is the most that ever helps."""
    steps = {}
    for state in (START, *ROLES):
        for role in ROLES:
            ways = [Step(0.0)] if role in LEGAL[state] else []
            ways += [Step(INSERT, (between,)) for between in LEGAL[state] if role in LEGAL[between]]
            ways += [Step(MERGE, merged=True)] if state == role else []
            if ways:
                steps[state, role] = min(ways, key=lambda way: way.cost)
    return steps


STEPS = _steps()


def role_cost(given: str | None, role: str) -> float:
    """Relabelling a turn is dear; naming the role of a turn that has no known one is cheap."""
    return 0.0 if given == role else RELABEL if given in ROLES else NAME


class Repair(NamedTuple):
    cost: float
    turns: list[tuple[str, str]]
    edits: list[str]


def repair(turns: Sequence[tuple[str | None, str | None]]) -> Repair:
    """The cheapest legal conversation that keeps every (role, text) turn's text, in order; ties take the first role."""
    if not turns:
        return Repair(0.0, [], [])
    best = {START: 0.0}
    back: list[dict[str, str]] = []
    for given, _ in turns:
        reached: dict[str, float] = {}
        came: dict[str, str] = {}
        for state, cost in best.items():
            for role in ROLES:
                step = STEPS.get((state, role))
                total = cost + step.cost + role_cost(given, role) if step else math.inf
                if total < reached.get(role, math.inf):
                    reached[role], came[role] = total, state
        best = reached
        back.append(came)
    # The assistant has the last word: other ends need empty turns.
    closing = {ASSISTANT: (), USER: (ASSISTANT,), SYSTEM: (USER, ASSISTANT)}
    state = min(best, key=lambda role: best[role] + INSERT * len(closing[role]))
    cost, end = best[state] + INSERT * len(closing[state]), closing[state]
    path = [state]
    for came in reversed(back):
        path.append(came[path[-1]])
    path.reverse()
    out: list[tuple[str, list[str]]] = []
    edits = []
    for place, ((given, text), before, role) in enumerate(zip(turns, path, path[1:])):
        step = STEPS[before, role]
        out += [(inserted, []) for inserted in step.inserted]
        edits += [f"insert {inserted} before {place}" for inserted in step.inserted]
        if given != role:
            edits.append(f"relabel {place} as {role}")
        if step.merged:
            edits.append(f"merge {place}")
            out[-1][1].append(text or "")
        else:
            out.append((role, [text or ""]))
    out += [(inserted, []) for inserted in end]
    edits += [f"insert {inserted} at the end" for inserted in end]
    return Repair(cost, [(role, "\n".join(parts)) for role, parts in out], edits)


def markers(turn_format: str) -> list[str]:
    """What opens and closes the turns of a format."""
    parts = [part.strip() for role in ROLES for part in turn_format.format(role=role, text="\0").split("\0")]
    return sorted({part for part in parts if part})


def render(turns: Sequence[tuple[str, str]], turn_format: str = TURN_FORMAT) -> tuple[str, list[int]]:
    """The turns as one text, and which of them held a marker.  Such markers are broken up, so no text opens or closes a turn."""
    out, broken = [], []
    for place, (role, text) in enumerate(turns):
        plain = text
        for marker in markers(turn_format):
            plain = plain.replace(marker, f"{marker[0]} {marker[1:]}")
        if plain != text:
            broken.append(place)
        out.append(turn_format.format(role=role, text=plain))
    return "".join(out), broken


def format_conversations(conversations: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """One row per conversation of a (conv_id, turn, role, text) table: its repaired turns, their rendering, the edits.

    Turns are taken by number, those without one last, ties by role and text.  A turn that is there twice counts once.
    Null texts are empty, and unknown roles get one.  Each row without a ``conv_id`` is a conversation of its own.
    Other columns are ignored; an empty table gives no rows.  One conversation becomes one row, so it must fit a task.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    grouped = (
        conversations.select("conv_id", alone.alias("alone"), turn.alias("t"))
        .groupBy("conv_id", "alone").agg(F.sort_array(F.array_distinct(F.collect_list("t"))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))
    )
    message = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType([
        T.StructField("conv_id", conversations.schema["conv_id"].dataType), T.StructField("n_turns", T.LongType()),
        T.StructField("cost", T.DoubleType()), T.StructField("edits", T.ArrayType(T.StringType())),
        T.StructField("messages", T.ArrayType(message)), T.StructField("rendered", T.StringType()),
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = []
                for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                    fixed = repair([(t["role"], t["text"]) for t in row["turns"]])
                    rendered, broken = render(fixed.turns, turn_format)
                    edits = fixed.edits + [f"break up markers in message {place}" for place in broken]
                    rows.append({
                        "conv_id": row["conv_id"], "n_turns": len(row["turns"]), "cost": fixed.cost, "edits": edits,
                        "messages": [{"role": role, "text": text} for role, text in fixed.turns],
                        "rendered": rendered,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return grouped.mapInArrow(run, schema)


def training_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, repaired and rendered."""
    return format_conversations(spark.read.parquet(table_path(tables_dir, "conversations")))
