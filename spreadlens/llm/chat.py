"""Chat formatting with minimum-cost repair of the order of roles.

A legal conversation is an optional system turn followed by user and
assistant turns in alternation.  For each turn, the repair may keep its role,
give it another one, merge it into the turn before, or insert an empty turn
ahead of it.  Each has a cost, and dynamic programming over the automaton of
legal turns finds the cheapest repair of the whole conversation.

Costs of consecutive stretches add up, so a long conversation is cut into
blocks of ``BLOCK`` turns.  The first pass finds the cost of every way through
a block, the second picks the states between blocks, the third repairs each
block by itself.  No task holds more than a block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.functions.numbering import with_global_position

BLOCK = 512
#: Roles that may follow each state; a state is the role of the last turn.
LEGAL = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(LEGAL)
MERGE, INSERT, RELABEL = 1.0, 1.5, 2.0
NEVER = float("inf")


@lru_cache(maxsize=1024)
def steps(role: str | None) -> dict[tuple[str, str], tuple[float, str, tuple[str, ...]]]:
    """Cheapest ``cost, action, inserted roles`` of a turn from one state to another."""
    found: dict = {}

    def offer(start: str, end: str, cost: float, action: str, inserted: tuple[str, ...] = ()) -> None:
        found[start, end] = min(found.get((start, end), (NEVER, "", ())), (cost, action, inserted))

    for start in STATES:
        if start == role:
            offer(start, start, MERGE, "merge")
        for end in LEGAL[start]:
            offer(start, end, 0.0 if end == role else RELABEL, "keep" if end == role else "relabel")
            for after in LEGAL[end]:
                if after == role:
                    offer(start, after, INSERT, "keep", (end,))
    return found


def forward(roles: list[str | None], costs: dict[str, float]) -> tuple[dict[str, float], list[dict]]:
    """Cheapest cost of each state after the turns, and the state before each
    turn on the way there.  Ties go to the state listed first."""
    trail = []
    for role in roles:
        reached, before = dict.fromkeys(STATES, NEVER), {}
        for (start, end), (cost, _, _) in steps(role).items():
            if costs[start] + cost < reached[end]:
                reached[end], before[end] = costs[start] + cost, start
        costs = reached
        trail.append(before)
    return costs, trail


def repair(roles: list[str | None], entry: str, leave: str) -> list[tuple[str, str, tuple[str, ...]]]:
    """``role, action, inserted roles`` of each turn on the cheapest way from
    state ``entry`` to state ``leave``."""
    _, trail = forward(roles, {s: 0.0 if s == entry else NEVER for s in STATES})
    plan, state = [], leave
    for role, before in zip(reversed(roles), reversed(trail)):
        _, action, inserted = steps(role)[before[state], state]
        plan.append((state, action, inserted))
        state = before[state]
    return plan[::-1]


def ways(blocks: list[list[float]]) -> list[tuple[str, str]]:
    """States at the start and end of each block on the cheapest way through
    all, given each block's costs from every state to every state."""
    costs, trail = [0.0 if s == "start" else NEVER for s in STATES], []
    for block in blocks:
        options = [[costs[i] + block[i * len(STATES) + j] for i in range(len(STATES))] for j in range(len(STATES))]
        trail.append([o.index(min(o)) for o in options])
        costs = [min(o) for o in options]
    found, end = [], costs.index(min(costs))
    for before in reversed(trail):
        found.append((STATES[before[end]], STATES[end]))
        end = before[end]
    return found[::-1]


def opening(role: str) -> str:
    return f"<|{role}|>\n"


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``<id_col>, position, role, action, inserted, rendered`` for every turn.

    ``rendered`` is the turn's part of the conversation's text; the parts of a
    conversation in order of ``position`` make up the whole, which is never
    held in one row.  Inserted turns are part of the turn they precede.  Roles
    are compared in lower case; null and unknown ones are relabelled.  Null
    texts are empty.  Turns without a number come last, and turns with equal
    numbers are ordered by role and text, repeated rows included.
    """
    named = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.lower(F.trim(role_col)).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_global_position(named, [F.col("conv"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")], "position")
    rows = rows.withColumn("block", F.floor(F.col("position") / BLOCK))
    in_order = lambda *names: F.sort_array(F.collect_list(F.struct("position", *names))).alias("turns")

    def cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["costs"] = [[reached for entry in STATES for reached in forward(
                list(roles), {s: 0.0 if s == entry else NEVER for s in STATES})[0].values()] for roles in batch.pop("roles")]
            yield batch

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["ways"] = [[{"entry": a, "leave": b} for a, b in ways(list(costs))] for costs in batch.pop("costs")]
            yield batch

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for conv, entry, leave, block in zip(batch["conv"], batch["entry"], batch["leave"], batch["turns"]):
                for turn, (role, action, inserted) in zip(block, repair([t["role"] for t in block], entry, leave)):
                    empty = "".join("\n" + opening(r) for r in inserted)
                    text = ("\n" if action == "merge" else empty + "\n" + opening(role)) + turn["text"]
                    done.append((conv, turn["position"], role, action, list(inserted), text))
            yield pd.DataFrame(done, columns=["conv", "position", "role", "action", "inserted", "rendered"])

    conv = named.schema["conv"].dataType.simpleString()
    blocks = (rows.groupBy("conv", "block").agg(in_order("role"))
              .select("conv", "block", F.col("turns.role").alias("roles"))
              .mapInPandas(cost, f"conv {conv}, block long, costs array<double>"))
    chosen = (blocks.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("all"))
              .select("conv", F.col("all.block").alias("blocks"), F.col("all.costs").alias("costs"))
              .mapInPandas(choose, f"conv {conv}, blocks array<long>, ways array<struct<entry string, leave string>>")
              .select("conv", F.inline(F.arrays_zip("blocks", "ways")))
              .select("conv", F.col("blocks").alias("block"), "ways.entry", "ways.leave"))
    texts = rows.groupBy("conv", "block").agg(in_order("role", "text"))
    return (texts.join(chosen, texts["conv"].eqNullSafe(chosen["conv"]) & (texts["block"] == chosen["block"]))
            .select(texts["conv"], "entry", "leave", "turns")
            .mapInPandas(render, f"conv {conv}, position long, role string, action string, inserted array<string>, rendered string")
            .withColumnRenamed("conv", id_col))
