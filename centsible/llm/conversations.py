"""Repair of chat transcripts: the cheapest edits that make user and assistant take turns.

Every turn becomes one sign for its role and fault, so a conversation is a word. Words are
read from their ends. Two endings share a node of the automaton if, from each state
of the grammar, they cost the same to repair (but for a constant) and their best edits sort the same
way; then any turn put before them is best repaired in the same way too. The costs and edits of
a node are worked out once for all conversations, and so few nodes exist that the
whole automaton (some hundred) is built before the first conversation is read.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centsible.llm.staging import stage

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# Signs of turns: the role's initial (o for others), in upper case if the text is cut off; d for turns that must go.
SIGNS = "suaoSUAOd"
# States of the grammar (s?(ua)+)?: nothing yet, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
FINAL = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # what the end of a conversation still needs


class Node(NamedTuple):
    """An ending of conversations, seen from each state of the grammar."""

    costs: tuple[int, ...]  # of repairing it, above the cheapest state's
    ranks: tuple[int, ...]  # order of its best edits
    added: int  # what it costs more than the ending one turn shorter, at the cheapest
    edits: tuple[str, ...]  # edits up to and with its first turn
    after: tuple[int, ...]  # and the state that they lead to


def _node(best: list[tuple[int, str, int, int]]) -> Node:
    low = min(cost for cost, *_ in best)
    order = sorted({(edits, rank) for _, edits, rank, _ in best})
    return Node(
        tuple(cost - low for cost, *_ in best),
        tuple(order.index((edits, rank)) for _, edits, rank, _ in best),
        low,
        tuple(edits for _, edits, *_ in best),
        tuple(after for *_, after in best),
    )


def choices(sign: str, state: int) -> Iterator[tuple[int, str, int]]:
    """Edits of a turn in a state, inserted turns before it included: cost, edits and next state."""
    for inserted in range(3):  # more would come back to a state already seen
        cost, edits = INSERT * inserted, "I" * inserted
        yield cost + DELETE, edits + "D", state
        if sign != "d":
            cost += TRUNCATED * sign.isupper()
            yield cost + REROLE, edits + "R", NEXT[state]
            role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(sign.lower())
            if role == NEXT[state] or (role == SYSTEM and state == START):
                yield cost + KEEP, edits + "K", role
        state = NEXT[state]


@functools.cache
def automaton() -> tuple[list[Node], list[list[int]]]:
    """All nodes, node 0 being the end of a conversation, and for each the nodes that one more turn in front leads to."""
    nodes = [_node([(INSERT * len(FINAL[q]), FINAL[q], 0, q) for q in range(4)])]
    known = {(nodes[0].costs, nodes[0].ranks, nodes[0].added, nodes[0].edits, nodes[0].after): 0}
    before: list[list[int]] = []
    while len(before) < len(nodes):
        rest = nodes[len(before)]
        row = []
        for sign in SIGNS:
            best = []
            for state in range(4):
                found = min((cost + rest.costs[after], edits, rest.ranks[after], after) for cost, edits, after in choices(sign, state))
                best.append(found)
            node = _node(best)
            if node not in known:
                known[node] = len(nodes)
                nodes.append(node)
            row.append(known[node])
        before.append(row)
    return nodes, before


def best_edits(signs: str) -> tuple[int, str]:
    """Cost of the cheapest repair of a conversation and its edits, the first in ASCII order among equals.

    Edits: K keep, R give another role, D delete, I insert a turn. Takes a few bytes a turn.
    """
    nodes, before = automaton()
    path, cost = array("i", [0]), nodes[0].added
    for sign in reversed(signs):
        path.append(before[path[-1]][SIGNS.index(sign)])
        cost += nodes[path[-1]].added
    state, edits = START, []
    for place in reversed(path):
        edits.append(nodes[place].edits[state])
        state = nodes[place].after[state]
    return cost + nodes[path[-1]].costs[START], "".join(edits)


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role, text, fault, sign, illegal and new_turn of every row.

    fault is the first that holds: blank (only white space), duplicate (role and text seen earlier in the
    conversation) or truncated (the last sign that isn't white space is none of ``.!?``);
    otherwise null. illegal: the initials of the row before and this one are not su, ua or au.
    new_turn: the number in ``turn`` differs from the row's before.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    own = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("position", F.row_number().over(own).cast("long"))
    initial = F.substring("role", 1, 1)
    in_order = Window.partitionBy("conv_id").orderBy("position")
    # All windows need the rows of a conversation together, so they share one exchange.
    rows = rows.withColumns(
        {
            "illegal": ~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au"),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
            "copy": F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")),
        }
    )
    shown = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(shown == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    return rows.withColumn("fault", fault).withColumn("sign", sign).drop("copy")


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_plans(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and edits (``audit``) of its repair; ``rows`` from with_faults."""
    counts = {c: F.count_if(F.col("fault") == c) for c in ("blank", "duplicate", "truncated")} | {
        "illegal": F.count_if("illegal"),
        "turns": F.count_if("new_turn"),
    }
    # Blocks of turns first, so that no list of single turns grows with the conversation.
    blocks = rows.groupBy("conv_id", F.floor(F.col("position") / 4096).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "sign"))).alias("signs"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        *[count.alias(name) for name, count in counts.items()],
    )
    blocks = blocks.withColumn("signs", F.array_join("signs.sign", ""))
    whole = blocks.groupBy("conv_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "signs")))["signs"], "").alias("signs"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in counts if name != "turns"],
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = functools.lru_cache(10_000)(best_edits)
        for batch in batches:
            found = [known(signs) for signs in batch["signs"].to_pylist()]
            added = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string())]
            names = [c.split()[0] for c in PLAN.split(", ")]
            yield pa.record_batch([*[batch[c] for c in names[:-2]], *added], names=names)

    return whole.select(F.col("conv_id").cast("long"), "gaps", "blank", "duplicate", "truncated", "illegal", "signs").mapInArrow(plan, PLAN)


def _planned_rows(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan (position 0) and then its turns in order, one conversation after the other."""
    turns = rows.select(F.col("conv_id").cast("long"), "position", "role", "text")
    together = plans.withColumn("position", F.lit(0).cast("long")).unionByName(turns, allowMissingColumns=True)
    return together.repartition("conv_id").sortWithinPartitions("conv_id", "position")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, tuple[str, str, str] | None]]:
    """Follow the plans through a stream of planned rows: (plan, None) first, then (None, (edit, role, text)) for each turn that stays."""
    edits, at, state = "", 0, START

    def insert() -> Iterator[tuple[None, tuple[str, str, str]]]:
        nonlocal at, state
        while edits[at : at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield None, ("I", ROLE[state], "")

    for whole in batches:
        for start in range(0, len(whole), 1000):
            for row in whole.slice(start, 1000).to_pylist():
                if row["position"] == 0:
                    yield from insert()  # turns that the conversation before lacks at its end
                    edits, at, state = row["audit"], 0, START
                    yield row, None
                    continue
                yield from insert()
                edit, at = edits[at], at + 1
                if edit == "D":
                    continue
                state = SYSTEM if edit == "K" and row["role"][:1] == "s" else NEXT[state]
                yield None, (edit, row["role"] if edit == "K" else ROLE[state], row["text"])
    yield from insert()


TURNS = "conv_id long, turn long, role string, text string, edit string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The conversations after the cheapest repair: conv_id, turn (from 0, without gaps), role, text, edit.

    Turns are taken in the order of ``turn`` (nulls first; ties by role, then text). A repaired
    conversation is empty, or an optional turn of the system and then pairs of user and
    assistant. Keeping a turn costs nothing, giving it the role user or assistant 1,
    deleting it 2, an inserted turn without text 5, and a truncated turn that stays 5 more.
    Blank and repeated turns must go. ``edit`` is K, R or I.

    A null role or text is one space; a null conv_id is a conversation of its own. An
    empty table gives no rows. A conversation is read in one stream by one task, in
    constant memory but for its edits (a byte a turn), however long it is.
    """
    rows = stage(with_faults(turns), "conversation-faults")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, out, conv_id, turn = [c.split()[0] for c in TURNS.split(", ")], [], None, 0
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        pack = lambda: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
        for plan, kept in _repaired(batches):
            if plan:
                conv_id, turn = plan["conv_id"], 0
                continue
            edit, role, text = kept
            out.append((conv_id, turn, role, text, edit))
            turn += 1
            if len(out) == 1000:
                yield pack()
                out = []
        if out:
            yield pack()

    return _planned_rows(rows, repair_plans(rows)).mapInArrow(write, TURNS)


REPORT = PLAN + ", repaired_sha256 string"


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how its repair looks.

    Returns conv_id, gaps (turn numbers missing between the lowest and the highest), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each other),
    cost and audit (the edits in order) of the repair, and repaired_sha256 of the repaired turns as
    ``role:text``, joined by newlines. Odd rows are treated as in :func:`repair_conversations`.
    """
    rows = stage(with_faults(turns), "conversation-faults")

    def pack(out: list[dict]) -> pa.RecordBatch:
        columns = [c.split() for c in REPORT.split(", ")]
        arrays = [pa.array([r[name] for r in out], pa.int64() if kind == "long" else pa.string()) for name, kind in columns]
        return pa.record_batch(arrays, names=[name for name, _ in columns])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        digest, lines = hashlib.sha256(), 0
        for plan, kept in _repaired(batches):
            if kept:
                digest.update(f"{chr(10) if lines else ''}{kept[1]}:{kept[2]}".encode())
                lines += 1
                continue
            if out:
                out[-1]["repaired_sha256"] = digest.hexdigest()
            if len(out) == 1000:
                yield pack(out)
                out = []
            out.append(plan)
            digest, lines = hashlib.sha256(), 0
        if out:
            out[-1]["repaired_sha256"] = digest.hexdigest()
            yield pack(out)

    return _planned_rows(rows, repair_plans(rows)).mapInArrow(report, REPORT)
