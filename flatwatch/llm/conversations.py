"""Repair the structure of chat transcripts at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept, given another role or
deleted, and empty turns can be inserted.  The states of a repair form a
lattice: how many turns are dealt with, and which role came last.  Its cheapest
paths are found by Dijkstra's method from both ends at once.  The two searches
stop when no path that is still open can be as cheap as the best one found, so
every crossing of equal cost is known; among these paths the one whose edits
spell the least word wins.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: State after a role's initial: 0 is the start, then s, u and a.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role that an edited turn gets in each state.
WANTED = "uuau"
ENDS = (0, 3)
SPACE = " \t\n\v\f\r"

REPAIR = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired array<struct<role: string, text: string>>")


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    """Each turn's first fault: no text, seen before in this conversation, or cut off before the end of a sentence."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        out.append(BLANK if not text else DUPLICATE if turn in seen else None if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return out


class Lattice:
    """Edits between states (turns dealt with * 4 + role state)."""

    def __init__(self, initials: list[str], faults: list[str | None]):
        self.initials, self.faults, self.last = initials, faults, len(initials) * 4

    def _edits(self, i: int, state: int) -> Iterator[tuple[str, int, int]]:
        """Edits of turn i in a state: letter, cost, next state."""
        fault = self.faults[i]
        yield DELETE, DELETE_COST, state
        if fault in (BLANK, DUPLICATE):
            return
        extra = TRUNCATED_COST if fault else 0
        kept = NEXT.get((state, self.initials[i]))
        if kept:
            yield KEEP, extra, kept
        yield REROLE, REROLE_COST + extra, NEXT[state, WANTED[state]]

    def ahead(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits that lead on from a node, in the order of their letters: letter, cost, next node."""
        i, state = divmod(node, 4)
        insert = INSERT, INSERT_COST, node - state + NEXT[state, WANTED[state]]
        if node >= self.last:
            yield insert
            return
        for edit, cost, after in self._edits(i, state):
            if edit != DELETE and insert:
                yield insert
                insert = None
            yield edit, cost, node - state + 4 + after
        if insert:
            yield insert

    def back(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits that lead to a node: letter, cost, node before."""
        i, state = divmod(node, 4)
        for before in range(4):
            if NEXT[before, WANTED[before]] == state:
                yield INSERT, INSERT_COST, node - state + before
            if i:
                for edit, cost, after in self._edits(i - 1, before):
                    if after == state:
                        yield edit, cost, node - state - 4 + before


def cheapest_edits(lattice: Lattice) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, of equals the one whose letters come first."""
    ends = [lattice.last + state for state in ENDS]
    from_start, to_end = {0: 0}, dict.fromkeys(ends, 0)
    # Keeping a turn is free, so equal costs are settled in the order of the search's direction.
    forward, reverse = [(0, 0)], [(0, -end) for end in ends]
    heapq.heapify(reverse)
    order, done_ahead, done_back = [], set(), set()
    best = 0 if 0 in to_end else inf
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        if forward[0][0] <= reverse[0][0]:
            cost, node = heapq.heappop(forward)
            if node in done_ahead:
                continue
            done_ahead.add(node)
            order.append(node)
            edits, own, other, heap, sign = lattice.ahead(node), from_start, to_end, forward, 1
        else:
            cost, node = heapq.heappop(reverse)
            node = -node
            if node in done_back:
                continue
            done_back.add(node)
            edits, own, other, heap, sign = lattice.back(node), to_end, from_start, reverse, -1
        for _, price, there in edits:
            if cost + price < own.get(there, inf):
                own[there] = cost + price
                heapq.heappush(heap, (cost + price, sign * there))
                best = min(best, cost + price + other.get(there, inf))

    def crosses(spent: int, there: int) -> bool:
        return (there in done_back or there in ends) and spent + to_end[there] == best

    # Nodes of the forward search from which an equally cheap crossing is reached.
    leads = set()
    for node in reversed(order):
        if crosses(from_start[node], node) or any(
                crosses(from_start[node] + price, there) or there in leads and from_start[node] + price == from_start[there]
                for _, price, there in lattice.ahead(node)):
            leads.add(node)
    node, spent, letters = 0, 0, []
    while node not in ends or spent < best:
        letter, spent, node = next(
            (letter, spent + price, there) for letter, price, there in lattice.ahead(node)
            if crosses(spent + price, there) or there in leads and spent + price == from_start[there])
        letters.append(letter)
    return best, "".join(letters)


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The conversation after its edits."""
    out, state, left = [], 0, iter(turns)
    for letter in letters:
        role, text = next(left) if letter != INSERT else ("", "")
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[WANTED[state]]
        out.append((role, text))
        state = NEXT[state, role[0]]
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, cheapest repair and repaired turns of one conversation in order; ``numbers`` are its turns' numbers."""
    faults, initials = faults_of(turns), [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, letters = cheapest_edits(Lattice(initials, faults))
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            "cost": cost, "audit": letters,
            "repaired": [{"role": r, "text": t} for r, t in apply_edits(turns, letters)]}


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): faults, edits and the repaired turns.

    gaps counts numbers missing between the first and last turn; blank,
    duplicate and truncated count turns by their first fault; illegal counts
    neighbours in a wrong order.  audit has a letter per edit: D deletes a
    turn, I inserts one, K keeps one and R changes its role.  Conversations in
    ``ids`` (conv_id) without turns get zeros and no edits.  Turns are taken by
    number, nulls first, then by role and text; a null role or text counts as a space.

    Rows are shuffled once, by conversation, and read in order, so a task holds one
    conversation at a time; since its repaired turns make one row, it has to fit in memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.lit(True).alias("there"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    if ids is not None:
        rows = rows.union(ids.select("conv_id", F.lit(False), F.lit(None), F.lit(None), F.lit(None)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for conv_id, own in groupby(read(batches), key=lambda row: row[0]):
            own = [row[2:] for row in own if row[1]]
            out.append({"conv_id": conv_id, **repair([n for n, _, _ in own], [(r, t) for _, r, t in own])})
            held += sum(len(t) for _, _, t in own)
            if len(out) == 1000 or held > 1 << 22:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    number, turn = pa.int64(), pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([
        ("conv_id", ID_TYPES.get(kind, pa.string())), ("gaps", number), (BLANK, number), (DUPLICATE, number),
        (TRUNCATED, number), ("illegal", number), ("cost", number), ("audit", pa.string()), ("repaired", pa.list_(turn))])
    if kind not in ID_TYPES:
        rows, kind = rows.withColumn("conv_id", F.col("conv_id").cast("string")), "string"
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kind}, {REPAIR}")


ID_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """``repaired`` with a checksum of the ``role:text`` lines in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select(*[c for c in repaired.columns if c != "repaired"],
                           F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
