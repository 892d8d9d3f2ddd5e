"""Repair of conversations: the cheapest edits that give each one a sound order of turns.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn.  Turns can be kept, given another role, deleted or
put in; blank and repeated ones must go.  The choices form a lattice: a node is
a number of turns read and the role said last, an arc is an edit with its whole
cost.  An auction finds the cheapest way from every node to the end: a path grows
along arcs that its nodes' prices pay for, and where none is paid for, the last
node raises its price and leaves the path.  The prices end up as the costs still
to come, so every arc that they pay for exactly lies on a cheapest way, and the
first edits in the alphabet among those are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

DELETE, INSERT, KEEP, REROLE = "Delete", "Insert", "Keep", "Rerole"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a turn whose text breaks off costs unless it is deleted.
TRUNCATED_COST = 5
#: The role that must follow, by the initial of the role said last; "" is the start.
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_LAST = list(NEXT_ROLE)
_SPACE = r"\x20\x09-\x0D"
EDIT_SCHEMA = "edit string, turn long, role string, text string, fault string, old_role string, cost long"


def turn_edits(code: str, last: str) -> Iterator[tuple[str, int, str]]:
    """The edits of a turn after a role, each with its cost and the initial of the role then said last.

    A code is the initial of the turn's role, in upper case if its text breaks off, or x if the turn must go.
    """
    yield DELETE, COSTS[DELETE], last
    if code != "x":
        extra, role, expected = TRUNCATED_COST * code.isupper(), code.lower(), NEXT_ROLE[last][0]
        if role == expected or role == "s" and not last:
            yield KEEP, COSTS[KEEP] + extra, role
        yield REROLE, COSTS[REROLE] + extra, expected


@lru_cache(maxsize=None)
def _arcs(code: str) -> list[list[tuple[int, str, int, int]]]:
    """By the role said last: the arcs (cost, edit, turns read, role said last) before a turn; without a code, those at the end."""
    inserts = [[(COSTS[INSERT], INSERT, 0, _LAST.index(NEXT_ROLE[last][0]))] for last in _LAST]
    return [arcs + [(cost, edit, 1, _LAST.index(then)) for edit, cost, then in (turn_edits(code, last) if code else ())] for arcs, last in zip(inserts, _LAST)]


def cheapest_edits(codes: str) -> list[str]:
    """The cheapest edits that make the turns sound; of equally cheap ones, those first in the alphabet.

    Nodes are settled from the last turn to the first, and a path ends at the
    first settled node, so the work grows with the number of turns.
    """
    width, size = len(_LAST), len(codes)
    prices = [0] * (width * (size + 1))
    settled = bytearray(len(prices))
    ends = {width * size + _LAST.index(""), width * size + _LAST.index("a")}
    for node in ends:
        settled[node] = 1
    for at in range(size, -1, -1):
        arcs = _arcs(codes[at : at + 1])
        if at < size:  # no way from here costs less than the cheapest from the next turn
            prices[width * at : width * at + width] = [min(prices[width * at + width : width * at + 2 * width])] * width
        for origin in range(width * at, width * at + width):
            path = [origin]
            while not settled[path[-1]]:
                node = path[-1]
                offered, following = min((cost + prices[width * (at + read) + last], width * (at + read) + last) for cost, _, read, last in arcs[node % width])
                if prices[node] < offered:
                    prices[node] = offered
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(following)
            for node in path:
                settled[node] = 1
    edits, node = [], 0
    while node not in ends:
        at = node // width
        tight = [(edit, width * (at + read) + last) for cost, edit, read, last in _arcs(codes[at : at + 1])[node % width] if prices[node] == cost + prices[width * (at + read) + last]]
        edit, node = min(tight)
        edits.append(edit)
    return edits


_remembered = lru_cache(maxsize=1 << 14)(cheapest_edits)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit conversations whose rows come twice: first all codes of one, then its turns."""
    codes: list[str] = []
    edits: Iterator[str] = iter(())
    left, last = 0, ""
    for batch in batches:
        out: list[tuple] = []

        def insert(conv: object) -> None:
            nonlocal last
            role = NEXT_ROLE[last]
            out.append((conv, INSERT, None, role, "", None, None, COSTS[INSERT]))
            last = role[0]

        for conv, is_turn, code, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if code is None:
                out.append((conv, *[None] * 7))
                continue
            if not is_turn:
                codes.append(code)
                continue
            if codes:
                edits = iter((_remembered if len(codes) <= 32 else cheapest_edits)("".join(codes)))
                left, last = len(codes), ""
                codes.clear()
            while (edit := next(edits)) == INSERT:
                insert(conv)
            cost, then = next((cost, then) for name, cost, then in turn_edits(code, last) if name == edit)
            out.append((conv, edit, turn, NEXT_ROLE[last] if edit == REROLE else role, text, fault, role, cost))
            last = then
            left -= 1
            if not left:
                for _ in edits:
                    insert(conv)
        columns = zip(*out) if out else [()] * 8
        types = [batch.schema.types[0], pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64()]
        names = [batch.schema.names[0], "edit", "turn", "role", "text", "fault", "old_role", "cost"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def first_fault(text: Column, copy: Column) -> Column:
    """What is wrong with a turn: blank, duplicate or truncated, the first that holds; null if nothing."""
    return (
        F.when(~text.rlike(f"[^{_SPACE}]"), "blank")
        .when(copy > 1, "duplicate")
        .when(~text.rlike(rf"[.!?][{_SPACE}]*\z"), "truncated")
    )


def repair(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit, those of a conversation together and in order.

    A row holds the conversation's id, the edit, the turn's number, its role and
    text after the edit, its fault, its role before, and the cost.  Deleted turns
    are listed too.  Each row of `conversations` adds a row without an edit, so
    that conversations without turns appear.  Turns are ordered by number (nulls
    first), role and text; a null role or text counts as one space.

    One shuffle brings each conversation's turns together.  They are read in
    order, so a task holds a few bytes per turn of one conversation, not its texts.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("conv"),
        F.lit(True).alias("present"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), space).alias("role"),
        F.coalesce(F.col(text_col), space).alias("text"),
    )
    if conversations is not None:
        nothing = F.lit(None)
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("conv"), F.lit(False).alias("present"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), nothing.cast("string").alias("text")))
    copy = F.row_number().over(Window.partitionBy("conv", "present", "role", "text").orderBy("turn"))
    rows = rows.repartition("conv").withColumn("copy", copy).withColumn("fault", F.when(F.col("present"), first_fault(F.col("text"), F.col("copy"))))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = rows.withColumn("code", F.when(F.col("present"), code))
    passes = F.when(F.col("present"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    # the first of a turn's two rows only takes part in the sort by its role and text
    twice = rows.withColumn("is_turn", F.explode(passes)).sortWithinPartitions("conv", "is_turn", "turn", "role", "text", "copy")
    read = twice.select(F.col("conv").alias(id_col), "is_turn", "code", "turn", *(F.when(F.col("is_turn"), F.col(c)).alias(c) for c in ("role", "text")), "fault")
    head = f"`{id_col}` {turns.schema[id_col].dataType.simpleString()}"
    return read.mapInArrow(_edited, f"{head}, {EDIT_SCHEMA}")


class _Report:
    """What the edits of one conversation add up to."""

    def __init__(self, conv: object) -> None:
        self.conv, self.audit, self.digest = conv, [], hashlib.sha256()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.illegal, self.last_role, self.cost, self.lines = 0, None, 0, 0

    def add(self, edit: str, turn: int | None, role: str, text: str, fault: str | None, old_role: str | None, cost: int) -> None:
        self.audit.append(edit[0])
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            initial = old_role[:1]
            self.illegal += self.last_role is not None and self.last_role + initial not in ("su", "ua", "au")
            self.last_role = initial
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
        if edit != DELETE:
            self.digest.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
            self.lines += 1

    def values(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from its edits, which must come in the order that `repair` gives them.

    gaps counts missing turn numbers, illegal the neighbouring turns whose roles
    don't follow each other, both before the repair; audit holds the edits'
    initials, and repaired_sha256 the digest of the repaired lines `role:text`.
    """
    head = edits.schema[0]
    names = [head.name, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv, edit, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv != report.conv:
                    done += [report.values()] if report else []
                    report = _Report(conv)
                if edit is not None:
                    report.add(edit, *rest)
            if done:
                yield _batch(done)
        if report:
            yield _batch([report.values()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [to_arrow_type(head.dataType), *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return edits.mapInArrow(run, f"`{head.name}` {head.dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
