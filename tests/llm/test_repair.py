"""Conversation repair against all possible edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from skytiles.llm.repair import cheapest_edits, repair, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string"


def _all_repairs(turns, most_inserts):
    """Every sound result of up to that many inserts: (cost, initials, lines), for turns of (role, text, fault)."""
    def after(at, inserts, lines, cost, initials):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in lines)):
            yield cost, initials, "\n".join(f"{r}:{t}" for r, t in lines)
        if inserts < most_inserts:
            for role in ("user", "assistant"):
                yield from after(at, inserts + 1, [*lines, (role, "")], cost + 5, initials + "I")
        if at < len(turns):
            role, text, fault = turns[at]
            yield from after(at + 1, inserts, lines, cost + 2, initials + "D")
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                yield from after(at + 1, inserts, [*lines, (role, text)], cost + extra, initials + "K")
                for other in ("user", "assistant"):
                    yield from after(at + 1, inserts, [*lines, (other, text)], cost + extra + 1, initials + "R")
    return after(0, 0, [], 0, "")


def _faults(turns):
    seen = set()
    for role, text in turns:
        words = re.sub(r"[ \t-\r]+$", "", text)
        yield "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))


def test_reports_equal_all_possible_edits(spark):
    rng = random.Random(3)
    talks = {i: [(rng.choice(["system", "user", "user", "assistant", "assistant", " ", "tool"]), rng.choice(["a.", "b?", "c! \n", "d", "e", " ", "", "f.", "g."])) for _ in range(rng.randrange(6))] for i in range(150)}
    rows = [(i, t * 2, role, text) for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    df = spark.createDataFrame(rows[::-1], SCHEMA)
    found = {r.conv_id: r for r in repair_reports(repair(df, ids)).collect()}
    assert len(found) == len(talks)
    for i, turns in talks.items():
        faults = list(_faults(turns))
        cost, audit, text = min(_all_repairs([(r, t, f) for (r, t), f in zip(turns, faults)], 2))
        r = found[i]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        assert r.gaps == max(0, len(turns) - 1)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (2, None, "user", "Who?"), (None, 1, "user", "x" * 300_000 + "."), (None, 2, "assistant", "ok.")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA + ", fault string, copy int")
    edits = repair(df)
    found = {r.conv_id: r for r in repair_reports(edits).collect()}
    assert (found[1].audit, found[1].gaps, found[1].cost, found[1].blank, found[1].duplicate) == ("DKKD", 3, 4, 1, 1)
    assert (found[2].audit, found[2].gaps, found[2].repaired_sha256) == ("D", 0, hashlib.sha256(b"").hexdigest())
    assert found[None].audit == "KK"
    assert [(e.edit, e.role) for e in edits.where("conv_id = 1").collect()] == [("Delete", " "), ("Keep", "user"), ("Keep", "assistant"), ("Delete", "assistant")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_reports(repair(empty)).count() == 0
    (row,) = repair_reports(repair(empty, spark.createDataFrame([(5,)], "conv_id long"))).collect()
    assert (row.conv_id, row.gaps, row.cost, row.audit, row.repaired_sha256) == (5, 0, 0, "", hashlib.sha256(b"").hexdigest())


@pytest.mark.parametrize("codes", ["ua" * 20_000, "a" * 20_000, "Ux" * 10_000])
def test_long_conversations(codes):
    edits = cheapest_edits(codes)
    assert sum(e != "Insert" for e in edits) == len(codes)
