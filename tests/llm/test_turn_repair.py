"""Repair of conversations against trying all edits. All turns here are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from rakeweave.llm.turn_repair import apply_edits, cheapest_edits, joined_cell, repair_conversations, turn_cell


def all_repairs(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least (cost, audit) among every choice of edits with up to two insertions in each gap."""
    choices = []
    for role, fault in turns:
        extra = 3 * (fault == "truncated")
        own = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", role or "-"), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        choices.append(own)
    gap = [(3 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [gap]
    for own in choices:
        steps += [own, gap]
    tried = ([sum(c), "".join(a), "".join(r)] for c, a, r in (zip(*edits) for edits in itertools.product(*steps)))
    return min((cost, audit) for cost, audit, roles in tried if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    assert cheapest_edits([]) == (0, "")
    kinds = list(itertools.product(("s", "u", "a", "t", ""), ("", "truncated", "blank", "duplicate")))
    cases = [[kind] for kind in kinds] + [[rng.choice(kinds[:12]) for _ in range(2)] for _ in range(60)] + [[rng.choice(kinds) for _ in range(3)] for _ in range(12)]
    for turns in cases:
        assert cheapest_edits(turns) == all_repairs(turns), turns


def test_every_split_gives_the_same_cell():
    rng = random.Random(6)

    def cells(turns, lo, hi, known):
        if (lo, hi) not in known:
            halves = [joined_cell(cells(turns, lo, k, known), cells(turns, k, hi, known)) for k in range(lo + 1, hi)]
            assert all(cell == halves[0] for cell in halves)
            known[lo, hi] = halves[0] if halves else turn_cell(*turns[lo])
        return known[lo, hi]

    for _ in range(40):
        turns = [(rng.choice("suaat"), rng.choice(["", "", "truncated", "blank"])) for _ in range(9)]
        whole = cells(turns, 0, 9, {})
        assert cheapest_edits(turns) == min(whole[s] for s in ("", "ua", "sa") if s in whole)


def test_long_conversation():
    rng = random.Random(7)
    turns = [(rng.choice("uasx"), rng.choice(["", "truncated", "blank"])) for _ in range(20_000)]
    cost, audit = cheapest_edits(turns)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in apply_edits([(r, "") for r, _ in turns], audit)))
    assert sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in audit) + 3 * sum(
        fault == "truncated" and edit != "D" for (_, fault), edit in zip(turns, audit.replace("I", ""))
    ) == cost


def test_reports_on_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "assistant", " \n"), (2, 2, "assistant", "no mark"),
        (3, None, None, None), (4, None, "user", "Who?"), (4, 1, "narrator", "He left."), (None, 1, "assistant", "Lost."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string").repartition(3)
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    report = lambda i: (got[i].gaps, got[i].blank, got[i].duplicate, got[i].truncated, got[i].illegal, got[i].cost, got[i].audit)
    assert report(1) == (2, 0, 0, 0, 0, 0, "KKK")
    assert report(2) == (0, 1, 1, 1, 2, 11, "KDDK")
    assert [tuple(t) for t in got[2].repaired] == [("user", "One."), ("assistant", "no mark")]
    assert report(3) == (0, 1, 0, 0, 0, 4, "D") and got[3].repaired == []
    assert report(4) == (0, 0, 0, 0, 1, 3, "KR") and got[4].repaired[1].role == "assistant"
    assert report(None) == (0, 0, 0, 0, 0, 3, "IK") and got[None].repaired[0].role == "user"
    assert repair_conversations(table.limit(0)).count() == 0
