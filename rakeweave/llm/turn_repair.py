"""Repair of the turn structure of conversations by weighted interval parsing.

A legal conversation is empty, or has an optional system turn and then user and assistant turns in
strict alternation, ending with the assistant. The cheapest edits that make a conversation legal
come from a grammar in Chomsky normal form. Its symbols describe every stretch of a legal
conversation by the roles it begins and ends with (or as ``GONE`` when nothing of it stays), and a
binary rule joins two stretches whose touching roles may follow each other. A cell holds, for one
span of turns and each symbol, the least (cost, audit), where the audit is the edits' initials.

Cells are combined bottom-up by span length. Because the symbols describe every stretch, a legal
conversation can be cut at any turn into two of them, so all ways to split a span give the same cell
and one is enough: the table has as many cells as twice the turns, not their square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
ROLES = {"u": "user", "a": "assistant"}  # what a turn may be given or inserted as
FOLLOWS = frozenset(("su", "ua", "au"))
GONE = ""
COMPLETE = (GONE, "ua", "sa")

_INK = re.compile(r"[^\x20\x09-\x0D]")
_SPACE = " \t\n\v\f\r"
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"

Cell = dict[str, tuple[int, str]]  # symbol (its first and last role) to the least cost and audit


def _offer(cell: Cell, symbol: str, cost: int, audit: str) -> bool:
    """Put an entry into a cell if it is better than what is there."""
    if symbol in cell and cell[symbol] <= (cost, audit):
        return False
    cell[symbol] = cost, audit
    return True


@lru_cache(maxsize=None)
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, given its role's initial and its fault, closed under insertions at both ends."""
    cell: Cell = {GONE: (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for to in ROLES:
            _offer(cell, to + to, REROLE + extra, "R")
        if role in ("s", *ROLES):
            _offer(cell, role + role, KEEP + extra, "K")
    changed = True
    while changed:
        changed = False
        for symbol, (cost, audit) in list(cell.items()):
            for new in ROLES:
                if symbol == GONE or new + symbol[0] in FOLLOWS:
                    changed |= _offer(cell, new + (symbol or new)[-1], cost + INSERT, "I" + audit)
                if symbol == GONE or symbol[-1] + new in FOLLOWS:
                    changed |= _offer(cell, (symbol or new)[0] + new, cost + INSERT, audit + "I")
    return cell


def joined_cell(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together.

    Equally cheap audits of one span are never prefixes of each other, as a longer one has more
    insertions. So the least audit of the whole is made of the least audits of its parts.
    """
    cell: Cell = {}
    for a, (cost, audit) in left.items():
        for b, (more, rest) in right.items():
            if GONE in (a, b):
                symbol = a or b
            elif a[1] + b[0] in FOLLOWS:
                symbol = a[0] + b[1]
            else:
                continue
            if symbol not in cell or cost + more <= cell[symbol][0]:
                _offer(cell, symbol, cost + more, audit + rest)
    return cell


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """The least cost, and the first audit in ASCII order at that cost, for (role initial, fault) of every turn."""
    cells = [turn_cell(role, fault) for role, fault in turns]
    while len(cells) > 1:  # spans of 1, 2, 4 and more turns
        pairs = [joined_cell(*cells[k : k + 2]) for k in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return min((cells[0][s] for s in COMPLETE if s in cells[0]), default=(0, "")) if cells else (0, "")


_cached_edits = lru_cache(maxsize=1 << 14)(cheapest_edits)


def apply_edits(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that are left when the edits of an audit are made."""
    out, rows = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit in "IR":
            role = ROLES["a" if out and out[-1][0][0] == "u" else "u"]
        if edit != "D":
            out.append((role, text))
    return out


def turn_faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of every turn: blank, duplicate, truncated or none."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in turns:
        if not _INK.search(turn[1]):
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if turn[1].rstrip(_SPACE)[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _report(turns: list[dict]) -> dict:
    numbers = {t["turn"] for t in turns} - {None}
    said = [(t["role"], t["text"]) for t in turns]
    faults, initials = turn_faults(said), [role[:1] for role, _ in said]
    parse = _cached_edits if len(said) <= 16 else cheapest_edits
    cost, audit = parse(tuple(zip(initials, faults)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)],
    }


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, the cheapest repair, and the repaired turns.

    Turns are taken by number, those without one first, equal numbers by role and text. Keeping a turn
    costs 0, giving it the role user or assistant 3, deleting it 4, inserting an empty turn 3, and a
    truncated turn that stays 3 more. Blank turns and repeats of an earlier turn must go. Among equally
    cheap repairs the one whose ``audit`` (initials of Keep, Rerole, Delete, Insert) comes first wins.

    Returns the id, ``gaps`` (numbers missing in the sequence), the counts of turns that are ``blank``,
    ``duplicate`` or ``truncated`` (no closing mark), ``illegal`` (neighbours whose roles can't follow each
    other), ``cost``, ``audit`` and ``repaired``. A null role or text counts as one space. Roles are told by
    their first letter; any but s, u and a, or an empty role, can't be kept. Rows without an id form one
    conversation. An empty table gives no rows. A conversation must fit in a row, as a document must.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    whole = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = pa.schema([
        *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = pa.RecordBatch.from_pylist([_report(row) for row in batch.column(1).to_pylist()], schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *reports.columns], [id_col, *schema.names])

    id_type = whole.schema[id_col].dataType.simpleString()
    return whole.mapInArrow(repair, f"`{id_col}` {id_type}, {_REPORT}")
