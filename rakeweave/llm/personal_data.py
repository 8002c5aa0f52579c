"""Finding personal data by anchor expansion.

An Aho-Corasick automaton finds the characters and cues that personal data can't do without: the
at-sign, the plus sign, digits, ``://`` and the names of identifiers. Parsers for each kind then
read outwards from the anchor and check what they find. Text without anchors, which is nearly
all text, is passed over once.

Every kind is read from left to right without overlaps; a candidate that fails its check is
dropped as a whole.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "login", "account")  # the order of spans that start together
BASE_KINDS = KINDS[:4]
SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, spans array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]{1,256}:[^\s/@]{1,256}@")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_ACCOUNT_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")  # in any letter case
_ACCOUNT_REACH = 64  # characters after a cue in which a number may begin


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *"0123456789"):
        automaton.add_word(cue, "0" if cue.isdigit() else cue)
    for cue in _ACCOUNT_CUES:
        for letters in itertools.product(*zip(cue, cue.upper())):
            automaton.add_word("".join(letters), "account")
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    doubled[1::2] = [d * 2 - 9 * (d > 4) for d in doubled[1::2]]
    return sum(doubled) % 10 == 0


def _valid_account(number: str) -> bool:
    number = number.replace(" ", "")
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, kind's place in ``KINDS``, end), in order; ends are exclusive."""
    found = []
    email_from = ip_from = card_from = phone_from = login_from = account_from = 0
    for last, cue in _anchors().iter(text):
        if cue == "0":
            if last >= card_from and (m := _CARD.match(text, last)):
                card_from = m.end()
                digits = re.sub("[^0-9]", "", m[0])
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((last, 2, m.end()))
            if last >= ip_from:
                if m := _IP.match(text, last):
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
                        found.append((last, 1, m.end()))
                ip_from = (m or _DIGITS.match(text, last)).end()
        elif cue == "@":
            start = last
            while start > email_from and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                found.append((start, 0, m.end()))
                email_from = m.end()
            else:
                email_from = max(email_from, last + 1)
        elif cue == "+":
            if last >= phone_from and (m := _PHONE.match(text, last)):
                phone_from = m.end()
                if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                    found.append((last, 3, m.end()))
        elif cue == "://":
            if last - 2 >= login_from and (m := _LOGIN.match(text, last - 2)):
                login_from = m.end()
                found.append((last + 1, 4, m.end() - 1))
        else:
            after = last + 1
            for start in (after, *(m.start() for m in _ACCOUNT_START.finditer(text, after, after + _ACCOUNT_REACH))):
                if start >= account_from and (m := _ACCOUNT.match(text, start)) and _valid_account(m[0]):
                    account_from = m.end()
                    found.append((start, 5, m.end()))
    return sorted(found)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        spans = [find_personal_data(text.as_py() or "") for text in batch.column(1)]
        counts = [pa.array([sum(k == n for _, k, _ in own) for own in spans], pa.int64()) for n in range(4)]
        lists = pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for own in spans], pa.list_(kind))
        yield pa.RecordBatch.from_arrays([batch.column(0), *counts, lists], ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "spans"])


def locate_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each text holds e-mail addresses, IP addresses, card, phone and account numbers, and logins.

    Returns ``doc_id``, the number of spans of the four base kinds, and ``spans`` (kind, start, end
    in characters, end exclusive) by start and then in the order of ``KINDS``. Null text is
    empty. Repeated rows are each searched; other columns are left out.
    """
    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(_find, SCHEMA)
