"""Ranked search against scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rakeweave.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_ranking(docs: dict, items: dict, k: int) -> set:
    bags = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs.items()}
    bags = {i: bag for i, bag in bags.items() if bag}
    total, holders = sum(sum(b.values()) for b in bags.values()), Counter(t for b in bags.values() for t in b)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, bag in bags.items():
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            terms = set(TERM.findall((text or "").translate(LOWER))) & bag.keys()
            weight = lambda t: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms), doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return out


@pytest.mark.parametrize("block_terms", [1 << 20, 20])
def test_equals_plain_scoring(spark, monkeypatch, block_terms):
    monkeypatch.setattr("rakeweave.llm.ranked_search.BLOCK_TERMS", block_terms)
    monkeypatch.setattr("rakeweave.llm.ranked_search.CLASS_ROWS", 7)
    rng = random.Random(9)
    words = ["The", "cat", "Éa", "éa", "été7", "x9", "of", "ab", "Zz", "日本", "on", "it"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", "]) for _ in range(n))
    docs = {i: text(rng.choice([1, 2, 5, 30])) for i in range(150)}
    docs |= {200 + i: docs[3] for i in range(30)} | {300: None, 301: "", 302: " -- ", 303: text(20_000)}
    items = {i: text(rng.randint(1, 6)) for i in range(12)} | {50: None, 51: "unheard", 52: docs[3]}
    table = spark.createDataFrame([(i, t, i, "x") for i, t in docs.items()], "doc_id long, text string, term_id long, bag string").repartition(6)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items.items()], "item_id long, text string, query string")
    assert {tuple(r) for r in rank_documents(table, asked, k=4).collect()} == plain_ranking(docs, items, 4)


def test_odd_rows_and_empty_tables(spark):
    rows = [(None, "one two"), (1, "one"), (1, "one two"), (2, "two two"), (2, "two two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(None, "one"), (7, "two"), (7, "two")], "item_id long, text string")
    joined = {9: "one two", 1: "one one two", 2: "two two two two"}  # one document per id
    expected = {r for r in plain_ranking(joined, {None: "one", 7: "two"}, 10)}
    got = {tuple(r) for r in rank_documents(docs, items).collect()}
    scores = lambda found: {(item, doc, score) for item, _, doc, score in found if doc != 9}
    assert scores(got) == scores(expected)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
