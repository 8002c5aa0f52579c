"""The class model: counts against plain Python, probabilities that sum to 1, and held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rakeweave.llm.class_model import CLASSES, ClassModel, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made up for the test: nouns follow articles and verbs follow nouns, in two invented languages."""
    rng = random.Random(11)
    kinds = [[["la", "lo"], [f"n{k}" for k in range(40)], [f"v{k}" for k in range(40)]], [["der", "das"], [f"N{k}o" for k in range(40)], [f"w{k}" for k in range(40)]]]
    out = {}
    for i in range(400):
        own = kinds[i % 2]
        out[i] = " ".join(rng.choice(own[k % 3]) for k in range(3 * rng.randint(3, 20)))
    return out | {1000: None, 1001: "", 1002: " \n\t", 1003: "never seen before", 1004: "la n1 " * 30_000}


def test_counts_and_held_out_texts(spark, monkeypatch, texts):
    monkeypatch.setattr("rakeweave.llm.class_model.CHUNK_ROWS", 30)
    table = spark.createDataFrame([(i, t, 1, "w") for i, t in texts.items()], "doc_id long, text string, n int, word string").repartition(5)
    got = {r.doc_id: r for r in score_texts(table).collect()}
    assert got.keys() == texts.keys()

    tokens = {i: WORD.findall((t or "").lower()) + [None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    unseen = [got[i] for i in range(400) if held[i]]
    # The order of word kinds is worth well over half a digit a word.
    assert sum(r.score - r.base_score for r in unseen) > 0.5 * sum(r.n_tokens for r in unseen)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    classes = np.repeat(np.arange(CLASSES), 5)
    counts = rng.integers(1, 9, len(classes))
    sums = lambda values: np.bincount(classes, values, CLASSES)
    model = ClassModel.fitted(rng.integers(0, 50, (CLASSES + 1, CLASSES)).astype(float), sums(counts), sums(counts == 1), len(counts))
    for before in range(CLASSES + 1):
        known = model.token_scores(np.full(len(classes), before), classes, counts)
        unknown = model.token_scores(np.array([before]), np.array([CLASSES]), np.array([0]))
        assert (10**known).sum() + 10 ** unknown[0] == pytest.approx(1)
    assert (10 ** model.base_scores(counts)).sum() + 10 ** model.base_scores(np.array([0]))[0] == pytest.approx(1)


def test_odd_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a b"), (1, "a a"), (1, "b"), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.held_out, r.n_tokens) for r in score_texts(table).collect())
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in (1, 2)}
    assert got == [(0, True, 3), (1, held[1], 2), (1, held[1], 3), (2, held[2], 1)]
    assert score_texts(table.limit(0)).count() == 0
    assert {r.n_known for r in score_texts(table.where("doc_id is null")).collect()} == {0}
