"""The text operators against plain brute-force versions, on small built tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rakeweave.llm.components import connected_components
from rakeweave.llm.line_runs import LineRuns, drop_repeated_lines
from rakeweave.llm.merkle import changed_paragraphs, distinct_leaves, fingerprint, fingerprint_edits, likeness, merkle_tree
from rakeweave.llm.mixing import mix_to_targets, mixed_documents
from rakeweave.llm.near_copies import _mostly_among, near_copies
from rakeweave.llm.packing import pack_documents, plan_sequences
from rakeweave.llm.personal_data import find_personal_data
from rakeweave.llm.quality import BoostedTrees, QualityRules, judge_quality, keep_good, learn_quality
from rakeweave.llm.repeats import BUCKET_BYTES, bucket_count
from rakeweave.llm.suffix_trees import remove_repeated_passages
from rakeweave.llm.url_rules import RULE_SCHEMA, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, row string, doc string"  # the last names clash with inner ones


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up for the test: random words, shared passages, copies, and empty, null and long texts."""
    rng = random.Random(7)
    words = lambda n: " ".join(rng.choice("ab cé dd eee f9 Gg H".split()) + str(rng.randint(0, 30)) for _ in range(n))
    passages = [words(rng.randint(8, 40)) for _ in range(8)]
    out = {i: " \n".join(rng.choice(passages) if rng.random() < 0.5 else words(rng.randint(0, 30)) for _ in range(rng.randint(0, 5))) for i in range(120)}
    out |= {200 + i: out[i] for i in range(5)}
    out |= {300 + i: out[7] + f" extra{i}" for i in range(5)}
    return out | {400: None, 401: "", 402: "a" * 400, 403: "a" * 300, 404: " \t\n\n ", 405: words(9000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "k", "r", "d") for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without an id, a repeated row, and one id with two texts."""
    rows = [(None, "some words here"), (None, None), (1, "one two three " * 9), (1, "one two three " * 9), (1, "other text"), (2, None)]
    return spark.createDataFrame([(i, t, "k", "r", "d") for i, t in rows], SCHEMA)


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def repeated(units: dict, length: int) -> dict:
    first: dict = {}
    for i in sorted(units):
        for k in range(len(units[i]) - length + 1):
            first.setdefault(tuple(units[i][k : k + length]), i)
    gone = {i: bytearray(len(u)) for i, u in units.items()}
    for i, u in units.items():
        for k in range(len(u) - length + 1):
            if first[tuple(u[k : k + length])] < i:
                gone[i][k : k + length] = b"\1" * length
    return gone


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    gone = repeated(words, 13)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, own in words.items():
        kept = " ".join(w for w, g in zip(own, gone[i]) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text, got[i].kept_sha256) == (len(own), sum(gone[i]), kept, sha(kept))


def test_groups_of_contexts_grow_in_number_not_in_size(spark):
    texts = spark.range(0, 200, 1, 4).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert bucket_count(texts) == 200 * (1 << 20) // BUCKET_BYTES > bucket_count(texts.limit(1))


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(docs, texts, size):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in texts}
    for _ in range(4):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, shingle=size).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_variants_linked_only_by_their_base(spark, monkeypatch):
    """Made-up words: every variant is near the base but not near another variant, in a group of many blocks."""
    monkeypatch.setattr("rakeweave.llm.near_copies.BLOCK_DOCS", 16)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(100)]
    rows = [(i, " ".join(rng.sample(base, 90) + [f"v{i}x{k}" for k in range(10)])) for i in range(200)]
    rows[120] = (120, " ".join(base))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1)
    assert {r.component_id for r in got.collect()} == {0}


def test_near_copies_in_crowded_nodes(spark, monkeypatch):
    """Made-up words: pairs exactly as similar as asked for, found though every common node is too large."""
    monkeypatch.setattr("rakeweave.llm.near_copies.NODE_DOCS", 1)
    rows = []
    for i in range(0, 600, 2):
        common = [f"c{i}x{k}" for k in range(80)]
        rows += [(j, " ".join(common + [f"o{j}x{k}" for k in range(10)])) for j in (i, i + 1)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(600)}


def test_texts_without_a_partner_stay_behind(spark, monkeypatch):
    """None of the asked ids is lost, also when the bit set is nearly full."""
    rows, ids = spark.range(5000).toDF("doc"), spark.range(0, 5000, 50).toDF("doc")
    for words, most in ((1 << 20, 110), (2, 5000)):
        monkeypatch.setattr("rakeweave.llm.near_copies.FILTER_WORDS", words)
        kept = {r.doc for r in _mostly_among(rows, ids).collect()}
        assert set(range(0, 5000, 50)) <= kept and len(kept) <= most


def test_components_of_a_path(spark):
    edges = spark.range(1, 40).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(90, 80), (80, 90), (7, 7)], "a long, b long"))
    assert {r.node: r.root for r in connected_components(edges).collect()} == {i: 0 for i in range(40)} | {80: 80, 90: 80}


def test_repeated_lines_in_any_number_of_batches(spark, docs, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    first: dict = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    want = {i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, t in texts.items()}
    for batches in (1, 5):
        got = drop_repeated_lines(docs, batches=batches, runs=LineRuns(spark, fanout=2))
        assert got.columns == docs.columns
        assert {r.doc_id: r.text or "" for r in got.collect()} == want


def test_many_lines_make_enough_runs_to_merge(spark, docs, monkeypatch):
    monkeypatch.setattr("rakeweave.llm.line_runs.BATCH_LINES", 8, raising=False)
    runs = LineRuns(spark)
    got = drop_repeated_lines(docs, runs=runs)
    assert len(runs.levels) > 1 and all(len(level) < runs.fanout for level in runs.levels)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in drop_repeated_lines(docs, batches=1).collect()}


def test_packing_is_whole_and_tight(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, capacity=512).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        cut = [ids[a : a + 512].tobytes() for a in range(0, len(ids), 512)]
        assert sorted(pieces[i]) == [(k, 512 * k, len(c) // 4, zlib.crc32(c), c) for k, c in enumerate(cut)]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= -(-total // 512) * 1.05 + 1


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(3).integers(0, 60, 257)
    counts[0] = 0
    used = np.zeros(257, int)
    for lengths, n in plan_sequences(counts, 256):
        assert sum(lengths) <= 256
        np.add.at(used, list(lengths), n)
    assert (used == counts).all()


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "b.org", "/x/"), ("allow", "b.org", "/x/y"), ("block", "com", "/d")]
    urls = ["http://a.b.org/x/1", "http://A.B.ORG/x/yz?q", "http://b.org", "https://b.org/", "ftp://bb.org/x/", "x.com/d", None, "", "http://m.com/d#e", "http://m.com/é"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect() if r.rule)
    x = (0, "b.org/x/", "block")
    assert got == [x, x, (1, "b.org/x/y", "allow"), (3, "org/", "allow"), (4, "org/", "allow"), (8, "com/d", "block")]


def test_trees_learn_and_respect_constraints():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2)).astype(float)
    trees = BoostedTrees().fit(x[:3000], y[:3000], [-1, 0, -1])
    assert ((trees.score(x[3000:]) > 0) == (y[3000:] > 0.5)).mean() > 0.97  # rows held out
    steps = np.repeat(x[:50], 100, axis=0)
    steps[:, 0] = np.tile(np.linspace(0, 1, 100), 50)
    assert (np.diff(trees.score(steps).reshape(50, 100), axis=1) <= 1e-9).all()


def test_quality_statistics(docs, texts):
    for r in judge_quality(docs, QualityRules()).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k : k + 5])].append(k)
        again = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_toxic_documents_go_and_clean_ones_stay(spark):
    """Labels on half of the documents; the verdict counts on the other half. All words are made up."""
    rng = random.Random(4)
    syllables = "ka lo mi ru te sa no vi".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(2, 4)))
    rows = []
    for i in range(3000):
        words = [word() for _ in range(rng.randint(20, 200))]
        if i % 7 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "Zorbl" + rng.choice(["", ",", "s", "ing"]))
        rows.append((i, " ".join(words), 1, int(i % 7 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = docs.where("doc_id < 1500").drop("text").union(spark.createDataFrame([(5, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in keep_good(docs, learn_quality(docs, labels)).where("doc_id >= 1500").collect()}
    clean = {i for i in range(1500, 3000) if i % 7}
    assert not kept - clean and len(clean - kept) < 0.01 * len(clean)
    assert keep_good(docs, learn_quality(docs, labels.where("false"))).count() == 3000


def test_fingerprints_follow_an_edit(docs, texts):
    ids = sorted(texts)
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    for i, j in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[j] or ""
        part = len(text) // 4
        assert got[i].edited_text == text[: len(text) - part] + other[:part]
    assert got[0].fingerprint == got[200].fingerprint != got[1].fingerprint
    assert got[405].near_edited > 0.6 > 0.2 > got[405].near_next


def test_differing_branches_lead_to_the_edited_paragraph(spark):
    # Made up for the test: three sections of plain words, with one word changed, added or nothing changed.
    word = lambda i: f"w{i}" + "abs."[i % 4]
    paragraph = lambda i: " ".join(word(i * 50 + k) for k in range(50))
    text = "\n\n".join("\n".join(paragraph(3 * s + p) for p in range(3)) for s in range(3))
    changed = text.replace(word(210), "other")  # the fifth paragraph: section 1, paragraph 1
    longer = "first " + text
    rows = spark.createDataFrame([(0, text, text), (1, text, changed), (2, text, longer), (3, "", ""), (4, "", "\n\na")], "id int, a string, b string")
    trees = rows.select("id", merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    got = {r.id: r for r in trees.select(
        "id", changed_paragraphs(F.col("a"), F.col("b")).alias("changed"), (fingerprint(F.col("a")) == fingerprint(F.col("b"))).alias("same"),
        likeness(distinct_leaves(F.col("a")), distinct_leaves(F.col("b"))).alias("near"),
        F.expr("filter(transform(a, (s, i) -> s.digest = b[i].digest), x -> x)").alias("equal_sections"),
    ).where("id < 4").collect()}
    places = {i: [tuple(c) for c in r.changed] for i, r in got.items()}
    assert places == {0: [], 1: [(1, 1)], 2: [(0, 0)], 3: []}
    assert [got[i].same for i in range(4)] == [True, False, False, True]
    assert len(got[1].equal_sections) == 2
    assert got[0].near == got[3].near == 1.0 > got[2].near > 0.97  # leaves line up again after the added word
    added = trees.where("id = 4").select(changed_paragraphs(F.col("a"), F.col("b")).alias("c")).first().c
    assert [tuple(c) for c in added] == [(1, 0)]


def test_personal_data_spans():
    # Made up for the test: none of these addresses and numbers belongs to anyone.
    text = "é a.b@mail.example.com, x@y 1.2.3.4 300.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999 http://me:pw@host IBAN GB82WEST12345698765432."
    found = [text[a:b] for a, _, b in find_personal_data(text)]
    assert found == ["a.b@mail.example.com", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999", "me:pw", "GB82WEST12345698765432"]
    assert find_personal_data("@" * 50_000 + "1" * 50_000 + "+" * 50_000) == []


def test_account_numbers_after_any_cue():
    # Made up for the test: the number is the usual example of its format.
    number = "GB82 WEST 1234 5698 7654 32"
    for before in ("IBAN", "iban ", "IBAN no. ", "Account: ", "Account number (IBAN) is ", "Konto: "):
        assert find_personal_data(f"{before}{number}.") == [(len(before), 5, len(before) + len(number))], before
    assert find_personal_data(f"Account: {number[:-1]}3.") == [] == find_personal_data(f"Part {number}.")


def test_mixing_meets_targets(spark):
    rng = random.Random(2)
    vocabulary = {"x": [f"x{i}" for i in range(50)], "y": [f"y{i}" for i in range(50)]}
    rows = [(i, " ".join(rng.choice(vocabulary["x" if i % 4 else "y"]) for _ in range(40)), "x" if i % 4 else "y") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rated = mix_to_targets(docs, docs, {"x": 0.5, "y": 0.5}).join(docs.withColumnRenamed("doc_id", "doc"), "doc")
    tokens = {r["domain"]: r["t"] for r in rated.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t")).collect()}
    assert tokens["x"] == pytest.approx(tokens["y"], rel=0.02)
    mixed = mixed_documents(docs, docs, {"x": 0.5, "y": 0.5})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 400
