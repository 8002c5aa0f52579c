"""Mixing documents to target weights of domains they belong to only in part.

A naive Bayes classifier over hashed words, learned from a labelled table, gives every document a
probability for each domain. The rates at which documents are used then solve a least squares
problem with non-negative rates: the expected tokens of every domain shall match its target. The
solver is projected gradient descent. A document's rate follows from its probabilities and the
residuals so far, so each step is one aggregation and nothing is kept for each document.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakeweave.storage import scratch_path

HASHED_WORDS = 4096  # classes of words
LABELLED_ROWS = 4000  # labelled documents learned from at most
EVIDENCE_WORDS = 20  # a text never speaks for a domain with more than so many words' weight
STEPS = 20


def text_words(text: Column) -> Column:
    """The pieces between single white space characters; some may be empty."""
    text = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\x0c\r":  # one separator is much faster to split at than a pattern
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.split(text, " ")


def _hashed(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(HASHED_WORDS))


def draw_labelled(docs: DataFrame, labels: DataFrame, domain: Column, id_col: str = "doc_id", text_col: str = "text", rows: int = LABELLED_ROWS) -> DataFrame:
    """``text`` and ``domain`` of at most ``rows`` labelled documents, drawn by a hash of the id."""
    drawn = labels.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(F.xxhash64(id_col), id_col).limit(rows)
    return docs.join(F.broadcast(drawn), id_col).select(F.col(text_col).alias("text"), domain.cast("string").alias("domain"))


def learn_domains(labelled: DataFrame) -> dict[str, np.ndarray]:
    """For each domain the logarithm of every word class's frequency, and last of the domain's share.

    ``labelled`` has ``text`` and ``domain``; rows without a domain are left out.
    """
    drawn = labelled.where("domain is not null")
    counted = (
        drawn.select("domain", F.explode(text_words(F.col("text"))).alias("word")).where("word <> ''")
        .groupBy("domain", _hashed(F.col("word")).alias("word")).count().collect()  # at most HASHED_WORDS rows a domain
    )
    domains = sorted({r["domain"] for r in counted})
    counts = {d: np.ones(HASHED_WORDS) for d in domains}
    for r in counted:
        counts[r["domain"]][r["word"]] += r["count"]
    total = sum(c.sum() for c in counts.values())
    return {d: np.append(np.log(c / c.sum()), math.log(c.sum() / total)) for d, c in counts.items()}


def domain_shares(docs: DataFrame, weights: dict[str, np.ndarray], id_col: str, text_col: str) -> DataFrame:
    """Words and the probability of each domain, one row for each distinct ``doc`` and ``tag`` (the text's hash)."""
    middle = np.mean(list(weights.values()), axis=0) if weights else None
    tables = {d: np.round(w - middle, 4) for d, w in weights.items()}
    lookup = lambda table: F.get(F.from_json(F.lit(json.dumps(table[:-1].tolist())), "array<double>"), F.col("class"))
    summed = (
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("tag"), text_words(F.col(text_col)).alias("words"))
        .select("doc", "tag", F.explode("words").alias("word"))
        .select("doc", "tag", F.when(F.col("word") != "", _hashed(F.col("word"))).alias("class"))
        .groupBy("doc", "tag")
        .agg(F.count("class").alias("tokens"), *(F.sum(lookup(t)).alias(f"sum{k}") for k, t in enumerate(tables.values())))
    )
    scale = float(EVIDENCE_WORDS) / F.greatest(F.col("tokens"), F.lit(EVIDENCE_WORDS))
    odds = [F.exp(F.coalesce(f"sum{k}", F.lit(0.0)) * scale + float(t[-1])) for k, t in enumerate(tables.values())]
    parts = summed.select("doc", "tag", "tokens", *(o.alias(f"odds{k}") for k, o in enumerate(odds)))
    total = sum((F.col(f"odds{k}") for k in range(len(odds))), F.lit(0.0))
    return parts.select("doc", "tag", "tokens", *((F.col(f"odds{k}") / total).alias(f"share{k}") for k in range(len(odds))))


def _rate(shares: list[Column], steps: list[np.ndarray], least: float) -> Column:
    """The rate after the gradient steps so far: 1 at first, never under ``least``."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(least), rate + sum((s * float(x) for s, x in zip(shares, step)), F.lit(0.0)))
    return rate


def mix_to_targets(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text", least_rate: float = 1.0
) -> DataFrame:
    """For every document the rate at which to use it.

    ``labelled`` is a table of ``text`` and ``domain`` to learn from, such as ``draw_labelled`` gives.
    Returns ``doc``, ``tag`` (``xxhash64`` of the text), ``tokens`` (words), ``shares`` (probability of each
    domain, a map), ``rate`` and ``copies``: the rate rounded up or down by a hash, so that its mean is the
    rate. ``targets`` gives domains their share of all tokens; domains of ``labelled`` without a target get
    0, and targets without labelled rows are left out. The total is the smallest at which no domain
    loses tokens; with a ``least_rate`` of 1 no document is lost either. Null text has no tokens and
    the labelled rows' shares. Without labelled rows every rate is 1. Equal rows share one result row.
    """
    spark = docs.sparkSession
    weights = learn_domains(labelled)
    names = list(weights)
    stored = scratch_path(spark, "domain-shares")
    domain_shares(docs, weights, id_col, text_col).write.parquet(stored)
    scored = spark.read.parquet(stored)
    shares = [F.col(f"share{k}") for k in range(len(names))]
    steps: list[np.ndarray] = []
    if names:
        sums = [F.sum(F.col("tokens") * a * b) for a in shares for b in shares] + [F.sum(F.col("tokens") * a) for a in shares]
        found = np.array([x or 0.0 for x in scored.agg(*(s.alias(f"s{k}") for k, s in enumerate(sums))).first()], float)
        have = found[-len(names) :]
        wanted = np.array([max(0.0, targets.get(d, 0.0)) for d in names])
        if have.sum() and wanted.sum():
            wanted = wanted / wanted.sum()
            total = max(h / w for h, w in zip(have, wanted) if w > 0)
            curve = found[: len(names) ** 2].reshape(len(names), -1) + np.eye(len(names)) * have.sum() * 1e-9
            missed = np.inf
            for _ in range(STEPS):
                rate = _rate(shares, steps, least_rate)
                used = scored.agg(*(F.sum(F.col("tokens") * s * rate).alias(f"s{k}") for k, s in enumerate(shares))).first()
                missing = wanted * total - np.array(used, float)
                if missed - np.abs(missing).sum() < 1e-3 * total:  # no longer getting closer
                    break
                missed = np.abs(missing).sum()
                steps.append(np.linalg.solve(curve, missing))
    chance = F.pmod(F.xxhash64("doc", "tag"), F.lit(1 << 20)) / float(1 << 20)
    labels = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*shares)) if names else F.lit(None).cast("map<string,double>")
    return scored.withColumn("rate", _rate(shares, steps, least_rate)).select(
        "doc", "tag", "tokens", labels.alias("shares"), "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies")
    )


def mixed_documents(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text", least_rate: float = 1.0
) -> DataFrame:
    """The documents as often as ``mix_to_targets`` says, with their own columns only."""
    rated = mix_to_targets(docs, labelled, targets, id_col, text_col, least_rate).select("doc", "tag", "copies")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("_doc"), F.xxhash64(text_col).alias("_tag"))
    same = rows["_doc"].eqNullSafe(rated["doc"]) & (rows["_tag"] == rated["tag"])
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")
    return rows.join(rated, same).select("row", copies).select("row.*")
