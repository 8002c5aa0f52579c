"""Ranked lexical search that scores documents with equal term vectors once.

Documents are cut down to the words that any query uses. What then decides a document's score is its
bag (word and frequency pairs) and its length norm, and a corpus with many copies and templates has far
fewer of those than documents. Equal bags are found by hash and verified by comparing them whole, each
class is scored once for all queries, and the best classes are expanded into their members.

Queries are taken in blocks of bounded size; every block meets all classes. A task scores its classes
with integer arrays and hands on only what may still be among the best of a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rakeweave.llm.texts import small_batches
from rakeweave.storage import scratch_path

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 200_000  # about as many (query, term) pairs are sent to the tasks at once
LENGTH_PERCENT = 90  # how much of a document's length counts in its norm
CLASS_ROWS = 500  # classes scored together, so that their scores for all queries of a block stay small

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM), F.lit(0))


def _lowered(term: Column) -> Column:
    """ASCII letters in lower case, others as they are."""
    return F.when(F.length(term) == F.octet_length(term), F.lower(term)).otherwise(F.translate(term, _UPPER, _UPPER.lower()))


class _Block:
    """The queries of one block as arrays: for each of their terms its weight and the queries it is in."""

    def __init__(self, rows: list[Row], documents: int):
        self.queries = len({r.query for r in rows})
        rows = sorted(rows, key=lambda r: (r.term_id, r.query))
        terms = np.array([r.term_id for r in rows], np.int64)
        self.terms, self.firsts, self.counts = np.unique(terms, return_index=True, return_counts=True)
        numbers = {q: k for k, q in enumerate(sorted({r.query for r in rows}))}
        self.names = np.array(list(numbers), np.int64)
        self.query = np.array([numbers[r.query] for r in rows], np.int64)
        holders = np.array([rows[k].holders for k in self.firsts.tolist()], np.int64)
        self.weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)

    def scores(self, norms: np.ndarray, firsts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row of scores for each class and a column for each query."""
        row = np.repeat(np.arange(len(norms)), np.diff(firsts))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        row, at, counts = row[known], at[known], counts[known]
        gain = self.weights[at] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[row]))
        uses = self.counts[at]
        entry = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(self.firsts[at], uses)
        out = np.zeros(len(norms) * self.queries, np.int64)
        np.add.at(out, np.repeat(row, uses) * self.queries + self.query[entry], np.repeat(gain, uses))
        return out.reshape(len(norms), self.queries)


def _scored(batches: Iterator[pa.RecordBatch], block: _Block, k: int) -> Iterator[pa.RecordBatch]:
    """Classes that are among the ``k`` best of a query so far, with the query and the score."""
    best = np.zeros((k, block.queries), np.int64)
    for batch in small_batches(batches, CLASS_ROWS):
        norms, members, terms, counts = (batch.column(name) for name in ("norm", "members", "terms", "counts"))
        firsts = np.append(0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False)))
        flat = lambda column: column.flatten().to_numpy(zero_copy_only=False)
        scores = block.scores(norms.to_numpy(), firsts, flat(terms), flat(counts))
        least = members.flatten().take(pa.array(np.append(0, np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False)))[:-1]))
        order = np.argsort(least.to_numpy(), kind="stable")
        top = order[np.argsort(-scores[order], axis=0, kind="stable")[:k]]  # equal scores by their smallest member
        found = np.take_along_axis(scores, top, 0)
        _, query = at = np.nonzero((found > 0) & (found >= best[0]))
        best = np.sort(np.concatenate([best, found]), 0)[-k:]
        yield pa.RecordBatch.from_arrays([pa.array(block.names[query]), pa.array(found[at]), members.take(pa.array(top[at]))], ["query", "score", "members"])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A term that
    ``df`` of ``N`` documents hold weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document's norm is
    ``m = 10 + 90 n N div L`` for its ``n`` of all ``L`` terms; it scores ``w (10^9 tf div (1000 tf + 8 m))`` for
    each distinct term of the item. ``N`` counts documents with a term. Equal scores go by ascending id, and
    only scores above 0 are returned, so an item without terms has no rows.

    Rows that share an id count as one document, or as one item. Documents without an id count in ``N``, ``L``
    and ``df`` as one document, but are not returned. Null or empty text has no terms.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    wanted = items.select(F.col(item_col).alias("item"), F.explode(_terms(F.col(item_text_col))).alias("term"))
    wanted = stored(wanted.select("item", _lowered(F.col("term")).alias("term")).distinct(), "wanted")
    named = stored(wanted.select("item").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    vocabulary = stored(wanted.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "vocabulary")

    words = docs.select(F.col(id_col).cast("long").alias("doc"), F.explode(_terms(F.col(text_col))).alias("term"))
    counted = words.select("doc", _lowered(F.col("term")).alias("term")).join(vocabulary, "term", "left").groupBy("doc", "term_id").agg(F.count("*").alias("tf"))
    # Words that no item uses are one entry without a term; it only adds to the document's length.
    entry = F.when(F.col("term_id").isNotNull(), F.struct("term_id", "tf"))
    bags = stored(counted.groupBy("doc").agg(F.sum("tf").alias("n"), F.sort_array(F.collect_list(entry)).alias("bag")), "bags")

    documents, length = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = bags.select(F.explode("bag.term_id").alias("term_id")).groupBy("term_id").agg(F.count("*").alias("holders"))
    entries = stored(wanted.join(vocabulary, "term").join(holders, "term_id").join(named, wanted["item"].eqNullSafe(named["item"])).select("query", "term_id", "holders"), "entries")

    norm = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {documents}L) div {max(length, 1)}L").alias("norm")
    keyed = bags.where("doc is not null and size(bag) > 0").select("doc", norm, "bag", F.xxhash64("bag").alias("hash"))
    place = F.row_number().over(Window.partitionBy("hash", "norm", "bag").orderBy("doc"))
    # Only the k smallest members of a class can be among the k best documents.
    members = keyed.withColumn("place", place).where(F.col("place") <= k).groupBy("hash", "norm", "bag").agg(F.sort_array(F.collect_list("doc")).alias("members"))
    classes = stored(members.select("norm", F.col("bag.term_id").alias("terms"), F.col("bag.tf").alias("counts"), "members"), "classes")

    blocks = max(1, -(-entries.count() // BLOCK_TERMS))
    in_block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = entries.where(in_block == number).collect()
        if rows:
            block = _Block(rows, documents)
            found.append(stored(classes.mapInArrow(lambda b, block=block: _scored(b, block, k), "query long, score long, members array<long>"), f"block-{number}"))
    if not found:
        found = [spark.createDataFrame([], "query long, score long, members array<long>")]
    expanded = reduce(DataFrame.union, found).select("query", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = expanded.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(named, "query").select(F.col("item").alias(item_col), "rank", "doc_id", "score")
