"""Quality rules learned from labelled documents: boosted trees over document statistics.

The statistics (length, repetition, symbols, letter case and so on) come from the bytes of whole
texts, many documents at a time. Trees are fitted to a bounded sample of labelled rows and kept as
flat arrays of nodes, which score a batch in as many steps as a tree is deep. Statistics can be
constrained, so that for instance more repetition never makes a document better. A second set of
trees finds toxic documents by the words they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakeweave.llm.texts import byte_codes, gram_hashes, mixed, small_batches, span_hashes, text_buffer, text_chunks, word_spans
from rakeweave.llm.word_terms import STATISTICS, TERMS, count_terms, term_weights, weight_statistics
from rakeweave.storage import scratch_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_distinct")
#: Statistics of a document, and how its quality may follow each: -1 never up, 0 freely.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "upper_share": -1, "digit_share": -1, "mark_share": 0, "distinct_share": 0,
}
REPEAT_WORDS = 5
SAMPLE_ROWS = 20_000
_SYMBOLS, _MARKS = (np.isin(np.arange(256), list(s)) for s in (b"#*$%&|<>", b".,;:!?"))


def _repeated(keys: np.ndarray, first_counts: bool) -> np.ndarray:
    """Which keys occur more than once; without ``first_counts``, all but the first of each."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    if first_counts:
        out[order[:-1]] |= same
    return out


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of COUNTS for each text."""
    texts = len(offsets) - 1
    starts, ends, firsts = word_spans(data, offsets)
    out = np.zeros((texts, len(COUNTS)), np.int64)
    out[:, 0] = np.diff(firsts)
    if not len(starts):
        return out
    codes = byte_codes(data)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    in_word = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    in_word = np.cumsum(in_word)[:-1] > 0
    out[:, 1] = total(in_word & ((data & 0xC0) != 0x80))
    out[:, 2] = total(_SYMBOLS[data])
    # lines with a word, equal to an earlier line of the text
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    breaks = breaks[breaks < len(data)]
    stops = np.append(breaks[1:], len(data))
    stops = stops - ((data[stops - 1] == 10) & (stops > breaks))
    text_of = np.searchsorted(offsets, breaks, "right") - 1
    has_word = np.searchsorted(starts, stops) > np.searchsorted(starts, breaks)
    lines = np.flatnonzero(has_word)
    again = _repeated(mixed(span_hashes(codes, breaks[lines], stops[lines]) + text_of[lines].astype(np.uint64)), False)
    out[:, 3] = np.bincount(text_of[lines[again]], minlength=texts)
    # words in windows that occur twice or more in the text
    words = span_hashes(codes, starts, ends)
    row = np.repeat(np.arange(texts), np.diff(firsts))
    if len(words) >= REPEAT_WORDS:
        windows = np.flatnonzero(row[: len(row) - REPEAT_WORDS + 1] == row[REPEAT_WORDS - 1 :])
        keys = mixed(gram_hashes(words, REPEAT_WORDS)[windows] + row[windows].astype(np.uint64))
        begin = windows[_repeated(keys, True)]
        cover = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + REPEAT_WORDS, minlength=len(words) + 1)
        out[:, 4] = np.bincount(row[np.cumsum(cover)[:-1] > 0], minlength=texts)
    out[:, 5] = total((data >= 65) & (data <= 90))
    out[:, 6] = total((data >= 48) & (data <= 57))
    out[:, 7] = total(_MARKS[data])
    out[:, 8] = np.bincount(row[~_repeated(mixed(words + row.astype(np.uint64)), False)], minlength=texts)
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES for rows of COUNTS; a text without words has 0 throughout."""
    words, chars, symbols, dup_lines, repeats, upper, digits, marks, distinct = counts.T.astype(float)
    w, c = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([np.log1p(words), chars / w, symbols / c, dup_lines / w, repeats / w, upper / c, digits / c, marks / c, distinct / w], 1)


@dataclass
class BoostedTrees:
    """Trees as flat node arrays, one row each; children of node k are 2k+1 and 2k+2."""

    depth: int = 3
    rounds: int = 60
    rate: float = 0.2
    bins: int = 32
    least: int = 20  # labelled rows in a leaf at least
    feature: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.int64))
    threshold: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    value: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    base: float = 0.0
    cut: float = -np.inf  # documents that score lower are rejected

    def fit(self, x: np.ndarray, y: np.ndarray, signs: list[int]) -> BoostedTrees:
        """Logistic boosting; ``signs`` has 1, -1 or 0 for each feature: never down, never up, freely."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        nodes = 2 ** (self.depth + 1) - 1
        shape = (self.rounds, nodes)
        self.feature, self.threshold, self.value = np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
        score = np.full(len(y), self.base)
        for tree in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, np.maximum(chance * (1 - chance), 1e-6)
            node = np.zeros(len(y), np.int64)
            bounds = {0: (-np.inf, np.inf)}
            for k in range(nodes):
                rows = np.flatnonzero(node == k)
                low, high = bounds.get(k, (-np.inf, np.inf))
                self.value[tree, k] = np.clip(slope[rows].sum() / (curve[rows].sum() + 1), low, high)
                split = self._split(binned[rows], slope[rows], curve[rows], signs, low, high) if 2 * k + 2 < nodes else None
                if split is None:  # everything goes left, to a leaf of the same value
                    if 2 * k + 2 < nodes:
                        node[rows] = 2 * k + 1
                        bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
                    continue
                f, b, left, right = split
                self.feature[tree, k], self.threshold[tree, k] = f, edges[f][b]
                node[rows] = np.where(binned[rows, f] <= b, 2 * k + 1, 2 * k + 2)
                middle = (left + right) / 2
                bounds[2 * k + 1] = (low, middle) if signs[f] > 0 else (middle, high) if signs[f] < 0 else (low, high)
                bounds[2 * k + 2] = (middle, high) if signs[f] > 0 else (low, middle) if signs[f] < 0 else (low, high)
            score += self.rate * self.value[tree, node]
        return self

    def _split(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, signs: list[int], low: float, high: float):
        best, found = 1e-6, None
        whole = slope.sum() ** 2 / (curve.sum() + 1)
        for f in range(binned.shape[1]):
            g, h, n = (np.cumsum(np.bincount(binned[:, f], weights, self.bins + 1)) for weights in (slope, curve, np.ones(len(slope))))
            left, right = g / (h + 1), (g[-1] - g) / (h[-1] - h + 1)
            gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - whole
            left, right = np.clip(left, low, high), np.clip(right, low, high)
            gain[(n < self.least) | (n[-1] - n < self.least) | (signs[f] * (right - left) < 0)] = 0
            b = int(gain[:-1].argmax())
            if gain[b] > best:
                best, found = gain[b], (f, b, left[b], right[b])
        return found

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that documents are good, for rows of features."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += self.rate * value[node]
        return out


@dataclass
class QualityRules:
    """What a document must pass; by default everything does."""

    good: BoostedTrees = field(default_factory=BoostedTrees)  # over FEATURES
    clean: BoostedTrees = field(default_factory=BoostedTrees)  # over the STATISTICS of its words
    weights: np.ndarray = field(default_factory=lambda: np.zeros(TERMS, np.float32))

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """COUNTS, both scores and the verdict for each text."""
        counts, words = _measured(texts, lambda data, offsets, _: weight_statistics(data, offsets, self.weights))
        good, clean = self.good.score(features(counts)), self.clean.score(words)
        return counts, good, clean, ~base_failed(counts) & (good >= self.good.cut) & (clean >= self.clean.cut)


def _measured(texts: pa.Array, measure: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and the word STATISTICS from ``measure``, which also gets the number of the first text."""
    counts, words = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(STATISTICS)))]
    for first, data, offsets in text_chunks(*text_buffer(texts)):
        counts.append(text_counts(data, offsets))
        words.append(measure(data, offsets, first))
    return np.concatenate(counts), np.concatenate(words)


def _fit(x: np.ndarray, y: np.ndarray, signs: list[int], lost_share: float) -> BoostedTrees:
    """Trees for the labelled rows, cut so that few good rows go, and none that is more likely good."""
    known = ~np.isnan(y)
    x, y = x[known], y[known]
    if not len(y):
        return BoostedTrees()
    trees = BoostedTrees().fit(x, y, signs)
    kept = np.sort(trees.score(x[y > 0.5]))
    if len(kept):
        trees.cut = min(float(kept[int(len(kept) * lost_share)]) - 1e-9, 0.0)
    return trees


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
    toxic_col: str = "toxic", sample_rows: int = SAMPLE_ROWS, lost_share: float = 0.001,
) -> QualityRules:
    """Rules fitted to at most ``sample_rows`` labelled documents, drawn by a hash of the id.

    ``quality_col`` is 1 for good documents and ``toxic_col`` is 1 for toxic ones; a null label is left
    out of its fit. At most ``lost_share`` of the good rows, and of the clean ones, fall below the cuts.
    Without labelled rows nothing is rejected. The sample is stored once and its texts are read twice:
    to weigh words, and to measure each half of the documents with weights learned from the other half.
    """
    drawn = (
        labels.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(quality_col).cast("double").alias("good"), F.col(toxic_col).cast("double").alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id", "good", "toxic").limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    half = F.pmod(F.xxhash64("text"), F.lit(2))  # copies of a text share a half
    path = scratch_path(docs.sparkSession, "labelled")
    texts.join(F.broadcast(drawn), "_id").select("text", "good", "toxic", half.alias("half")).write.parquet(path)
    sample = docs.sparkSession.read.parquet(path)

    toxic = F.when(F.col("toxic") > 0.5, 1).otherwise(0)
    groups = count_terms(sample.where("toxic is not null").withColumn("term_group", 2 * F.col("half") + toxic))
    halves = [term_weights(groups[2], groups[3]), term_weights(groups[0], groups[1])]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            half = batch.column(3).to_numpy()

            def other_half(data: np.ndarray, offsets: np.ndarray, first: int) -> np.ndarray:
                both = [weight_statistics(data, offsets, weights) for weights in halves]
                return np.where(half[first : first + len(offsets) - 1, None] == 0, *both)

            counts, words = _measured(batch.column(0), other_half)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*counts.T, *words.T)), *batch.columns[1:3]], names)

    names = [*COUNTS, *STATISTICS, "good", "toxic"]
    schema = ", ".join(f"{name} {'long' if name in COUNTS else 'double'}" for name in names)
    rows = sample.mapInArrow(measured, schema).toPandas().sort_values(names)
    good = _fit(features(rows[list(COUNTS)].to_numpy(np.int64)), rows["good"].to_numpy(float), list(FEATURES.values()), lost_share)
    clean = _fit(rows[list(STATISTICS)].to_numpy(float), 1 - rows["toxic"].to_numpy(float), [-1] * len(STATISTICS), lost_share)
    return QualityRules(good, clean, term_weights(groups[0] + groups[2], groups[1] + groups[3]))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too short, or more than a fifth of the words in repeated runs."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def judge_quality(docs: DataFrame, rules: QualityRules, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, scores and verdict for every document.

    Returns ``doc_id``, COUNTS, ``base_failed``, ``score`` (log-odds of a good document),
    ``clean_score`` (of one that is not toxic) and ``kept``. Null text has no words and fails.
    Repeated rows are judged each; other columns are left out.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, good, clean, kept = rules.judge(batch.column(1))
            columns = map(pa.array, (*counts.T, base_failed(counts), good, clean, kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", *COUNTS, "base_failed", "score", "clean_score", "kept"]
    schema = ", ".join(f"{c} long" for c in names[:-4]) + ", base_failed boolean, score double, clean_score double, kept boolean"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(judge, schema)


def keep_good(docs: DataFrame, rules: QualityRules, text_col: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(rules.judge(batch.column(at))[3]))

    return docs.mapInArrow(keep, docs.schema)
