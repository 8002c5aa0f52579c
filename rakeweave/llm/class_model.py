"""Language-model scores from a class-based n-gram model (Brown classes).

Every word belongs to one class. A text's probability is made of the chance that a class follows the
class before it, times the chance that the class gives the word.

Classes come from exchange clustering: each word is tried in every class and put where its neighbours
are explained best, its own counts taken out of the class it was in. All words are tried at once against
the counts of the round before, so a round is one pass over the words and one small table of counts.
Neighbours are told apart by a few bits of their hash on either side, which keeps that table small while
every occurrence counts.

Texts are cut into words once and stored as chunks, each with a list of its distinct words. Only those
lists travel when words are counted or looked up, not the tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakeweave.llm.texts import byte_codes, pack, small_batches, span_hashes, text_buffer, text_chunks, unpack, word_spans
from rakeweave.storage import remove_own, scratch_path

END = np.uint64(1)  # stands for the end of a text, and for what is before its first word
CHUNK_ROWS = 2000  # documents in one chunk
SIDE_BINS = 256  # into so many groups neighbours are told apart on either side
BINS = 2 * SIDE_BINS
CLASSES = 64
ROUNDS = 3
SLICE = 1 << 15  # context counts that are compared with all classes at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_USE = np.dtype([("bin", "u2"), ("n", "f4")])
_CHUNK = "chunk long, ids array<long>, held array<boolean>, sizes array<int>, words binary, codes binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers into the sorted list of their chunk's distinct words."""
    for batch in small_batches(batches, CHUNK_ROWS):
        parts, sizes = [], []
        for _, data, offsets in text_chunks(*text_buffer(batch.column("text"))):
            starts, ends, firsts = word_spans(data, offsets)
            parts.append(np.insert(span_hashes(byte_codes(_LOWER[data]), starts, ends), firsts[1:], END))
            sizes.append(np.diff(firsts) + 1)
        if not parts:
            continue
        words, codes = np.unique(np.concatenate(parts), return_inverse=True)
        row = {
            "chunk": int.from_bytes(os.urandom(8), "little", signed=True), "ids": batch.column("doc").to_pylist(), "held": batch.column("held").to_pylist(),
            "sizes": np.concatenate(sizes).tolist(), "words": words.tobytes(), "codes": pack(codes.astype(np.uint32)),
        }
        schema = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("codes", pa.binary())])
        yield pa.RecordBatch.from_pylist([row], schema)


def _neighbours(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token the one before and the one after it; a text's end is also before its start."""
    stops = np.cumsum(sizes)
    before, after = np.roll(codes, 1), np.roll(codes, -1)
    before[stops - sizes], after[stops - 1] = codes[stops - 1], codes[stops - sizes]
    return before, after


def _training(row: dict, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens and text sizes of a chunk's training documents."""
    sizes, learn = np.array(row["sizes"], np.int64), ~np.array(row["held"], bool)
    return codes[np.repeat(learn, sizes)], sizes[learn]


def _binary(uses: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """``uses`` cut at ``firsts`` into one binary value each."""
    return pa.Array.from_buffers(pa.binary(), len(firsts) - 1, [None, pa.py_buffer((firsts * _USE.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(uses))])


def _word_rows(words: np.ndarray, counts: np.ndarray, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row a word: how often it occurs, and how often next to each bin. ``keys`` are word number * BINS + bin, sorted."""
    uses = np.empty(len(keys), _USE)
    uses["bin"], uses["n"] = keys % BINS, n
    firsts = np.searchsorted(keys, np.arange(len(words) + 1) * BINS)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64)), _binary(uses, firsts)], ["word", "n", "uses"])


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each chunk's training documents."""
    for batch in batches:
        for row in batch.to_pylist():
            codes, sizes = _training(row, unpack(row["codes"], np.uint32)[0].astype(np.int64))
            if not len(codes):
                continue
            words = np.frombuffer(row["words"], np.uint64)
            bins = (words >> np.uint64(56)).astype(np.int64) % SIDE_BINS
            before, after = _neighbours(codes, sizes)
            counts = np.bincount(codes, minlength=len(words))
            number = np.cumsum(counts > 0) - 1
            keys, n = np.unique(np.concatenate([number[codes] * BINS + bins[before], number[codes] * BINS + SIDE_BINS + bins[after]]), return_counts=True)
            yield _word_rows(words[counts > 0], counts[counts > 0], keys, n)


def _flat_uses(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All context counts of some words, and where each word's begin."""
    values = column.to_pylist()
    firsts = np.append(0, np.cumsum([len(v) for v in values])) // _USE.itemsize
    return np.frombuffer(b"".join(values), _USE), firsts.astype(np.int64)


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Neighbouring rows of the same word as one."""
    words, first, row = np.unique(batch.column("word").to_numpy(), return_index=True, return_inverse=True)
    uses, firsts = _flat_uses(batch.column("uses"))
    keys, at = np.unique(np.repeat(row, np.diff(firsts)) * BINS + uses["bin"], return_inverse=True)
    return _word_rows(words, np.add.reduceat(batch.column("n").to_numpy(), first), keys, np.bincount(at, uses["n"]))


def _merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by word, merged as they pass; of a frequent word only the sum so far is held."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = _merged(batch if rest is None else pa.concat_batches([rest, batch]))
        yield batch.slice(0, batch.num_rows - 1)
        rest = batch.slice(batch.num_rows - 1)
    if rest is not None:
        yield rest


def exchange(uses: np.ndarray, firsts: np.ndarray, tables: Sequence[np.ndarray], is_end: np.ndarray) -> np.ndarray:
    """The class of every word after as many rounds as there are ``tables``.

    A table holds how often words of a class (row) are next to a bin (column). The first class is the end
    of a text's alone.
    """
    out = np.zeros(len(firsts) - 1, np.int64)
    start = 0
    while start < len(out):
        stop = max(start + 1, int(np.searchsorted(firsts, firsts[start] + SLICE, "right")) - 1)
        part, cuts = uses[firsts[start] : firsts[stop]], firsts[start:stop] - firsts[start]
        bins, n, own = part["bin"], part["n"].astype(np.float32), None
        totals = np.add.reduceat(n, cuts)
        for table in tables:
            sums = table.sum(1)
            chance = np.log((table + 0.5) / (sums + 0.5 * BINS)[:, None]).T.astype(np.float32)
            score = np.add.reduceat(chance[bins] * n[:, None], cuts)
            if own is not None:
                entry = np.repeat(own, np.diff(np.append(cuts, len(part))))
                left = np.maximum(table[entry, bins] - n, 0) + 0.5
                score[np.arange(len(own)), own] = np.add.reduceat(n * np.log(left), cuts) - totals * np.log(np.maximum(sums[own] - totals, 0) + 0.5 * BINS)
            score[:, 0] = -np.inf
            own = np.where(is_end[start:stop], 0, score.argmax(1))
        out[start:stop] = own
        start = stop
    return out


def _placed(batches: Iterator[pa.RecordBatch], tables: Sequence[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            uses, firsts = _flat_uses(batch.column("uses"))
            yield batch, uses, firsts, exchange(uses, firsts, tables, batch.column("word").to_numpy() == int(END))


def _class_uses(batches: Iterator[pa.RecordBatch], tables: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * BINS)
    for _, uses, firsts, classes in _placed(batches, tables):
        total += np.bincount(np.repeat(classes, np.diff(firsts)) * BINS + uses["bin"], uses["n"], len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def _table(cells: DataFrame, rows: int, columns: int) -> np.ndarray:
    """A small table of sums from its cells."""
    out = np.zeros(rows * columns)
    for cell in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[cell.cell] = cell.n
    return out.reshape(rows, columns)


def word_classes(words: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word, by exchange from the most frequent words as first classes."""
    seeds = words.where(F.col("word") == int(END)).union(words.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(CLASSES - 1)).collect()
    first = np.zeros((CLASSES, BINS))
    for k, seed in enumerate(seeds):
        uses = np.frombuffer(seed.uses, _USE)
        first[k, uses["bin"]] = uses["n"]
    tables = [first]
    while len(tables) < ROUNDS:
        tables.append(_table(words.mapInArrow(lambda b, known=tuple(tables): _class_uses(b, known), "cell long, n double"), CLASSES, BINS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, classes in _placed(batches, tables):
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(classes.astype(np.int32))], ["word", "n", "class"])

    return words.mapInArrow(place, "word long, n long, class int")


def _chunk_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), row["chunk"])), pa.array(np.arange(len(words), dtype=np.int32)), pa.array(words)], ["chunk", "at", "word"])


def _looked_up(chunk: pa.Table, found: pa.Table) -> pa.Table:
    """A chunk with the class and the count of each of its words; class CLASSES and count 0 for unknown ones."""
    size = int(unpack(chunk.column("codes")[0].as_py(), np.uint32)[0].max()) + 1
    classes, counts = np.full(size, CLASSES, np.uint16), np.zeros(size, np.int64)
    at = found.column("at").to_numpy()
    classes[at], counts[at] = found.column("class").to_numpy(), found.column("n").to_numpy()
    return chunk.append_column("known", pa.array([pack(classes, counts)], pa.binary()))


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a chunk its number among the chunk's words; for each word its class and count."""
    return unpack(row["codes"], np.uint32)[0].astype(np.int64), *(x.astype(np.int64) for x in unpack(row["known"], np.uint16, np.int64))


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a class follows another; the last row counts what follows words seen once, as it would unknown ones."""
    total = np.zeros((CLASSES + 1) * CLASSES)
    for batch in batches:
        for row in batch.to_pylist():
            codes, classes, counts = _tokens(row)
            codes, sizes = _training(row, codes)
            if len(codes):
                before, _ = _neighbours(codes, sizes)
                total += np.bincount(classes[before] * CLASSES + classes[codes], minlength=len(total))
                rare = counts[before] == 1
                total += np.bincount(CLASSES * CLASSES + classes[codes[rare]], minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


@dataclass
class ClassModel:
    """Smoothed probabilities: ``follows[a, b]`` of class b after class a (the last row: after an unknown word),
    ``unknown`` for the share of each class that goes to unknown words, ``sizes`` for its tokens in training."""

    follows: np.ndarray
    unknown: np.ndarray
    sizes: np.ndarray
    tokens: int
    words: int

    @classmethod
    def fitted(cls, transitions: np.ndarray, sizes: np.ndarray, once: np.ndarray, words: int) -> ClassModel:
        tokens = sizes.sum()
        prior = (sizes + 0.5) / (tokens + 0.5 * len(sizes))
        follows = (transitions + CLASSES * prior) / (transitions.sum(1, keepdims=True) + CLASSES)
        # The share of words seen once tells how often a class will give a new one.
        return cls(follows, np.minimum(0.5, (once + 0.5) / (sizes + 1)), sizes, int(tokens), words)

    def token_scores(self, before: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after a word of class ``before``."""
        known = np.minimum(classes, CLASSES - 1)
        gives = (1 - self.unknown[known]) * counts / np.maximum(self.sizes[known], 1)
        return np.log10(np.where(counts > 0, self.follows[before, known] * gives, (self.follows @ self.unknown)[before]))

    def base_scores(self, counts: np.ndarray) -> np.ndarray:
        """log10 of each token's probability by its own count alone."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


def _scored(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            codes, classes, counts = _tokens(row)
            sizes = np.array(row["sizes"], np.int64)
            firsts = np.cumsum(sizes) - sizes
            before, _ = _neighbours(codes, sizes)
            sums = lambda values: pa.array(np.add.reduceat(values, firsts))
            columns = [
                pa.array(row["ids"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(sizes), sums((counts[codes] > 0).astype(np.int64)),
                sums(model.base_scores(counts)[codes]), sums(model.token_scores(classes[before], classes[codes], counts[codes])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, held_out: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of all documents under a model learned from those that aren't held out.

    Words are runs of anything but ASCII white space, with A-Z in lower case; the end of a text counts as a
    token. By default a document is held out when the CRC-32 of its id leaves 1 when divided by 5. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by word counts alone, half a count added to each), ``score`` and ``perplexity``.

    Null or empty text is its end alone. Rows without an id are held out; rows that share an id are scored
    one by one. Without training documents every word is unknown. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "class-model")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    if held_out is None:
        held_out = F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(held_out, F.lit(True)).alias("held"), F.col(text_col).cast("string").alias("text"))
    chunks = stored(texts.mapInArrow(_chunks, _CHUNK), "chunks")

    seen = chunks.mapInArrow(_chunk_words, "word long, n long, uses binary")
    words = stored(seen.repartition("word").sortWithinPartitions("word").mapInArrow(_merge_words, "word long, n long, uses binary"), "words")
    classes = stored(word_classes(words), "classes")
    remove_own(spark, f"{folder}/words")  # neighbours are only needed to find the classes

    found = chunks.select("chunk", "words").mapInArrow(_chunk_lists, "chunk long, at int, word long").join(classes, "word").select("chunk", "at", "class", "n")
    known = stored(chunks.drop("words").groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_looked_up, _CHUNK.replace("words binary, ", "") + ", known binary"), "known")

    sizes, once, vocabulary = np.zeros(CLASSES), np.zeros(CLASSES), 0
    for row in classes.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count("*").alias("words")).collect():
        sizes[row["class"]], once[row["class"]] = row.n, row.once
        vocabulary += row.words
    model = ClassModel.fitted(_table(known.mapInArrow(_transitions, "cell long, n double"), CLASSES + 1, CLASSES), sizes, once, vocabulary)
    scores = known.mapInArrow(lambda b: _scored(b, model), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
