"""Packing tokenised documents into sequences of a fixed length, planned on the length histogram.

Few-document *patterns* of lengths that fill a sequence are enumerated, and non-negative least
squares fits how often each is used to the histogram of piece lengths. Rounded down, they place most
pieces; the rest is packed best fit first. The plan works on lengths alone, so it is as large as
the sequence length allows and not as the corpus; pieces then take their places by rank.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rakeweave.llm.texts import byte_codes, span_hashes, text_buffer, text_chunks, word_spans
from rakeweave.storage import scratch_path

END = 0  # the id behind every document
CACHED_WORDS, CACHED_IDS = 1 << 20, 6  # words that a worker remembers, and ids of each at most
_GROUP_WORDS = 1 << 17
_BATCH_WORDS = 1 << 13  # the tokenizer's results take far more memory than the ids in them
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class WordEncoder:
    """Token ids of words, remembered in a table of fixed size.

    For tokenizers that split at white space before anything else, so that a text's ids are its
    words' ids in a row. A word's hash says where it is kept; a newer word there takes its place.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = np.zeros(CACHED_WORDS, np.uint64)
        self.counts = np.zeros(CACHED_WORDS, np.uint8)  # 0 where no word is kept
        self.ids = np.zeros((CACHED_WORDS, CACHED_IDS), np.uint32)

    def encode(self, hashes: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, the first of them END, and for every word where its own begin and how many they are."""
        distinct, first, member = np.unique(hashes, return_index=True, return_inverse=True)
        slot = (distinct % np.uint64(CACHED_WORDS)).astype(np.int64)
        counts = np.where(self.words[slot] == distinct, self.counts[slot], 0).astype(np.int64)
        old, new = np.flatnonzero(counts), np.flatnonzero(counts == 0)
        held = self.ids[slot[old]][np.arange(CACHED_IDS) < counts[old, None]]
        batches = np.split(first[new], range(_BATCH_WORDS, len(new), _BATCH_WORDS))
        fresh, sizes = zip(*(self._tokens(data, begins[part], ends[part]) for part in batches))
        ids = np.concatenate([np.array([END], np.uint32), held, *fresh])
        counts[new] = np.concatenate(sizes)
        order = np.append(old, new)
        starts = np.zeros(len(distinct), np.int64)
        starts[order] = 1 + np.cumsum(counts[order]) - counts[order]

        kept = new[(counts[new] > 0) & (counts[new] <= CACHED_IDS)]
        places, at = np.unique(slot[kept], return_index=True)
        kept = kept[at]
        self.words[places], self.counts[places] = distinct[kept], counts[kept]
        self.ids[places] = ids[np.minimum(starts[kept, None] + np.arange(CACHED_IDS), len(ids) - 1)]
        return ids, starts[member], counts[member]

    def _tokens(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these words in a row, and how many each word has."""
        texts = [data[a:b].tobytes().decode() for a, b in zip(begins.tolist(), ends.tolist())]
        codes = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for c in codes for i in c], np.uint32), np.fromiter(map(len, codes), np.int64, len(codes))


_encoder = functools.cache(WordEncoder)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path)

    def cut(data: np.ndarray, docs: np.ndarray, words: list) -> pa.RecordBatch:
        hashes, begins, ends, sizes = (np.concatenate(x) for x in zip(*words))
        known, starts, counts = encoder.encode(hashes, data, begins, ends)
        behind = np.cumsum(sizes)
        starts, counts = np.insert(starts, behind, 0), np.insert(counts, behind, 1)  # the end after each document
        after = np.cumsum(counts)
        ids = known[np.arange(after[-1]) + np.repeat(starts - (after - counts), counts)]
        stops = after[behind + np.arange(len(sizes))]
        rows: list[list] = [[], [], [], [], [], []]
        for doc, a, b in zip(docs.tolist(), np.append(0, stops[:-1]).tolist(), stops.tolist()):
            for number, start in enumerate(range(a, b, capacity)):
                own = ids[start : min(b, start + capacity)].tobytes()
                for column, value in zip(rows, (doc, number, start - a, len(own) // 4, zlib.crc32(own), own if with_ids else None)):
                    column.append(value)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    for batch in batches:
        docs = np.array(batch.column(0).to_pylist(), object)
        data, offsets = text_buffer(batch.column(1))
        words, begun, total = [], 0, 0
        for first, part, cuts in text_chunks(data, offsets):
            begins, ends, firsts = word_spans(part, cuts)
            base = offsets[first]
            words.append((span_hashes(byte_codes(part), begins, ends), begins + base, ends + base, np.diff(firsts)))
            total += len(begins)
            if total >= _GROUP_WORDS:
                done = first + len(cuts) - 1
                yield cut(data, docs[begun:done], words)
                words, begun, total = [], done, 0
        if words:
            yield cut(data, docs[begun:], words)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every document's ids and an end mark, cut into pieces of ``capacity`` only where they are longer."""
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(lambda batches: _pieces(batches, tokenizer, capacity, with_ids), PIECES)


def _patterns(counts: np.ndarray, capacity: int, choices: int = 6) -> np.ndarray:
    """Patterns of two and three lengths that fill a sequence; 0 stands for no third piece."""
    present = np.flatnonzero(counts)
    present = present[present < capacity]
    if not len(present):
        return np.zeros((0, 3), np.int64)
    weight = np.cumsum(counts[present])
    middle = present[np.searchsorted(weight, weight[-1] * (np.arange(choices) + 0.5) / choices)]
    first = np.repeat(present, len(middle) + 1)
    second = np.tile(np.append(middle, 0), len(present))
    room = capacity - first - second
    fits = room > 0
    first, second, room = first[fits], second[fits], room[fits]
    at = np.searchsorted(present, room, "right") - 1
    third = np.where(at >= 0, present[at], 0)
    rows = np.sort(np.stack([first, second, third], 1), 1)[:, ::-1]
    return np.unique(rows[rows.sum(1) >= capacity * 0.995], axis=0)


def fit_patterns(counts: np.ndarray, patterns: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each pattern, by non-negative least squares against the histogram.

    Each round scales every use by the ratio of wanted to used pieces over its pattern, which never
    leaves the non-negative numbers and never raises the squared error.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    pull = wanted[patterns].sum(1)
    uses = np.full(len(patterns), wanted.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(uses, 3), len(counts))
        used[0] = 0
        uses *= pull / np.maximum(used[patterns].sum(1), 1e-12)
    return uses


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for a histogram of lengths, as (lengths in a sequence, number of such sequences)."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    patterns = _patterns(left, capacity)
    if len(patterns):
        uses = np.floor(fit_patterns(left, patterns)).astype(np.int64)
        for k in np.argsort(-uses, kind="stable"):
            if not uses[k]:
                break
            lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            n = int(min(uses[k], (left[lengths] // times).min()))
            if n:
                left[lengths] -= n * times
                plan.append((tuple(int(x) for x in patterns[k] if x), n))
    # Best fit for the rest, longest first; sequences with one content are handled as one.
    room = np.zeros(capacity + 1, np.int64)
    open_: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]

    def put(lengths: tuple[int, ...], n: int, space: int) -> None:
        if n:
            open_[space].append((lengths, n))
            room[space] += n

    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            fitting = room[length:] > 0
            if fitting.any():
                space = length + int(fitting.argmax())
                lengths, n = open_[space].pop()
                room[space] -= n
                used = min(n, todo)
                put(lengths, n - used, space)
                put((*lengths, length), used, space - length)
                todo -= used
            else:
                each = min(capacity // length, todo)
                put((length,) * each, todo // each, capacity - each * length)
                todo %= each
    return plan + [group for groups in open_ for group in groups]


def _placed(batches: Iterator[pa.RecordBatch], slots: np.ndarray, at: int) -> Iterator[pa.RecordBatch]:
    """`slots`: length, first rank, first sequence, offset; sorted by length and rank."""
    key = slots[:, 0] * (1 << 44) + slots[:, 1]
    for batch in batches:
        length, rank = batch.column(at).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
        slot = slots[np.searchsorted(key, length * (1 << 44) + rank, "right") - 1]
        columns = [*batch.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``ids`` (little-endian 32-bit; null without ``with_ids``),
    ``sequence_id`` and ``offset`` in that sequence. ``tokenizer`` is the path of a tokenizer file that
    every executor can read. A document without text is a single end mark. Repeated rows are packed
    each; rows without an id keep a null ``doc_id``. Other columns are left out.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "pieces")
    tokenized_pieces(docs, tokenizer, capacity, id_col, text_col, with_ids).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    slots, sequence, ranks = [], 0, np.zeros(capacity + 1, np.int64)
    for lengths, n in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, ranks[length], sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(slots) or [(0, 0, 0, 0)], np.int64)

    # The rank of a piece among those of its length, counted in parts so that no length is one group.
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    parted = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        parted.withColumn("own", F.row_number().over(own)).join(sizes, ["length", "part"])
        .select(*pieces.columns, (F.col("own") - 1 + F.col("before")).cast("long").alias("rank"))
    )
    place = pieces.columns.index("length")
    return ranked.mapInArrow(lambda batches: _placed(batches, table, place), f"{PIECES}, sequence_id long, offset long")
