"""Finding every stretch of text that an earlier document also holds.

A *window* is ``length`` consecutive units (words or bytes) of one document. A unit is repeated
when some window over it also occurs in a document with a smaller id. Sending every window
through a shuffle would cost many times the input, so the search goes by *anchors*: within each
window the gram with the smallest hash is an anchor, and equal windows have equal anchors.

1. Anchors are dealt out by hash. Those whose gram occurs in one document only are dropped; on
   ordinary text that is nearly all of them.
2. Around each remaining anchor its document sends a *context*: the units that windows through
   the anchor can cover. Equal contexts of one batch are sent once, for their smallest id, so a
   passage that a third of all documents share costs a row for each batch.
3. An index over the suffixes that begin at the anchors, and over the text before them, tells
   which windows are equal. The index is the caller's: a suffix tree or a suffix array.

Rows without an id take no part. Rows that share an id count as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakeweave.llm.texts import (
    byte_codes,
    gram_hashes,
    mixed,
    pack,
    span_hashes,
    text_buffer,
    text_chunks,
    unpack,
    word_spans,
)

BUCKETS_PER_PARTITION = 4  # at least so many groups for each shuffle partition, so that partitions come out even
BUCKET_BYTES = 1 << 22  # text for each group at most, on average, so that groups fit a task however much text there is
_SHARED = np.uint32(0xFFFFFFFF)  # instead of a position: known to be shared, asks for no answer
_WORD_BITS = np.uint64((1 << 40) - 1)

# Given a row of units for each suffix: the number of a suffix's first `depth` units among all
# suffixes, equal exactly where those units are equal, for any depth asked for.
Index = Callable[[np.ndarray], Callable[[int], np.ndarray]]


@dataclass(frozen=True)
class Unit:
    """What windows are counted in, and how long windows and anchors are."""

    words: bool
    length: int
    gram: int

    @property
    def before(self) -> int:
        return self.length - self.gram

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One integer for each unit, and where each text's units begin."""
        if not self.words:
            return data, offsets
        starts, ends, firsts = word_spans(data, offsets)
        return span_hashes(byte_codes(data), starts, ends) & _WORD_BITS, firsts


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def anchors(codes: np.ndarray, offsets: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes such that every window holds one, chosen by its content alone."""
    width = unit.before + 1
    if len(codes) < unit.length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = gram_hashes(codes if unit.words else byte_codes(codes), unit.gram)
    rank = (grams >> np.uint64(32)).astype(np.uint32)
    across = (offsets[1:, None] - np.arange(1, unit.gram)).ravel()
    rank[across[(across >= 0) & (across < len(rank))]] = _SHARED  # grams over two texts
    least = np.zeros(len(rank) + width - 1, np.uint32)
    least[width - 1 : len(rank)] = _sliding(np.minimum, rank, width)
    at = np.flatnonzero((_sliding(np.maximum, least, width) == rank) & (rank != _SHARED))
    return at, grams[at]


def _payload(buckets: np.ndarray, order: np.ndarray, *columns: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Columns cut by bucket and packed; `order` sorts by bucket."""
    sorted_buckets = buckets[order]
    cuts = np.flatnonzero(np.diff(sorted_buckets)) + 1
    firsts = np.concatenate([[0], cuts]) if len(order) else cuts
    lasts = np.append(cuts, len(order))
    columns = [c[order] for c in columns]
    return (
        [int(sorted_buckets[a]) for a in firsts],
        [pack(*(c[a:b] for c in columns)) for a, b in zip(firsts, lasts)],
    )


def _batch_anchors(batches: Iterator[pa.RecordBatch], unit: Unit, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        data, offsets = text_buffer(batch.column(1))
        found = []
        for first, part, cuts in text_chunks(data, offsets):
            codes, firsts = unit.codes(part, cuts)
            at, grams = anchors(codes, firsts, unit)
            row = np.searchsorted(firsts, at, "right") - 1
            found.append((grams, row + first, (at - firsts[row]).astype(np.uint32)))
        if not found:
            continue
        grams, rows, places = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(grams, kind="stable")
        grams, rows, places = grams[order], rows[order], places[order]
        begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else order
        sizes = np.diff(np.append(begins, len(grams)))
        shared = np.repeat(rows[begins] != rows[begins + sizes - 1], sizes) if len(grams) else np.zeros(0, bool)
        one = np.zeros(len(grams), bool)
        one[begins] = True
        sent = ~shared | one
        places_sent = np.where(shared, _SHARED, places)[sent]
        group = (grams[sent] % np.uint64(buckets)).astype(np.int64)
        docs, low = ids[rows], (grams >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((docs[sent], group))
        keys, values = _payload(group, order, low[sent], docs[sent], places_sent)
        if shared.any():  # already known: only passed on
            known = np.lexsort((places[shared], docs[shared]))
            keys.append(-1 - int(docs[0]) % buckets)
            values.append(pack(docs[shared][known], places[shared][known]))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(values, pa.binary())], ["bucket", "data"])


def _shared_anchors(group: pa.Table) -> pa.Table:
    """Positions of the anchors whose gram more than one batch has sent."""
    values = group.column("data").to_pylist()
    if group.column("bucket")[0].as_py() < 0:
        docs, places = (np.concatenate(x) for x in zip(*(unpack(v, np.int64, np.uint32) for v in values)))
    else:
        parts = [unpack(v, np.uint32, np.int64, np.uint32) for v in values]
        grams, docs, places = (np.concatenate(x) for x in zip(*parts))
        batch = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        order = np.argsort(grams, kind="stable")
        grams, docs, places, batch = grams[order], docs[order], places[order], batch[order]
        begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        sizes = np.diff(np.append(begins, len(grams)))
        wanted = np.repeat(batch[begins] != batch[begins + sizes - 1], sizes) & (places != _SHARED)
        docs, places = docs[wanted], places[wanted]
    return pa.table({"doc": docs, "place": places.astype(np.int32)})


def _text_tag(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two bytes that tell apart texts under one id."""
    return (span_hashes(byte_codes(data), offsets[:-1], offsets[1:]) & np.uint64(0xFFFF)).astype(np.uint16)


def _contexts(batches: Iterator[pa.RecordBatch], unit: Unit, buckets: int) -> Iterator[pa.RecordBatch]:
    """Around every shared anchor, the units that windows through it can cover."""
    width, before = unit.length + unit.before, unit.before
    for batch in batches:
        marked = batch.filter(batch.column(2).is_valid())
        if not len(marked):
            continue
        ids = marked.column(0).to_numpy()
        data, offsets = text_buffer(marked.column(1))
        lists = marked.column(2)
        places = lists.flatten().to_numpy().astype(np.int64)
        counts = np.diff(lists.offsets.to_numpy())
        bounds = np.concatenate([[0], np.cumsum(counts)])
        rows = np.repeat(np.arange(len(ids)), counts)
        found = []
        for first, part, cuts in text_chunks(data, offsets):
            codes, firsts = unit.codes(part, cuts)
            own = slice(bounds[first], bounds[first + len(cuts) - 1])
            row = rows[own] - first
            at = places[own] + firsts[row]
            inside = at + unit.gram <= firsts[row + 1]
            row, at = row[inside], at[inside]
            left = np.minimum(at - firsts[row], before)
            right = np.minimum(firsts[row + 1] - at, unit.length)
            fits = left + right >= unit.length
            row, at, left, right = row[fits], at[fits], left[fits], right[fits]
            padded = np.concatenate([np.zeros(before, codes.dtype), codes, np.zeros(unit.length, codes.dtype)])
            units = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
            step = np.arange(width)
            units[(step < before - left[:, None]) | (step >= before + right[:, None])] = 0
            grams = gram_hashes(codes if unit.words else byte_codes(codes), unit.gram)[at]
            found.append((units, grams, ids[row + first], _text_tag(part, cuts)[row], at - firsts[row], left, right))
        units, grams, docs, tags, at, left, right = (np.concatenate(x) for x in zip(*found))
        if not len(docs):
            continue
        whole = mixed(gram_hashes_of_rows(units) + left.astype(np.uint64) * np.uint64(1000) + right.astype(np.uint64))
        order = np.lexsort((docs, whole))
        new = np.append(True, whole[order][1:] != whole[order][:-1])
        least = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        again = np.zeros(len(docs), bool)
        again[order] = docs[order] > least  # an equal context of a smaller id is at hand
        keys, values = [], []
        if again.any():
            covered = order[again[order]]
            keys.append(-1 - int(docs[0]) % buckets)
            values.append(pack(docs[covered], tags[covered], (at - left)[covered].astype(np.int32), (at + right)[covered].astype(np.int32)))
        rest = np.flatnonzero(~again)
        group = (grams[rest] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((docs[rest], group))
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        for own in np.split(rest[order], cuts):
            keys.append(int(grams[own[0]] % np.uint64(buckets)))
            columns = units[own].T if unit.words else [units[own].ravel()]
            shape = pack(docs[own], tags[own], at[own].astype(np.int32), left[own].astype(np.uint8), right[own].astype(np.uint8))
            body = pack(np.concatenate(columns) if unit.words else columns[0])
            values.append(np.int64(len(shape)).tobytes() + shape + body)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(values, pa.binary())], ["bucket", "data"])


def gram_hashes_of_rows(units: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of a matrix of units."""
    codes = byte_codes(units) if units.dtype == np.uint8 else units
    factors = mixed(np.arange(1, units.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(len(units), np.uint64)
    for k in range(units.shape[1]):
        out = mixed(out ^ codes[:, k]) * factors[k] if units.dtype != np.uint8 else out + mixed(codes[:, k] * factors[k])
    return out


def _covered(units: np.ndarray, docs: np.ndarray, left: np.ndarray, right: np.ndarray, unit: Unit, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """For each context the furthest and the nearest window start before its anchor, of windows
    that a smaller id holds too; -1 where there is none."""
    after = index(units[:, unit.before :])
    ahead = index(units[:, : unit.before][:, ::-1])
    far, near = np.full(len(docs), -1), np.full(len(docs), -1)
    for back in range(unit.before + 1):
        rows = np.flatnonzero((left >= back) & (right >= unit.length - back))
        if len(rows) < 2:
            continue
        key = after(unit.length - back)[rows].astype(np.int64) * (len(docs) + 1) + ahead(back)[rows]
        order = np.lexsort((docs[rows], key))
        new = np.append(True, key[order][1:] != key[order][:-1])
        own = docs[rows[order]]
        hit = rows[order[own > own[np.flatnonzero(new)][np.cumsum(new) - 1]]]
        far[hit] = back
        near[hit] = np.where(near[hit] < 0, back, near[hit])
    return far, near


def _repeated_spans(group: pa.Table, unit: Unit, index: Index) -> pa.Table:
    values = group.column("data").to_pylist()
    if group.column("bucket")[0].as_py() < 0:
        parts = [unpack(v, np.int64, np.uint16, np.int32, np.int32) for v in values]
        docs, tags, begin, end = (np.concatenate(x) for x in zip(*parts))
    else:
        parts = []
        width = unit.length + unit.before
        for v in values:
            size = int(np.frombuffer(v[:8], np.int64)[0])
            shape = unpack(v[8 : 8 + size], np.int64, np.uint16, np.int32, np.uint8, np.uint8)
            (flat,) = unpack(v[8 + size :], np.uint64 if unit.words else np.uint8)
            units = flat.reshape(width, -1).T if unit.words else flat.reshape(-1, width)
            parts.append((units, *shape))
        units, docs, tags, at, left, right = (np.concatenate(x) for x in zip(*parts))
        far, near = _covered(units, docs, left, right, unit, index)
        hit = far >= 0
        docs, tags = docs[hit], tags[hit]
        begin, end = (at - far)[hit], (at - near)[hit] + unit.length
    order = np.lexsort((begin, tags, docs))
    docs, tags, begin, end = docs[order], tags[order], begin[order], end[order]
    return pa.table({"doc": docs, "tag": tags.astype(np.int32), "begin": begin.astype(np.int32), "end": end.astype(np.int32)})


def bucket_count(texts: DataFrame) -> int:
    """How many groups the anchors and contexts of ``texts`` are dealt to."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    return max(least, -(-size // BUCKET_BYTES))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, unit: Unit, index: Index) -> tuple[DataFrame, DataFrame]:
    """The texts dealt out by id, and for each id its repeated spans in units.

    Returns ``(texts, spans)``: ``texts`` has ``doc`` and ``text``; ``spans`` has ``doc`` and a list
    ``spans`` of (tag, begin, end). Spans of one document may overlap. Joining the two on ``doc``
    reuses the one shuffle of the texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    buckets = bucket_count(texts)
    dealt = "bucket int, data binary"
    marks = (
        texts.where("doc is not null")
        .mapInArrow(lambda batches: _batch_anchors(batches, unit, buckets), dealt)
        .groupBy("bucket")
        .applyInArrow(_shared_anchors, "doc long, place int")
        .groupBy("doc")
        .agg(F.collect_list("place").alias("places"))
    )
    spans = (
        texts.join(marks, "doc", "left")
        .mapInArrow(lambda batches: _contexts(batches, unit, buckets), dealt)
        .groupBy("bucket")
        .applyInArrow(lambda group: _repeated_spans(group, unit, index), "doc long, tag int, begin int, end int")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("tag", "begin", "end")).alias("spans"))
    )
    return texts, spans


def removed_units(spans: pa.ListArray, tags: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether each unit of a run of texts lies in one of its text's spans."""
    counts = np.diff(spans.offsets.to_numpy())
    counts = np.where(spans.is_valid().to_numpy(zero_copy_only=False), counts, 0)
    flat = spans.flatten()
    rows = np.repeat(np.arange(len(spans)), counts)
    own = flat.field("tag").to_numpy() == tags[rows]
    rows = rows[own]
    begin = np.minimum(flat.field("begin").to_numpy()[own] + firsts[rows], firsts[rows + 1])
    end = np.minimum(flat.field("end").to_numpy()[own] + firsts[rows], firsts[rows + 1])
    depth = np.bincount(begin, minlength=firsts[-1] + 1) - np.bincount(end, minlength=firsts[-1] + 1)
    return np.cumsum(depth)[:-1] > 0


def text_tags(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _text_tag(data, offsets).astype(np.int32)
