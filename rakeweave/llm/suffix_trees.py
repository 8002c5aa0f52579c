"""Removing passages of words that an earlier document holds, with suffix trees.

Suffixes are split by the words they begin with into groups that fit a task. Each group grows its
own tree from the top: the children of a node are the distinct next words below it. A node deeper
than the window length with leaves of several documents is a repeated passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rakeweave.llm.repeats import Unit, removed_units, repeated_spans, text_tags
from rakeweave.llm.texts import text_buffer, text_chunks, word_spans

ANCHOR_WORDS = 4
SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def suffix_tree(suffixes: np.ndarray) -> Callable[[int], np.ndarray]:
    """The tree over rows of words, as the node that each suffix passes at any depth."""
    nodes = [np.zeros(len(suffixes), np.int64)]
    for depth in range(suffixes.shape[1]):
        _, word = np.unique(suffixes[:, depth], return_inverse=True)
        _, child = np.unique(nodes[-1] * (len(suffixes) + 1) + word, return_inverse=True)
        nodes.append(child)
    return nodes.__getitem__


def _kept_words(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        words, removed, kept, digests = [], [], [], []
        for first, part, cuts in text_chunks(data, offsets):
            starts, ends, firsts = word_spans(part, cuts)
            spans = batch.column(2).slice(first, len(cuts) - 1)
            gone = removed_units(spans, text_tags(part, cuts), firsts)
            words.append(np.diff(firsts))
            dropped = np.concatenate([[0], np.cumsum(gone)])[firsts]
            removed.append(np.diff(dropped))
            stay = np.flatnonzero(~gone)
            # every kept word with one space behind it, copied in one go
            sizes = ends[stay] - starts[stay] + 1
            after = np.concatenate([[0], np.cumsum(sizes)])
            source = np.arange(after[-1]) + np.repeat(starts[stay] - after[:-1], sizes)
            joined = np.append(part, np.uint8(32))[source] if len(source) else np.zeros(0, np.uint8)
            joined[after[1:] - 1] = 32
            joined = joined.tobytes()
            bounds = after[firsts - dropped]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                text = joined[a : max(a, b - 1)]
                digests.append(hashlib.sha256(text).hexdigest())
                kept.append(text.decode() if with_text else None)
        if digests:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), np.concatenate(words), np.concatenate(removed), pa.array(kept, pa.string()), pa.array(digests)],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13, with_text: bool = True) -> DataFrame:
    """Each document without the words of passages that a document with a smaller id also holds.

    A word goes when some run of ``length`` words over it occurs in a document with a smaller id.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by one space;
    null without ``with_text``) and ``kept_sha256`` of that text. Null text has no words. Rows
    without an id, and repeats within one document, are kept whole. Other columns are left out.
    """
    unit = Unit(words=True, length=length, gram=min(ANCHOR_WORDS, length))
    texts, spans = repeated_spans(docs, id_col, text_col, unit, suffix_tree)
    return texts.join(spans, "doc", "left").mapInArrow(lambda batches: _kept_words(batches, with_text), SCHEMA)
