"""Which words tell toxic documents from clean ones, as statistics that trees can be fitted to.

Insults take many endings, so words count by their beginnings. Every beginning is hashed to one of
TERMS numbers, and its weight says how much more often toxic documents hold it than clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakeweave.llm.texts import byte_codes, span_hashes, text_buffer, text_chunks, word_spans

TERM_BITS = 18
TERMS = 1 << TERM_BITS
PREFIX_BYTES = (3, 5, 7)  # of UTF-8; a shorter word counts whole
#: Statistics of a text: mean weight of its words, their sum over the root of their number, the largest.
STATISTICS = ("mean_weight", "root_weight", "top_weight")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word the number of its text, and a row of terms for each of PREFIX_BYTES."""
    starts, ends, firsts = word_spans(data, offsets)
    codes = byte_codes(_LOWER[data])
    hashes = [span_hashes(codes, starts, np.minimum(starts + size, ends)) for size in PREFIX_BYTES]
    terms = np.stack(hashes) >> np.uint64(64 - TERM_BITS)
    return np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)), terms.astype(np.int64)


def count_terms(sample: DataFrame) -> np.ndarray:
    """How many texts of each group hold each term; the last column counts all texts of the group.

    ``sample`` has a ``text`` and a ``term_group`` from 0 to 3. The result has TERMS + 1 columns at
    any size of the sample.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, TERMS + 1), np.int64)
        for batch in batches:
            group = batch.column(1).to_numpy()
            total[:, TERMS] += np.bincount(group, minlength=4)
            for first, data, offsets in text_chunks(*text_buffer(batch.column(0))):
                text, terms = word_terms(data, offsets)
                text, terms = np.divmod(np.unique(text * TERMS + terms), TERMS)
                total += np.bincount(group[first + text] * (TERMS + 1) + terms, minlength=total.size).reshape(total.shape)
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (seen, *total[:, seen])], ["term", "g0", "g1", "g2", "g3"])

    groups = ["g0", "g1", "g2", "g3"]
    counted = sample.select("text", F.col("term_group").cast("long")).mapInArrow(count, "term long, g0 long, g1 long, g2 long, g3 long")
    sums = counted.groupBy("term").agg(*[F.sum(g).alias(g) for g in groups]).toPandas()
    out = np.zeros((4, TERMS + 1), np.int64)
    out[:, sums["term"].to_numpy(np.int64)] = sums[groups].to_numpy(np.int64).T
    return out


def term_weights(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of each term in toxic texts, less two standard errors; 0 where that leaves nothing."""
    clean, toxic = clean + 0.5, toxic + 0.5
    odds = np.log(toxic[:-1] / toxic[-1]) - np.log(clean[:-1] / clean[-1])
    return np.maximum(odds - 2 * np.sqrt(1 / toxic[:-1] + 1 / clean[:-1]), 0).astype(np.float32)


def weight_statistics(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """STATISTICS of each text; a word weighs as much as its heaviest beginning, no word weighs 0."""
    texts = len(offsets) - 1
    text, terms = word_terms(data, offsets)
    weight = weights[terms].max(0)
    words = np.maximum(np.bincount(text, minlength=texts), 1)
    total, top = np.bincount(text, weight, minlength=texts), np.zeros(texts)
    np.maximum.at(top, text, weight)
    return np.stack([total / words, total / np.sqrt(words), top], 1)
