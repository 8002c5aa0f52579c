"""Dropping lines that an earlier document holds, with levelled sorted runs of line hashes.

Every line key ever seen is kept once, as a hash with the id of the document that held it first,
in *runs*: Parquet tables sorted by hash. A new batch of documents is merge-joined with the runs;
keys that no run has become a run of their own. When a level has ``fanout`` runs they are merged
into one run of the next level, so the number of runs stays logarithmic in the number of batches.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakeweave.storage import scratch_path

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["high", "low"]  # 96 bits of hash
BATCH_LINES = 1 << 18  # lines from which on every doubling adds a batch


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, no case (ASCII only)."""
    line = F.btrim(line, F.lit(_SPACE))
    # `lower` is much faster and the same where every character is one byte
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


class LineRuns:
    """The keys of all lines seen so far, in levels of sorted runs under one folder.

    A run is written once and never changed. Runs that were merged stay on disk until the folder
    is removed by its owner, so a job that still reads them can be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark = spark
        self.folder = folder or scratch_path(spark, "line-runs")
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def seen(self) -> DataFrame | None:
        """All keys with the id that held each first; None before the first batch."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def _write(self, keys: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self._written}"
        keys.sortWithinPartitions(*KEY).write.parquet(path)
        self._written += 1
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, keys: DataFrame) -> None:
        """Adds the keys that no run has yet, then merges full levels."""
        seen = self.seen()
        self._write(keys if seen is None else keys.join(seen, KEY, "left_anti"), 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged, self.levels[level] = self.levels[level], []
                self._write(self.spark.read.parquet(*merged), level + 1)


def _lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line long enough to count, with its key's hash and its place."""
    lines = texts.where("doc is not null").select(
        "doc", F.pmod(F.xxhash64("text"), F.lit(65536)).cast("int").alias("tag"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    )
    keyed = lines.select("doc", "tag", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return keyed.select("doc", "tag", "place", F.xxhash64("key").alias("high"), F.hash("key").alias("low"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int | None = None, runs: LineRuns | None = None,
    counts: tuple[str, str] | None = None,
) -> DataFrame:
    """The documents without lines that a document with a smaller id also holds.

    Lines are equal when their keys (``line_key``) are; keys under ``min_chars`` characters never
    count. The documents go through ``runs`` in ``batches`` ranges of ids; by default their number grows
    with the logarithm of the number of lines, as every batch reads all runs. Runs from earlier calls
    take part too, as documents that came first. All columns are kept, with the remaining lines
    in ``text_col``; ``counts`` names two columns to add, for lines before and lines dropped. Null text
    is one empty line and stays null when nothing is dropped. Rows without an id are not changed and
    not remembered. Rows that share an id count as one document with several texts.
    """
    runs = runs or LineRuns(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    stored = scratch_path(docs.sparkSession, "lines")
    _lines(texts, min_chars).write.parquet(stored)  # hashes only, so the texts are cut and trimmed once
    lines = docs.sparkSession.read.parquet(stored)
    low, high, count = lines.agg(F.min("doc"), F.max("doc"), F.count("*")).first()
    if low is not None:
        batches = batches or 2 + (count // BATCH_LINES).bit_length()
        edges = [low + (high + 1 - low) * k // batches for k in range(batches + 1)]
        for start, end in zip(edges, edges[1:]):
            if start < end:
                batch = lines.where(F.col("doc").between(start, end - 1))
                runs.add(batch.groupBy(*KEY).agg(F.min("doc").alias("first")))
    seen = runs.seen()
    if seen is None:
        seen = docs.sparkSession.createDataFrame([], "high long, low int, first long")
    dropped = (
        lines.join(seen, KEY).where("doc > first")
        .groupBy("doc", "tag").agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    # The list of places becomes a flag for each line: false, ..., false, true for every place.
    gap = lambda place, k: place - F.coalesce(F.when(k > 0, F.get("_places", k - 1)), F.lit(-1)) - 1
    flags = F.flatten(F.transform("_places", lambda p, k: F.concat(F.array_repeat(F.lit(False), gap(p, k)), F.array(F.lit(True)))))
    text = F.coalesce(F.col("_row")[text_col].cast("string"), F.lit(""))
    kept = F.filter(F.split(text, "\n", -1), lambda _, k: ~F.coalesce(F.get("_flags", k), F.lit(False)))
    out = (
        docs.select(F.struct(*docs.columns).alias("_row"))
        .withColumns({"_doc": F.col("_row")[id_col].cast("long"), "_tag": F.pmod(F.xxhash64(text), F.lit(65536)).cast("int")})
        .join(dropped.select(F.col("doc").alias("_doc"), F.col("tag").alias("_tag"), F.col("places").alias("_places")), ["_doc", "_tag"], "left")
        .withColumn("_flags", flags)
    )
    columns = [
        (F.when(F.col("_places").isNull(), F.col("_row")[c]).otherwise(F.array_join(kept, "\n")) if c == text_col else F.col("_row")[c]).alias(c)
        for c in docs.columns
    ]
    if counts:
        columns += [
            F.size(F.split(text, "\n", -1)).cast("long").alias(counts[0]),
            F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias(counts[1]),
        ]
    return out.select(*columns)
