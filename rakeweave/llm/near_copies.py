"""Near copies by a chosen-path set similarity join.

A document is its set of word shingles. Random trees branch on minwise shingles: at every node a
random coordinate or two of the documents' min-hash sketches are chosen, and documents with equal
values go down together. Similar documents share a leaf of some tree with high probability, others
hardly ever. Nodes small enough are compared exhaustively on sketches, larger ones branch on.
What the sketches suggest is then decided on the full sets.

Documents with equal sets are joined as one and told apart again at the end, and every comparison
of a group leaves a link to one of its members instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakeweave.llm.components import connected_components
from rakeweave.llm.texts import byte_codes, gram_hashes, mixed, span_hashes, text_buffer, text_chunks, word_spans
from rakeweave.storage import scratch_path

SKETCH = 64  # min-hash values of a document
TREES = 12  # finds a pair of similarity 0.8 with a chance of over 0.999
DEEP_TREES = 40  # does so at the deeper levels too, which fewer common nodes reach
SHALLOW, DEEP = 4, 10  # levels before nodes are compared, and before those too large then are
NODE_DOCS = 256  # documents of a node compared exhaustively
GROUP_ROWS = 1 << 18  # documents in nodes, each counted once a node, that are compared in one call
BLOCK_DOCS = 2048  # documents whose full sets meet at once
PIVOTS = 8  # documents of a larger suggested group that meet all others first
FILTER_WORDS = 1 << 20  # 64-bit words of the set of ids that texts are filtered by

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIERS = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as hashes, and where each text's begin.

    A text with fewer than ``size`` words has all its words as one shingle; one without words has none.
    """
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(byte_codes(_LOWER[data]), starts, ends)
    texts = len(offsets) - 1
    row = np.repeat(np.arange(texts), np.diff(firsts))
    whole = np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :]) if len(row) >= size else np.zeros(0, np.int64)
    short = np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < size))
    shingles = np.concatenate([gram_hashes(words, size)[whole], span_hashes(words, firsts[short], firsts[short + 1])])
    row = np.concatenate([row[whole], short])
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])) if len(row) else np.zeros(0, bool)
    return shingles[new], np.searchsorted(row[new], np.arange(texts + 1))


def sketches(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """SKETCH min-hash values for each set that isn't empty."""
    full = firsts[:-1][np.diff(firsts) > 0]
    out = np.zeros((len(full), SKETCH), np.uint32)
    for k, factor in enumerate(_MULTIPLIERS if len(full) else ()):
        out[:, k] = np.minimum.reduceat(((shingles ^ (shingles >> np.uint64(29))) * factor) >> np.uint64(32), full)
    return out


def chosen_paths(sketch: np.ndarray, rows: np.ndarray, nodes: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes ``levels`` below ``nodes`` that documents reach: row of the document, node.

    A node branches on one coordinate, every fourth on two: 1.25 on average, so that of a pair
    with similarity 0.8 one common node stays on average, however deep the tree.
    """
    for _ in range(levels):
        twice = np.flatnonzero(nodes % np.uint64(4) == 0)
        second = np.append(np.zeros(len(nodes), np.uint64), np.ones(len(twice), np.uint64))
        rows, nodes = np.append(rows, rows[twice]), np.append(nodes, nodes[twice])
        choice = mixed(nodes + second * np.uint64(0x632BE59BD9B4E019))
        value = sketch[rows, (choice % np.uint64(SKETCH)).astype(np.int64)]
        nodes = mixed(choice + value.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return rows, nodes


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        counts, keys, values = [], [], []
        for _, part, cuts in text_chunks(data, offsets):
            shingles, firsts = shingle_sets(part, cuts, size)
            counts.append(np.diff(firsts))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(k)))]) for k in (1, 2)]
            keys.append(np.stack([(s[firsts[1:]] - s[firsts[:-1]]).view(np.int64) for s in sums]))
            rows = iter(sketches(shingles, firsts))
            values += [next(rows).tobytes() if n else None for n in counts[-1]]
        if counts:
            high, low = np.concatenate(keys, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts)), pa.array(high), pa.array(low), pa.array(values, pa.binary())], ["doc", "n", "high", "low", "sketch"])


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SKETCH)


def _paths(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    """The nodes SHALLOW levels down in the first ``trees`` trees."""
    for batch in batches:
        roots = mixed(np.repeat(np.arange(1, trees + 1, dtype=np.uint64), batch.num_rows))
        rows, nodes = chosen_paths(_sketch_matrix(batch.column(1)), np.tile(np.arange(batch.num_rows), trees), roots, SHALLOW)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(nodes.view(np.int64))], ["doc", "node"])


def _deeper_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes DEEP levels down below given nodes of documents."""
    for batch in batches:
        nodes = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
        rows, nodes = chosen_paths(_sketch_matrix(batch.column(1)), np.arange(batch.num_rows), nodes, DEEP - SHALLOW)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(nodes.view(np.int64))], ["doc", "node"])


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``count`` numbers is linked with over edges (a, b)."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _alike_in_nodes(group: pa.Table, percent: int) -> pa.Table:
    """Links among documents that share a node and whose sketches are nearly as similar as asked for."""
    group = group.sort_by([("node", "ascending"), ("doc", "ascending")])
    node, docs = group.column("node").to_numpy(), group.column("doc").to_numpy()
    small = np.frombuffer(b"".join(group.column("low_sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
    share = percent / 100
    least = SKETCH * share - 3.5 * np.sqrt(SKETCH * share * (1 - share))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, len(node)):
        first = np.flatnonzero(node[step:] == node[:-step])
        if not len(first):
            break
        first = first[(small[first] == small[first + step]).sum(1) >= least]
        left.append(first)
        right.append(first + step)
    # Only what is linked with what matters, so all nodes of the call leave one link a document.
    docs, own = np.unique(docs, return_inverse=True)
    root = _roots(len(docs), own[np.concatenate(left)], own[np.concatenate(right)])
    linked = root != np.arange(len(docs))
    return pa.table({"a": docs[linked], "b": docs[root[linked]]})


def linked_sets(shingles: np.ndarray, firsts: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set it is linked with, over any number of links.

    A set visited is compared with all sets not yet reached, so a group of near copies takes about
    as many comparisons as it has members.
    """
    sizes = np.diff(firsts)
    root = np.full(len(sizes), -1)
    _, tokens = np.unique(shingles, return_inverse=True)
    marked = np.zeros(len(tokens) + 1, np.int64)
    for start in range(len(sizes)):
        if root[start] >= 0:
            continue
        root[start], waiting = start, [start]
        while waiting and (root < 0).any():
            own = waiting.pop()
            marked[tokens[firsts[own] : firsts[own + 1]]] = 1
            common = np.add.reduceat(marked[tokens], firsts[:-1])
            marked[tokens[firsts[own] : firsts[own + 1]]] = 0
            near = np.flatnonzero((root < 0) & (100 * common >= percent * (sizes + sizes[own] - common)))
            root[near] = start
            waiting += near.tolist()
    return root


def _confirmed(group: pa.Table, size: int, percent: int) -> pa.Table:
    """Links within each block of a suggested group, decided on full sets."""
    group = group.sort_by([("root", "ascending"), ("block", "ascending"), ("doc", "ascending")]).combine_chunks()
    docs, key = group.column("doc").to_numpy(), np.stack([group.column("root").to_numpy(), group.column("block").to_numpy()], 1)
    cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, stop in zip(np.append(0, cuts).tolist(), np.append(cuts, len(docs)).tolist()):
        sets = [shingle_sets(part, offsets, size) for _, part, offsets in text_chunks(*text_buffer(group.column("text").slice(start, stop - start)))]
        counts = np.concatenate([np.diff(firsts) for _, firsts in sets])
        full = np.flatnonzero(counts)  # a repeated id may also have an empty text
        if len(full) > 1:
            root = linked_sets(np.concatenate([s for s, _ in sets]), np.append(0, np.cumsum(counts[full])), percent)
            a.append(docs[start + full])
            b.append(docs[start + full[root]])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _suggested(reps: DataFrame, percent: int) -> DataFrame:
    """Links between documents that meet in a node and look alike by sketch."""
    spark = reps.sparkSession
    folder = scratch_path(spark, "paths")

    def nodes(paths: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Links within the nodes small enough, and the documents of those too large."""
        paths.write.parquet(f"{folder}/{name}")
        paths = spark.read.parquet(f"{folder}/{name}")
        groups = paths.count() // GROUP_ROWS + 1
        met = paths.join(paths.groupBy("node").agg(F.count("*").alias("size"), F.min("doc").alias("least")).where("size > 1"), "node")
        found = (
            met.where(F.col("size") <= NODE_DOCS).select("doc", "node").join(reps.select("doc", "low_sketch"), "doc")
            .groupBy(F.pmod("node", F.lit(groups)).alias("part"))
            .applyInArrow(lambda group: _alike_in_nodes(group.select(["doc", "node", "low_sketch"]), percent), "a long, b long")
            .distinct()
        )
        return found, met.where(F.col("size") > NODE_DOCS)

    sketched = reps.select("doc", "sketch")
    links, large = nodes(sketched.mapInArrow(lambda b: _paths(b, TREES), "doc long, node long"), "first")
    crowded = sketched.join(large.select("doc").distinct(), "doc", "left_semi")
    more, large = nodes(crowded.mapInArrow(lambda b: _paths(b, DEEP_TREES), "doc long, node long"), "more")
    below = sketched.join(large.select("doc", "node"), "doc").select("doc", "sketch", "node")
    deep, large = nodes(below.mapInArrow(_deeper_paths, "doc long, node long"), "deep")
    # Documents of a node still too large agree in many values: the node is suggested as a whole.
    whole = large.where("doc <> least").select(F.col("doc").alias("a"), F.col("least").alias("b")).distinct()
    return links.union(more).union(deep).union(whole)


def _mostly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc`` is in ``ids``, and a few others.

    Ids are hashed into a bit set of fixed size, so it can be broadcast however many there are, and
    the other rows need no shuffle to be told apart. The more ids, the more others stay.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(FILTER_WORDS * 64))
    place = {"word": F.shiftright(slot, 6), "bit": F.pmod(slot, F.lit(64)).cast("int")}
    words = ids.select("doc").withColumns(place).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return rows.withColumns(place).join(F.broadcast(words), "word").where(F.getbit("bits", F.col("bit")) == 1).select(*rows.columns)


def _linked_groups(texts: DataFrame, suggested: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of documents linked by their full sets, looked for within suggested groups.

    A group of up to BLOCK_DOCS documents meets at once. A larger one is first cut into blocks that share
    a few pivots, which joins most near copies of one text. Whoever is not in the group's largest
    component after that meets all others of the group, so no pair is left out.
    """
    spark = texts.sparkSession
    folder = scratch_path(spark, "links")
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 8, 1)
    texts = _mostly_among(texts, suggested.select(F.col("node").alias("doc")))

    def links(placed: DataFrame, name: str) -> DataFrame:
        (
            texts.join(placed, "doc")
            .groupBy(F.pmod(F.xxhash64("root", "block"), F.lit(groups)).alias("part"))
            .applyInArrow(lambda g: _confirmed(g.select(["doc", "text", "root", "block"]), size, percent), "a long, b long")
            .write.parquet(f"{folder}/{name}")
        )
        return spark.read.parquet(f"{folder}/{name}")

    sizes = suggested.groupBy("root").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_DOCS)
    pivot = (F.col("node") == F.col("root")) | (F.pmod(F.xxhash64("node"), F.col("size")) < PIVOTS)
    own = F.array(F.pmod(F.xxhash64("node"), blocks))
    placed = suggested.join(sizes, "root").select(
        F.col("node").alias("doc"), "root", F.explode(F.when(pivot, F.sequence(F.lit(0), blocks - 1)).otherwise(own)).alias("block")
    )
    found = connected_components(links(placed, "first"))

    large = suggested.join(sizes.where(F.col("size") > BLOCK_DOCS), "root").join(found.withColumnRenamed("root", "own"), "node", "left")
    large = large.select("node", "root", F.coalesce("own", "node").alias("own"))
    counts = large.groupBy("root", "own").count().groupBy("root").agg(
        F.max_by("own", F.struct("count", "own")).alias("main"), F.max("count").alias("inside"), F.sum("count").alias("size")
    )
    # Blocks of outsiders come first; each of them meets every other block.
    half = max(BLOCK_DOCS // 2, 1)
    counts = counts.where("size > inside").withColumns({"outer": F.ceil((F.col("size") - F.col("inside")) / half), "inner": F.ceil(F.col("inside") / half)})
    if counts.isEmpty():
        return found
    outside = F.col("own") != F.col("main")
    block = F.when(outside, F.pmod(F.xxhash64("node"), F.col("outer"))).otherwise(F.col("outer") + F.pmod(F.xxhash64("node"), F.col("inner")))
    others = F.sequence(F.lit(0), F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)
    met = (
        large.join(counts, "root")
        .select(F.col("node").alias("doc"), "root", (F.col("outer") + F.col("inner")).alias("all"), block.alias("one"), F.explode(others).alias("other"))
        .where("one <> other")
        .select("doc", "root", (F.least("one", "other") * F.col("all") + F.greatest("one", "other")).alias("block"))
    )
    return connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links(met, "rest")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near copies: documents linked by sets at least ``percent`` per cent alike.

    Two documents are linked when the common part of their sets of ``shingle``-word shingles (ASCII
    letters in lower case) is at least that share of the union. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true for that document).
    Null or empty text has an empty set and is linked with nothing. Rows without an id are linked with
    nothing and kept, with a null ``component_id``. Rows that share an id count as one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    stored = scratch_path(spark, "sketches")
    texts.mapInArrow(lambda b: _signatures(b, shingle), "doc long, n long, high long, low long, sketch binary").write.parquet(stored)
    signed = spark.read.parquet(stored)

    one = signed.where("doc is not null and n > 0").groupBy("high", "low").agg(F.min("doc").alias("rep"))
    first = signed.join(one.select(F.col("rep").alias("doc")).distinct(), "doc", "left_semi").where("n > 0")
    low_bytes = F.unhex(F.regexp_replace(F.hex("sketch"), "(..)......", "$1"))
    # Every branch of the search reads these, so they are found once and stored.
    stored = scratch_path(spark, "distinct-sketches")
    first.select("doc", "sketch", low_bytes.alias("low_sketch")).write.parquet(stored)
    suggested = connected_components(_suggested(spark.read.parquet(stored), percent))

    found = _linked_groups(texts, suggested, shingle, percent).withColumnRenamed("node", "rep")
    classes = one.join(found, "rep", "left").select("high", "low", F.coalesce("root", "rep").alias("root"))
    component = F.when((F.col("n") > 0) & F.col("doc").isNotNull(), F.col("root")).otherwise(F.col("doc"))
    return signed.join(classes, ["high", "low"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
    )
