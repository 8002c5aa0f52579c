"""Fingerprints of documents as Merkle trees over sections, paragraphs and their pieces.

Empty lines separate a document's sections, and line ends the paragraphs of a section. A paragraph's
leaves are short runs of words. Every leaf has a digest; the digest of a paragraph is made from its
leaves', that of a section from its paragraphs', and the root from the sections'. Equal texts have equal
roots. Where roots differ, following the branches that differ finds the edited paragraphs, and the share
of common leaves says how much is alike. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A leaf ends after a word that ends in one of these, or after eight words. As the words themselves
# set the borders, leaves line up again behind an insertion.
LEAF_ENDS = ".,;:!?s"
_LEAF = rf"(?=[\s\S])[ ]*+(?:[^ ]++(?<![{LEAF_ENDS}])[ ]++){{0,7}}+[^ ]*+[ ]*+"
LEAF_DIGITS = 10
ID_BLOCK = 1024


def _digest(children: Column) -> Column:
    return F.substring(F.sha2(F.array_join(children, ",").cast("binary"), 256), 1, 32)


def merkle_tree(text: Column) -> Column:
    """The sections of a text: ``digest`` and ``paragraphs``, each with its ``digest`` and ``leaves``."""
    leaves = lambda p: F.transform(F.regexp_extract_all(p, F.lit(_LEAF), F.lit(0)), lambda leaf: F.xxhash64(leaf))
    pieces = F.transform(F.split(text, "\n\n", -1), lambda s: F.transform(F.split(s, "\n", -1), leaves))
    paragraphs = F.transform(
        pieces, lambda s: F.transform(s, lambda p: F.struct(_digest(p.cast("array<string>")).alias("digest"), p.alias("leaves")))
    )
    return F.transform(paragraphs, lambda s: F.struct(_digest(s["digest"]).alias("digest"), s.alias("paragraphs")))


def fingerprint(tree: Column) -> Column:
    """The root, then the beginning of every leaf's digest: ``root:leaves/leaves//leaves``.

    One slash separates paragraphs and two separate sections.
    """
    short = lambda leaf: F.substring(F.lpad(F.lower(F.hex(leaf)), 16, "0"), 1, LEAF_DIGITS)
    paragraph = lambda p: F.array_join(F.transform(p["leaves"], short), "")
    section = lambda s: F.array_join(F.transform(s["paragraphs"], paragraph), "/")
    return F.concat(_digest(tree["digest"]), F.lit(":"), F.array_join(F.transform(tree, section), "//"))


def distinct_leaves(tree: Column) -> Column:
    """The digests of all different leaves of a tree."""
    return F.array_distinct(F.flatten(F.transform(tree, lambda s: F.flatten(s["paragraphs"]["leaves"]))))


def likeness(a: Column, b: Column) -> Column:
    """Twice the common leaves over all leaves of two trees, given their distinct leaves; 0 to 1."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def _differing(a: Column, b: Column) -> Column:
    """Places (from 0) at which two lists of nodes have different digests, or only one has a node."""
    longest = F.greatest(F.coalesce(F.size(a), F.lit(0)), F.coalesce(F.size(b), F.lit(0)))
    places = F.when(longest > 0, F.sequence(F.lit(0), longest - 1)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.filter(places, lambda k: ~F.get(a, k)["digest"].eqNullSafe(F.get(b, k)["digest"]))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """``section`` and ``paragraph`` (from 0) of the paragraphs that differ between two trees.

    Only sections whose digests differ are looked into. Nodes are compared place by place.
    """
    inside = lambda tree, k: F.get(tree, k)["paragraphs"]
    found = lambda k: F.transform(
        _differing(inside(a, k), inside(b, k)), lambda j: F.struct(k.alias("section"), j.alias("paragraph"))
    )
    return F.flatten(F.transform(_differing(a, b), found))


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Rows (doc, text) in blocks of ids, each followed by a guest: the first row of the next block.

    The last block is followed by the first. Only one row for each block is ordered as a whole, so
    no task sees all documents. Rows without an id are spread out and get no guest.
    """
    rows = docs.withColumns(
        {
            "block": F.floor(F.col("doc") / ID_BLOCK),
            "spread": F.when(F.col("doc").isNull(), F.xxhash64("text")).otherwise(0),
            "guest": F.lit(0),
        }
    )
    order, from_last = Window.orderBy("block"), Window.orderBy(F.desc("block"))
    hosts = (
        rows.where("doc is not null").groupBy("block").agg(F.min("doc").alias("doc"))
        .select("doc", F.coalesce(F.lag("block").over(order), F.first("block").over(from_last)).alias("host"))
    )
    guests = rows.join(hosts, "doc").withColumns({"block": F.col("host"), "guest": F.lit(1)}).drop("host")
    return rows.unionByName(guests)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 4, with_text: bool = True) -> DataFrame:
    """Fingerprints of all texts, of an edited version of each, and how alike they are.

    The edit puts the beginning of the next document (by id; after the last comes the first) in the
    place of a text's last ``1/share``, which shows how far a fingerprint follows a change. Returns
    ``doc_id``, ``n_chars``, ``edited_text`` (null without ``with_text``), ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` and ``changed`` (the
    paragraphs that the edit touched). Null text is empty. Of rows with one id, each follows
    the other in order of text. Rows without an id have no next document; the end of their text is
    cut off and ``near_next`` is 0. Other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    inside = Window.partitionBy("block", "spread").orderBy("guest", "doc", "text")
    following = F.lead("text").over(inside)
    rows = (
        _in_blocks(texts)  # only texts are shuffled; leaves would double their size
        .withColumn("next", F.when(F.col("doc").isNotNull(), following))
        .where("guest = 0")
    )
    size = F.char_length("text")
    part = F.floor(size / share).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - part), F.coalesce(F.substring(F.col("next"), F.lit(1), part), F.lit("")))
    return (
        rows.select("doc", "text", "next", edited.alias("edited"))
        .select("doc", "text", "edited", *(merkle_tree(F.col(c)).alias(n) for c, n in (("text", "tree"), ("edited", "edited_tree"), ("next", "next_tree"))))
        .withColumns({"leaves": distinct_leaves(F.col("tree")), "edited_leaves": distinct_leaves(F.col("edited_tree")), "next_leaves": distinct_leaves(F.col("next_tree"))})
        .select(
            F.col("doc").alias("doc_id"),
            F.char_length("text").cast("long").alias("n_chars"),
            (F.col("edited") if with_text else F.lit(None).cast("string")).alias("edited_text"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            fingerprint(F.col("tree")).alias("fingerprint"),
            fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
            likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
            F.coalesce(likeness(F.col("leaves"), F.col("next_leaves")), F.lit(0.0)).alias("near_next"),
            changed_paragraphs(F.col("tree"), F.col("edited_tree")).alias("changed"),
        )
    )
