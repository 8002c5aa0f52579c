"""From raw documents to packed training sequences, one stage after the other.

Every stage gets the documents that the stage before it wrote, and all but the last return the
same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rakeweave.llm.line_runs import drop_repeated_lines
from rakeweave.llm.mixing import mixed_documents
from rakeweave.llm.near_copies import near_copies
from rakeweave.llm.packing import pack_documents
from rakeweave.llm.quality import keep_good, learn_quality
from rakeweave.llm.queries import LANGUAGE_TARGETS, labelled_languages, tokenizer_path
from rakeweave.storage import scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules learned from the labelled ones."""
    return keep_good(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document holds."""
    return drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    copies = near_copies(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that every language has its share of all tokens; none is lost."""
    return mixed_documents(docs, labelled_languages(spark, docs, sf_dir), LANGUAGE_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return pack_documents(docs, tokenizer_path(), capacity=2048)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_lines),
    ("near-copy dedup", drop_near_copies),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
