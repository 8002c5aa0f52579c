"""Each operator applied to a whole folder of Parquet tables, as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakeweave.llm.class_model import score_texts
from rakeweave.llm.line_runs import drop_repeated_lines
from rakeweave.llm.merkle import fingerprint_edits
from rakeweave.llm.mixing import draw_labelled, mix_to_targets
from rakeweave.llm.near_copies import near_copies
from rakeweave.llm.packing import pack_documents
from rakeweave.llm.personal_data import BASE_KINDS, locate_personal_data
from rakeweave.llm.quality import judge_quality, learn_quality
from rakeweave.llm.ranked_search import rank_documents
from rakeweave.llm.suffix_trees import remove_repeated_passages
from rakeweave.llm.url_rules import RULE_SCHEMA, judge_urls

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Share of all tokens that each language shall have in the mix.
LANGUAGE_TARGETS = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 13 words and more that an earlier document holds."""
    return remove_repeated_passages(_documents(spark, folder), length=13, with_text=False).drop("kept_text")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier document holds, as counts and a digest."""
    docs = _documents(spark, folder).select("doc_id", "text")
    kept = drop_repeated_lines(docs, min_chars=10, counts=("n_lines", "n_dropped"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document is in, on pairs of words."""
    return near_copies(_documents(spark, folder), shingle=2, percent=80)


def labelled_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Labelled documents with their language, to learn languages from."""
    return draw_labelled(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.col("lang"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages get their shares of all tokens."""
    docs = _documents(spark, folder)
    mix = mix_to_targets(docs, labelled_languages(spark, docs, folder), LANGUAGE_TARGETS)
    return mix.select(F.col("doc").alias("doc_id"), F.col("tokens").alias("n_tokens"), F.col("shares").alias("domain_shares"), "rate", "copies")


def tokenizer_path() -> str:
    """The tokenizer file of the packing jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as possible, a row for each piece."""
    return pack_documents(_documents(spark, folder), tokenizer_path(), capacity=2048, with_ids=False).drop("ids")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics and the verdict of the quality rules on every document."""
    docs = _documents(spark, folder)
    return judge_quality(docs, learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the allow and block rules on every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop("url")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return fingerprint_edits(_documents(spark, folder), with_text=False).drop("edited_text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, as counts, a digest of the base kinds and all spans."""
    found = locate_personal_data(_documents(spark, folder))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.withColumns({"base_sha256": F.sha2(joined(base).cast("binary"), 256), "spans": joined(F.col("spans"))})


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a class model learned from about four fifths of them."""
    return score_texts(_documents(spark, folder))
