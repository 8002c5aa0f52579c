"""Staging of downloaded archives: what is still to fetch, what is listed, and what is inside.

The download folder is a table of files (path, modification_time, length, content), as
Spark's ``binaryFile`` source yields it. Expansion runs on the executors: each task opens its
own archives with the standard ``zipfile`` module inside ``mapInPandas`` and emits one row per
member, so no archive passes through the driver. Input batches are bounded in bytes by
``spark.sql.execution.arrow.maxBytesPerBatch`` and output is yielded one archive at a time.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An archive is a file directly in the download folder whose name ends in '.zip' (case matters).
ARCHIVE_PATTERN = r"^raw-data/[^/]+\.zip\z"

MEMBER_SCHEMA = "archive STRING, member STRING, size BIGINT, content BINARY"
INDEX_SCHEMA = "archive STRING, member STRING, size BIGINT, compressed_size BIGINT, crc BIGINT"
CHECK_SCHEMA = "path STRING, length BIGINT, reason STRING"


def read_download_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """A real download folder as a file table, the same shape as a stored file listing.

    ``folder`` is the download folder itself (``.../raw-data``); paths begin with its name, as in
    the manifest. ``binaryFile`` does not list empty files, so they count as absent.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
    )
    root = folder.rstrip("/").rsplit("/", 1)[-1] + "/"
    relative = F.concat(F.lit(root), F.substring_index(F.col("path"), "/" + root, -1))
    return files.select(
        relative.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def is_archive(path: Column) -> Column:
    return path.rlike(ARCHIVE_PATTERN)


def archive_list(files: DataFrame) -> DataFrame:
    """Files directly in the download folder whose names end in '.zip' (case-sensitive)."""
    return files.where(is_archive(F.col("path"))).select("path", "length", "modification_time")


def manifest_pending(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows whose destination matches no file path exactly (presence only)."""
    return manifest.join(files.select(F.col("path").alias("dest")), "dest", "left_anti").select(
        "archive_id", "url", "dest"
    )


def manifest_conflicts(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows whose destination is listed twice, or matches a file only ignoring case."""
    listed = manifest.groupBy("dest").agg(F.count(F.lit(1)).alias("n_listed"))
    exact = files.select(F.col("path").alias("dest")).distinct().withColumn("_exact", F.lit(True))
    folded = files.select(F.lower("path").alias("_lower")).distinct().withColumn("_folded", F.lit(True))
    joined = (
        manifest.join(listed, "dest", "inner")
        .join(exact, "dest", "left")
        .join(folded, F.lower(F.col("dest")) == F.col("_lower"), "left")
    )
    reason = (
        F.when(F.col("n_listed") > 1, F.lit("repeated"))
        .when(F.col("_exact").isNull() & F.col("_folded").isNotNull(), F.lit("case"))
    )
    return joined.select("archive_id", "dest", reason.alias("reason"), "n_listed").where(F.col("reason").isNotNull())


# What opening or reading an archive can raise: damage, unknown compression, or a password (RuntimeError).
_UNREADABLE = (zipfile.BadZipFile, OSError, ValueError, EOFError, zlib.error, NotImplementedError, RuntimeError)


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    if not content:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except _UNREADABLE:
        return None


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every readable file member of every archive that opens; damaged members are left out."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            zf = _open(content)
            rows = []
            for info in zf.infolist() if zf else ():
                if info.is_dir():
                    continue
                try:
                    rows.append((path, info.filename, info.file_size, zf.read(info)))
                except _UNREADABLE:
                    continue
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "member", "size", "content"])


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Directory entries of every archive that opens, without decompressing anything."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            zf = _open(content)
            if zf is None:
                continue
            rows = [
                (path, i.filename, i.file_size, i.compress_size, i.CRC & 0xFFFFFFFF)
                for i in zf.infolist()
                if not i.is_dir()
            ]
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "member", "size", "compressed_size", "crc"])


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Archives that cannot be fully expanded, with the reason."""
    for batch in batches:
        rows = []
        for path, length, content in zip(batch["path"], batch["length"], batch["content"]):
            if not length:
                rows.append((path, int(length), "empty"))
                continue
            zf = _open(content)
            bad = zf is None
            if not bad:
                try:
                    bad = zf.testzip() is not None
                except _UNREADABLE:
                    bad = True
            if bad:
                rows.append((path, int(length), "unreadable"))
        if rows:
            yield pd.DataFrame(rows, columns=["path", "length", "reason"])


def _archives(files: DataFrame) -> DataFrame:
    return files.where(is_archive(F.col("path"))).select("path", "length", "content")


def expand_archives(files: DataFrame) -> DataFrame:
    """(archive, member, size, content) for every readable member of every listed archive.

    Members with the same name in different archives all stay, tagged by their archive.
    """
    return _archives(files).mapInPandas(_members, MEMBER_SCHEMA)


def archive_member_index(files: DataFrame) -> DataFrame:
    """Names, sizes and stored CRC-32 of every member of every listed archive that opens."""
    return _archives(files).mapInPandas(_index, INDEX_SCHEMA)


def archive_quarantine(files: DataFrame) -> DataFrame:
    """Listed archives that are empty or cannot be fully expanded."""
    return _archives(files).mapInPandas(_check, CHECK_SCHEMA)


def member_name_clashes(index: DataFrame) -> DataFrame:
    """Member names found in two or more archives, with the sorted list of those archives."""
    pairs = index.select("member", "archive").distinct()
    return pairs.groupBy("member").agg(
        F.count(F.lit(1)).alias("n_archives"), F.array_sort(F.collect_list("archive")).alias("archives")
    ).where(F.col("n_archives") >= 2)
