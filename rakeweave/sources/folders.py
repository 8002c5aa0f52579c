"""Expansion of the archives in a real download folder, member by member.

Tasks open archives in place and read only the ranges they need: the directory at an archive's end,
then single members. A member is read and stored in pieces, so neither an archive nor a member has
to fit in memory. The folder's store must be one that Arrow can open.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakeweave.sizing import partitions_for_rows
from rakeweave.sources.archives import is_archive

PIECE_BYTES = 16 << 20
BUFFER_BYTES = 1 << 18
TASK_BYTES = 128 << 20  # uncompressed bytes of members aimed at for a task

LISTING = "path STRING, length BIGINT"
DIRECTORY = "archive STRING, member_no INT, member STRING, size BIGINT"
PIECES = "archive STRING, member_no INT, member STRING, piece INT, size BIGINT, content BINARY, readable BOOLEAN"

# Damage, an unknown compression method, or a password (RuntimeError). Errors of the store aren't among
# them: those fail the task, which then runs again.
_DAMAGE = (zipfile.BadZipFile, ValueError, EOFError, zlib.error, lzma.LZMAError, NotImplementedError, RuntimeError)
_BZIP2_DAMAGE = ("Invalid data stream",)  # which comes as an OSError


class _Ranges(io.RawIOBase):
    """A stored file as the seekable file that ``zipfile`` expects."""

    def __init__(self, store: FileSystem, path: str):
        self.file = store.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.file.tell()

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        place = offset + (self.file.size() if whence == io.SEEK_END else self.file.tell() if whence == io.SEEK_CUR else 0)
        if place < 0:
            raise io.UnsupportedOperation("a place before the file's start")
        return self.file.seek(place)

    def readinto(self, buffer: memoryview) -> int:
        data = self.file.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        self.file.close()
        super().close()


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"STRING": pa.string(), "BIGINT": pa.int64(), "INT": pa.int32(), "BINARY": pa.binary(), "BOOLEAN": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types[t]) for i, (_, t) in enumerate(fields)], [n for n, _ in fields])


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``, empty ones too: its path from there, and its length."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.column(0).to_pylist():
                store, root = FileSystem.from_uri(place)
                waiting = [root]
                while waiting:
                    entries = store.get_file_info(FileSelector(waiting.pop()))
                    waiting += [e.path for e in entries if e.type == FileType.Directory]
                    yield _rows([(e.path[len(root) :].lstrip("/"), e.size) for e in entries if e.type == FileType.File], LISTING)

    return spark.createDataFrame([(folder.rstrip("/"),)], "folder STRING").mapInArrow(found, LISTING)


def _member_pieces(read: Callable[[], zipfile.ZipExtFile]) -> Iterator[bytes]:
    """The pieces of a member, none before the whole of it has proved readable."""
    with read() as source:
        first = source.read(PIECE_BYTES)
        long = bool(source.read(1))
        while source.read(PIECE_BYTES):
            pass  # the checksum is compared at the end
    if not long:
        yield first
        return
    with read() as source:
        while piece := source.read(PIECE_BYTES):
            yield piece


def archive_directories(archives: DataFrame, folder: str) -> DataFrame:
    """The file members that each archive of ``archives`` (``path``) lists.

    An archive that doesn't open has one row without a member number; one without members has none.
    """
    folder = folder.rstrip("/")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with io.BufferedReader(_Ranges(store, f"{root}/{path}"), BUFFER_BYTES) as file:
                    try:
                        members = zipfile.ZipFile(file).infolist()
                    except _DAMAGE:
                        yield _rows([(path, None, None, None)], DIRECTORY)
                        continue
                    yield _rows([(path, i, m.filename, m.file_size) for i, m in enumerate(members) if not m.is_dir()], DIRECTORY)

    tasks = archives.sparkSession.sparkContext.defaultParallelism * 4
    return archives.select("path").repartition(tasks, "path").mapInArrow(listed, DIRECTORY)


def expand_members(members: DataFrame, folder: str) -> DataFrame:
    """The content of ``members`` (rows of ``archive_directories``) in pieces, numbered from 0.

    A member that can't be read in full has one row without content, with ``readable`` false.
    """
    folder = folder.rstrip("/")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        path, archive, infos = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["archive"] != path:
                    path = row["archive"]
                    archive = zipfile.ZipFile(io.BufferedReader(_Ranges(store, f"{root}/{path}"), BUFFER_BYTES))
                    infos = archive.infolist()
                member = (path, row["member_no"], row["member"])
                try:
                    for k, piece in enumerate(_member_pieces(lambda: archive.open(infos[row["member_no"]]))):
                        yield _rows([(*member, k, len(piece), piece, True)], PIECES)
                except _DAMAGE:
                    yield _rows([(*member, 0, 0, None, False)], PIECES)
                except OSError as error:
                    if error.args != _BZIP2_DAMAGE:
                        raise
                    yield _rows([(*member, 0, 0, None, False)], PIECES)

    members = members.where("member_no is not null")
    size = members.agg(F.sum("size")).first()[0] or 0
    tasks = partitions_for_rows(members.sparkSession, size, TASK_BYTES)
    return members.repartition(tasks, "archive", "member_no").sortWithinPartitions("archive", "member_no").mapInArrow(pieces, PIECES)


def folder_report(listed: DataFrame, files: DataFrame, directories: DataFrame, pieces: DataFrame) -> DataFrame:
    """How every listed destination and every archive fared: path, n_listed, state, members, bytes."""
    wanted = listed.where("dest is not null").groupBy(F.col("dest").alias("path")).agg(F.count("*").alias("n_listed"))
    paths = files.join(wanted, "path", "full").where(F.col("n_listed").isNotNull() | is_archive(F.col("path")))
    closed = directories.where("member_no is null").select(F.col("archive").alias("path"), F.lit(True).alias("closed"))
    read = pieces.groupBy(F.col("archive").alias("path")).agg(
        F.count_if(F.col("readable") & (F.col("piece") == 0)).alias("members"), F.sum("size").alias("bytes"), F.count_if(~F.col("readable")).alias("damaged")
    )
    state = (
        F.when(F.col("length").isNull(), "pending")
        .when(~is_archive(F.col("path")), "present")
        .when(F.col("length") == 0, "empty")
        .when(F.col("closed") | (F.col("damaged") > 0), "unreadable")
        .otherwise("expanded")
    )
    none = F.lit(0).cast("long")
    return paths.join(closed, "path", "left").join(read, "path", "left").select(
        "path", F.coalesce("n_listed", none).alias("n_listed"), state.alias("state"), F.coalesce("members", none).alias("members"), F.coalesce("bytes", none).alias("bytes")
    )
