"""Tables in hash buckets, of which an update replaces only those that it touches, in one step."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rakeweave.storage import list_children, publish_version, read_published, remove_own

BUCKET = "_bucket"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket that rows with this value of the column ``key`` belong to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketTable:
    """A stored table whose rows are dealt over buckets by a hash of one column.

    Every update writes the buckets that it touches to new folders. A list of each bucket's current
    folder is then published in a single step, so a stop at any point leaves the old table or the new
    one whole, and an update reads and writes no other buckets. One writer at a time may update a table.

    A folder that this object wrote is removed at the second update after the one that replaced it, so
    readers have until then to finish. Folders from earlier runs stay until the table's owner removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self._made: set[str] = set()
        self._replaced: list[str] = []
        held = self._places()
        self.buckets = held[0].buckets if held else buckets  # a table keeps the number that it began with

    def _places(self) -> list[T.Row]:
        """One row for each bucket that holds rows: its number, its folder and the number of buckets."""
        places = f"{self.path}/places"
        return read_published(self.spark, places).collect() if list_children(self.spark, f"{places}/_current") else []

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to, at most as many as the table has."""
        return [r[0] for r in rows.select(bucket_of(self.key, self.buckets)).distinct().collect()]

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of the given ones."""
        folders = [p.folder for p in self._places() if only is None or p.bucket in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{f}" for f in folders))

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all that the buckets they belong to hold."""
        version = f"rows/{uuid.uuid4().hex[:12]}"
        (
            rows.select(*self.schema.names, bucket_of(self.key, self.buckets).alias(BUCKET)).repartition(BUCKET)
            .write.partitionBy(BUCKET).parquet(f"{self.path}/{version}")
        )
        names = [n for n in list_children(self.spark, f"{self.path}/{version}") if n.startswith(f"{BUCKET}=")]
        if not names:
            return
        before = {p.bucket: p.folder for p in self._places()}
        new = {int(n.split("=")[1]): f"{version}/{n}" for n in names}
        places = [(bucket, folder, self.buckets) for bucket, folder in (before | new).items()]
        listed = self.spark.createDataFrame(places, "bucket INT, folder STRING, buckets INT").coalesce(1)
        publish_version(listed, f"{self.path}/places")
        for folder in self._replaced:
            remove_own(self.spark, f"{self.path}/{folder}")
        self._replaced = [before[b] for b in new if before.get(b) in self._made]
        self._made |= set(new.values())
