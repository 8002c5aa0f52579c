"""Archive expansion as files land in the download folder.

The file table is read as a stream; each micro-batch's archives are expanded on the
executors and written to the staging area under the batch's own folder (overwritten if the
batch is replayed), and unopenable archives go to a quarantine folder the same way. The
stream's checkpoint records which files were processed, so a restart neither skips nor
repeats an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rakeweave.sources import archives as arc
from rakeweave.sources.crosstabs import FILES_SCHEMA
from rakeweave.storage import list_children, scratch_path
from rakeweave.streaming.deliveries import run_to_end


class ArchiveStream:
    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.staging = f"{self.out}/staging"
        self.quarantine = f"{self.out}/quarantine"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arc.expand_archives(batch).write.mode("overwrite").parquet(f"{self.staging}/batch={batch_id}")
        arc.archive_quarantine(batch).write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
        batch.unpersist()

    def staged(self) -> DataFrame:
        if not list_children(self.spark, self.staging):
            return self.spark.createDataFrame([], arc.MEMBER_SCHEMA)
        return self.spark.read.parquet(self.staging).select("archive", "member", "size", "content")


def stream_archive_expand(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Members of every listed archive that opens, expanded from the stream of file rows."""
    job = ArchiveStream(spark, out or scratch_path(spark, "stream_archives"))
    stream = spark.readStream.schema(FILES_SCHEMA).parquet(f"{folder.rstrip('/')}/archive_files*.parquet")
    run_to_end(stream, job.handle, f"{job.out}/_checkpoint")
    return job.staged()
