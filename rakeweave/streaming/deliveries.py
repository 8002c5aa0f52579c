"""Current tables maintained from a stream of deliveries.

Deliveries are read with Structured Streaming as files land. Every micro-batch is merged into
stored tables by ``foreachBatch``: the current cells (newest extract per cell key), and tables
derived from them (area totals, the control total, a quarantine of bad rows). Progress is kept
in the stream's checkpoint, and every write of a batch is idempotent (an upsert keyed on the
cell, or an overwrite of that batch's own folder), so a restarted stream neither loses nor
double-applies rows. No watermark is used: a late, older extract is simply never newer than
what is held, so it never replaces it and no row is dropped for lateness.

Tables are kept in hash buckets of the area code; a batch reads and writes only the buckets it
touches, so the cost of a batch follows its size, not the table's. Each table changes in one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rakeweave.buckets import BucketTable
from rakeweave.operators.validate import assist_delivery_rules, split_by_rules
from rakeweave.plans.jobs import upsert_current
from rakeweave.sources.crosstabs import DECLARED_SCHEMAS, cell_key, check_files, read_declared
from rakeweave.storage import list_children, scratch_path

FILE = "_file"
AREA_TOTALS = T.StructType().add("area_code", "string").add("persons", "long").add("last_extract", "timestamp")
COUNTED_TOTALS = T.StructType().add("area_code", "string").add("total", "long").add("n_cells", "long")


def read_delivery_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A delivered table read as a stream of new files under its declared schema.

    Files that are there when the stream is set up must hold every declared column. The column
    ``_file`` names the file of each row, so that later files can be checked when they arrive.
    """
    # The glob matches the table file itself or one folder per delivery (table_001.parquet, ...).
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    read_declared(spark, path, DECLARED_SCHEMAS[table])
    reader = spark.readStream.schema(DECLARED_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select("*", F.col("_metadata.file_path").alias(FILE))


def checked_batch(batch: DataFrame, table: str) -> DataFrame:
    """The batch without ``_file``; raises when one of its files lacks a declared column.

    Without the check, Spark would fill such a column with nulls. A failed batch is not marked as done,
    so the stream takes it up again once the file is mended.
    """
    if FILE not in batch.columns:
        return batch
    files = [row[0] for row in batch.select(FILE).distinct().collect()]
    if files:
        check_files(batch.sparkSession, files, DECLARED_SCHEMAS[table], table)
    return batch.drop(FILE)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _area_totals(cells: DataFrame) -> DataFrame:
    return cells.groupBy("area_code").agg(F.sum("persons").alias("persons"), F.max("extracted_at").alias("last_extract"))


def _counted_totals(cells: DataFrame) -> DataFrame:
    return cells.groupBy("area_code").agg(F.sum("persons").alias("total"), F.count(F.lit(1)).alias("n_cells"))


class DeliveryStream:
    """Maintains the current table of one cross-tab, and optionally derived tables, from a stream."""

    def __init__(self, spark: SparkSession, table: str, out: str, area_totals: bool = False, control_total: bool = False):
        self.spark = spark
        self.table = table
        self.keys = cell_key(table)
        self.out = out.rstrip("/")
        kept = lambda name, schema: BucketTable(spark, f"{self.out}/{name}", schema, "area_code")
        self.current = kept("current", DECLARED_SCHEMAS[table])
        self.area_totals = kept("area_totals", AREA_TOTALS) if area_totals else None
        self.control_total = kept("control_total", COUNTED_TOTALS) if control_total else None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = checked_batch(batch, self.table)
        upsert_current(self.current, batch, self.keys)
        for derived, summarise in ((self.area_totals, _area_totals), (self.control_total, _counted_totals)):
            if derived:
                derived.replace(summarise(self.current.read(self.current.touched(batch))))

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(stream, self.handle, checkpoint or f"{self.out}/_checkpoint")


def stream_merge_deliveries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current age-by-sex cells maintained from the delivery stream."""
    job = DeliveryStream(spark, "age_sex_counts", out or scratch_path(spark, "stream_merge"))
    job.run(read_delivery_stream(spark, folder, "age_sex_counts"))
    return job.current.read()


def stream_area_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each area's current total persons and latest extract, maintained from the stream."""
    job = DeliveryStream(spark, "age_sex_counts", out or scratch_path(spark, "stream_area"), area_totals=True)
    job.run(read_delivery_stream(spark, folder, "age_sex_counts"))
    return job.area_totals.read()


def stream_control_total(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The control total and current cell count, maintained from the age-by-sex stream."""
    job = DeliveryStream(spark, "age_sex_counts", out or scratch_path(spark, "stream_total"), control_total=True)
    job.run(read_delivery_stream(spark, folder, "age_sex_counts"))
    return job.control_total.read().agg(
        F.sum("total").cast("long").alias("total"), F.sum("n_cells").cast("long").alias("n_cells")
    )


class QuarantineStream:
    """Validates age-by-assistance deliveries: good rows are upserted, bad rows set aside."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.current = BucketTable(spark, f"{self.out}/current", DECLARED_SCHEMAS["age_assist_sex_counts"], "area_code")
        self.quarantine = f"{self.out}/quarantine"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        good, bad = split_by_rules(checked_batch(batch, "age_assist_sex_counts"), assist_delivery_rules())
        # One folder per batch, overwritten if the batch is replayed, so rows are never doubled.
        bad.write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")
        upsert_current(self.current, good, cell_key("age_assist_sex_counts"))

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(stream, self.handle, checkpoint or f"{self.out}/_checkpoint")

    def quarantined(self) -> DataFrame:
        cols = [*DECLARED_SCHEMAS["age_assist_sex_counts"].fieldNames(), "reason"]
        if not list_children(self.spark, self.quarantine):
            schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in DECLARED_SCHEMAS["age_assist_sex_counts"].fields])
            return self.spark.createDataFrame([], f"{schema}, reason STRING")
        return self.spark.read.parquet(self.quarantine).select(*cols)


def stream_delivery_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantined age-by-assistance rows from the delivery stream, with their reasons."""
    job = QuarantineStream(spark, out or scratch_path(spark, "stream_quarantine"))
    job.run(read_delivery_stream(spark, folder, "age_assist_sex_counts"))
    return job.quarantined()
