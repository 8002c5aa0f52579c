"""Jobs that keep tables others build on: staged downloads, and star schemas whose ids last.

Each job stores its tables under an output folder (a fresh one under the checkpoint folder when
omitted) and returns its result.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakeweave.functions.labels import DIMENSION_UNKNOWN
from rakeweave.operators.current import current_cells
from rakeweave.operators.dimensions import encode_dimension, extend_dimension, level_dimension
from rakeweave.plans.census import Census
from rakeweave.sources import folders
from rakeweave.sources.archives import is_archive
from rakeweave.sources.crosstabs import read_table
from rakeweave.storage import list_children, publish_version, read_published, scratch_path, write_table

AGE5YR_LEVELS = [*(f"{a}-{a + 4}" for a in range(0, 65, 5)), "65+"]
FACT_LABELS = ["area_code", "religion", "denomination", "sex"]


def stage_download_folder(spark: SparkSession, manifest: DataFrame, folder: str, out: str | None = None) -> DataFrame:
    """Goes through a download folder: what is still to fetch, and how each archive in it fared.

    ``folder`` is what the manifest's destinations are relative to. Stores the entries still to fetch
    (``pending``), the members' content in pieces (``staging``, read the part ``readable=true``) and the
    archives that are empty or damaged (``quarantine``).
    """
    out = out or scratch_path(spark, "download_folder")
    write_table(folders.list_folder(spark, folder), f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    write_table(manifest.join(files.select(F.col("path").alias("dest")), "dest", "left_anti").select("archive_id", "url", "dest"), f"{out}/pending")
    write_table(folders.archive_directories(files.where(is_archive(F.col("path")) & (F.col("length") > 0)), folder), f"{out}/directories")
    directories = spark.read.parquet(f"{out}/directories")
    write_table(folders.expand_members(directories, folder), f"{out}/staging", ["readable"])
    pieces = spark.read.schema(folders.PIECES).parquet(f"{out}/staging")
    write_table(folders.folder_report(manifest, files, directories, pieces), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    write_table(report.where("state in ('empty', 'unreadable')").select("path", F.col("state").alias("reason")), f"{out}/quarantine")
    return report


def ordered_dimension_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current cells by age band with the band's id, which is its place among all published bands."""
    out = out or scratch_path(spark, "ordered_dimension")
    cells = Census(spark, folder).current("age5_indig_sex_counts")
    dim, known = level_dimension(cells, "age5yr", AGE5YR_LEVELS)
    write_table(dim, f"{out}/d_age5yr")
    return encode_dimension(known, spark.read.parquet(f"{out}/d_age5yr"), "age5yr")


def load_star_schema(deliveries: DataFrame, labels: list[str], out: str) -> DataFrame:
    """Adds ``deliveries`` to the star schema stored at ``out`` and returns its fact.

    Every column of ``labels`` has a dimension ``d_<column>``. Ids once given stay; new labels get the
    next ones, by the calendar month (UTC) that first has them, so months may be loaded together or one
    by one. The fact keeps the latest extract of each cell. A missing label has the id of the unknown
    one, but stays a cell of its own; ``stated`` tells the two apart. Loading rows again changes nothing.
    """
    spark = deliveries.sparkSession
    missing = deliveries.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in labels]).first().asDict()
    for col, n in missing.items():
        if n:
            warnings.warn(f"{col}: {n} rows have no label and are counted under '{DIMENSION_UNKNOWN}'", stacklevel=2)
    fact = deliveries.withColumn("stated", F.concat(*[F.col(c).isNotNull().cast("int").cast("string") for c in labels]))
    month = F.date_format("extracted_at", "yyyy-MM")
    for col in labels:
        place = f"{out}/d_{col}"
        held = read_published(spark, place) if list_children(spark, f"{place}/_current") else None
        firsts = deliveries.groupBy(F.coalesce(col, F.lit(DIMENSION_UNKNOWN)).alias(col)).agg(F.min(month).alias("month"))
        fact = encode_dimension(fact, publish_version(extend_dimension(held, firsts, col, "month"), place), col)
    if list_children(spark, f"{out}/fact/_current"):
        fact = read_published(spark, f"{out}/fact").unionByName(fact)
    return publish_version(current_cells(fact, [*(f"{c}_id" for c in labels), "stated"]), f"{out}/fact")


def star_schema_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The religion deliveries as a star schema with lasting ids; its fact with ids in place of labels."""
    out = out or scratch_path(spark, "star_schema")
    fact = load_star_schema(read_table(spark, folder, "religion_sex_counts"), FACT_LABELS, out)
    return fact.select(*[f"{c}_id" for c in FACT_LABELS], "persons", "extracted_at")
