"""Declared schemas of the delivered cross-tabs and a scan that enforces them.

Each cross-tab has an 11-digit ``area_code``, its own category columns, a ``persons`` count and
the ``extracted_at`` time of its delivery. The cell key is the area plus the category columns,
with null matching null.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _B, _I, _L, _TS, _D = (
    T.StringType(),
    T.BooleanType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampType(),
    T.DoubleType(),
)

# Category columns of each cross-tab, in delivered order.
CATEGORY_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "age_sex_counts": [("age", _I), ("sex", _S)],
    "age_residence_counts": [("age", _S), ("usual_residence", _S)],
    "age_assist_sex_counts": [("age", _S), ("needs_assistance", _B), ("sex", _S)],
    "age5_indig_sex_counts": [("age5yr", _S), ("indigenous", _B), ("sex", _S)],
    "english_sex_counts": [("only_english", _B), ("sex", _S)],
    "religion_sex_counts": [("religion", _S), ("denomination", _S), ("sex", _S)],
    "bornaust_sex_counts": [("born_aust", _B), ("sex", _S)],
    "citizen_sex_counts": [("aust_citizen", _B), ("sex", _S)],
}

CROSSTAB_TABLES = list(CATEGORY_COLUMNS)


def crosstab_schema(table: str) -> T.StructType:
    """area_code, the table's category columns, persons and extracted_at."""
    fields = [T.StructField("area_code", _S)]
    fields += [T.StructField(name, dtype) for name, dtype in CATEGORY_COLUMNS[table]]
    fields += [T.StructField("persons", _L), T.StructField("extracted_at", _TS)]
    return T.StructType(fields)


def cell_key(table: str) -> list[str]:
    """Columns that identify one published cell of ``table``."""
    return ["area_code"] + [name for name, _ in CATEGORY_COLUMNS[table]]


NATIONAL_SCHEMA = T.StructType(
    [T.StructField("aust_citizen", _S), T.StructField("indigenous", _S), T.StructField("freq", _D)]
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("archive_id", _L), T.StructField("url", _S), T.StructField("dest", _S)]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", _S),
        T.StructField("modification_time", _TS),
        T.StructField("length", _L),
        T.StructField("content", T.BinaryType()),
    ]
)

DECLARED_SCHEMAS: dict[str, T.StructType] = {t: crosstab_schema(t) for t in CROSSTAB_TABLES}
DECLARED_SCHEMAS["national_citizen_indig"] = NATIONAL_SCHEMA
DECLARED_SCHEMAS["archive_manifest"] = MANIFEST_SCHEMA
DECLARED_SCHEMAS["archive_files"] = FILES_SCHEMA


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def check_files(spark: SparkSession, files: list[str], declared: T.StructType, what: str) -> None:
    """Raise when any of the Parquet files lacks a declared column.

    Spark takes the schema from one file and would fill a column that another file lacks with nulls;
    a column of another type fails by itself when it is read. File footers are read on the executors,
    with pyarrow, which must be able to open the store.
    """
    names = declared.names

    def lacking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems = []
            for uri in batch.column(0).to_pylist():
                store, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                have = set(pq.read_schema(path, filesystem=store).names)
                problems += [f"missing column {name} in {uri}" for name in names if name not in have]
            yield pa.RecordBatch.from_arrays([pa.array(problems, pa.string())], ["problem"])

    slots = min(len(files), spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(f,) for f in files], "file STRING").repartition(slots)
    problems = [row.problem for row in listed.mapInArrow(lacking, "problem STRING").limit(10).collect()]
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(sorted(problems)))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table after checking the stored schema of its files against ``schema``.

    Only file metadata is read for the check. Rows come back unchanged, in declared column
    order; a column that is missing or of another type is an error, never a column of nulls.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, path)
    files = stored.inputFiles()
    if len(files) > 1:  # the schema of a single file has just been checked
        check_files(spark, files, schema, path)
    return stored.select(*[f.name for f in schema.fields])


def table_path(folder: str, table: str) -> str:
    """Location of one named table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One known table of a delivery folder, read under its declared schema."""
    return read_declared(spark, table_path(folder, table), DECLARED_SCHEMAS[table])
