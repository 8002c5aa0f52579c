"""Whole jobs: the stages a data team schedules, each writing its tables and returning a result.

Each job takes the session, the folder of delivered tables and an output folder (a fresh folder
under the session's checkpoint folder when omitted). Stored tables are Parquet, replaced on
every run.
"""

from __future__ import annotations

import hashlib
import warnings
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakeweave.buckets import BucketTable
from rakeweave.operators.blocks import CellBlocks
from rakeweave.operators.current import current_cells
from rakeweave.operators.dimensions import dimension_type_check as check_dimension_types
from rakeweave.operators.dimensions import encode_dimension, make_dimension
from rakeweave.operators.margins import Margin
from rakeweave.operators.profile import distinct_counts, null_counts, preview_head, profile_summary
from rakeweave.operators.rake import RakeResult
from rakeweave.operators.rake import rake as _rake
from rakeweave.operators.validate import assist_delivery_rules, split_by_rules
from rakeweave.parallel import together
from rakeweave.plans.census import PARTITION_KEYS, RAKE_ORDER, SEED_COLUMNS, Census
from rakeweave.sources import archives as arc
from rakeweave.sources.crosstabs import CROSSTAB_TABLES, DECLARED_SCHEMAS, cell_key, read_table
from rakeweave.sources.sinks import publish_partitioned
from rakeweave.storage import list_children, scratch_path, write_table

ALL_MARGINS = ["pop1", *RAKE_ORDER]


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or scratch_path(spark, name)).rstrip("/")


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` (replacing it) and return the stored table."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _store_all(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write some small tables under ``out`` at once and return them as stored, by name."""
    return dict(zip(tables, together(spark, lambda name: _store(tables[name], f"{out}/{name}"), tables)))


# --- the fitting pipeline --------------------------------------------------------------------


def store_margins(spark: SparkSession, folder: str, out: str, names=ALL_MARGINS) -> dict[str, DataFrame]:
    """Prepare and store the named margins; returns the stored tables."""
    census = Census(spark, folder)
    return _store_all(spark, {name: census.margin(name) for name in names}, f"{out}/margins")


def prepare_margins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare and store pop1 to pop8 and the partial seed; one summary row per margin.

    Counts are checked while the margins are built: a null or negative count fails the job.
    """
    out = _out(spark, out, "prepare_margins")
    stored = store_margins(spark, folder, out)
    census = Census(spark, folder)
    _store(census.partial_seed(stored["pop2"], stored["pop3"]), f"{out}/partial_seed")
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), F.sum("freq").alias("freq_total")).select(
            F.lit(name).alias("margin"), "n_rows", "freq_total"
        )
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def complete_seed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Complete the stored partial seed with the language, religion, birthplace and citizenship
    margins; stores margins and seed as Parquet and returns the stored seed."""
    out = _out(spark, out, "complete_seed")
    stored = store_margins(spark, folder, out, names=RAKE_ORDER)
    census = Census(spark, folder)
    partial = _store(census.partial_seed(stored["pop2"], stored["pop3"]), f"{out}/partial_seed")
    return _store(census.seed(partial, stored), f"{out}/seed")


def store_seed(spark: SparkSession, folder: str, out: str, names=RAKE_ORDER) -> tuple[dict[str, DataFrame], CellBlocks]:
    """Prepare and store the named margins and the seed's lists of labels; returns both as stored.

    What reads them several times would otherwise derive them from the deliveries each time.
    """
    stored = store_margins(spark, folder, out, names)
    seed = Census(spark, folder).seed_blocks(margins=stored)
    return stored, replace(seed, table=_store(seed.table, f"{out}/lists"))


def _fingerprint(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    """A short name for the content of some tables, whatever the order of their rows."""

    def content(name: str) -> tuple:
        row = F.xxhash64(*sorted(tables[name].columns))
        return name, *tables[name].agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).first()

    parts = together(spark, content, sorted(tables))
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def fit_census(census: Census, out: str, margins: list[Margin] | None = None, seed_table: bool = False, **kwargs) -> RakeResult:
    """Seed and fit under ``out``, in a folder of their own for these margins (pop2 to pop8 if none are given).

    The seed is kept there as lists of labels; with ``seed_table`` its cells are stored as rows too.
    A run with the same margins resumes or reuses what is there; corrected deliveries make other
    margins and so a new fit. With a margin of usual residence the seed has that dimension too.
    """
    spark = census.spark
    margins = margins or census.rake_margins()
    stored = _store_all(spark, {m.name: m.df for m in margins}, f"{out}/margins")
    fit = f"{out}/fits/{_fingerprint(spark, stored)}"
    partial = census.partial_seed(stored["pop2"], stored["pop3"])
    if "residence" in stored:
        partial = census.with_residence(partial, stored["residence"])
    seed = census.seed_blocks(partial, stored)
    if seed_table and "_SUCCESS" not in list_children(spark, f"{fit}/seed"):
        write_table(seed.cells(), f"{fit}/seed")
    margins = [replace(m, df=stored[m.name]) for m in margins]
    return _rake(seed, margins, partition_keys=PARTITION_KEYS, state_dir=f"{fit}/factors", **kwargs)


def _fit(spark: SparkSession, folder: str, out: str, **kwargs) -> RakeResult:
    return fit_census(Census(spark, folder), out, **kwargs)


def synthesize_population(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole job: cross-tabs and the national margin in, the fitted population table out.

    Stores the seven prepared margins, the seed, the fitted table (replacing any earlier one)
    and the convergence log, and returns the stored fitted table.
    """
    out = _out(spark, out, "synthesize_population")
    result = _fit(spark, folder, out, seed_table=True)
    write_table(result.history, f"{out}/log")
    return _store(result.fitted, f"{out}/fitted")


def rake_seed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rake the stored seed, publish the fitted table and return the convergence log."""
    out = _out(spark, out, "rake_seed")
    result = _fit(spark, folder, out)
    write_table(result.fitted, f"{out}/fitted")
    return _store(result.history, f"{out}/log")


def rake_restart(
    spark: SparkSession, folder: str, out: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Restartable raking: state and log are kept per finished sweep under ``out``.

    Run it again with the same ``out`` after a stop and it resumes after the last finished
    sweep; a run after completion changes nothing. ``stop_after`` ends this call early after
    that many sweeps, as a stopped job would. Returns the convergence log so far.
    """
    out = _out(spark, out, "rake_restart")
    result = _fit(spark, folder, out, stop_after=stop_after)
    if result.finished:
        write_table(result.fitted, f"{out}/fitted")
    return _store(result.history, f"{out}/log")


def partitioned_publish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the fitted table partitioned by area and read the whole publication back."""
    out = _out(spark, out, "partitioned_publish")
    result = _fit(spark, folder, out)
    # a block is one area, so its cells are made in one task and need not be moved
    return publish_partitioned(result.blocks.dealt().cells(), f"{out}/published", "area_code", clustered=True)


# --- deliveries ------------------------------------------------------------------------------


def upsert_current(table: BucketTable, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` into a table of current cells; returns the whole table as it is then.

    Only the buckets that the updates touch are read and written, so a small correction does not
    rebuild the table. Within them the newest extract of each key wins.
    """
    held = table.read(table.touched(updates))
    table.replace(current_cells(held.unionByName(updates), keys))
    return table.read()


def merge_deliveries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert all eight cross-tabs into current tables; returns current age-by-sex cells."""
    out = _out(spark, out, "merge_deliveries")
    result = None
    for table in CROSSTAB_TABLES:
        current = BucketTable(spark, f"{out}/current/{table}", DECLARED_SCHEMAS[table], "area_code")
        stored = upsert_current(current, read_table(spark, folder, table), cell_key(table))
        if table == "age_sex_counts":
            result = stored
    return result


def delivery_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate age-by-assistance rows; bad rows go to a quarantine table with a reason.

    Margin pop2 is prepared from the stored good rows alone. Returns the quarantined rows.
    """
    out = _out(spark, out, "delivery_quarantine")
    good, bad = split_by_rules(read_table(spark, folder, "age_assist_sex_counts"), assist_delivery_rules())
    good = _store(good, f"{out}/good/age_assist_sex_counts")
    write_table(Census(spark, folder, {"age_assist_sex_counts": good}).margin("pop2"), f"{out}/margins/pop2")
    return _store(bad, f"{out}/quarantine/age_assist_sex_counts")


# --- inspection ------------------------------------------------------------------------------


def profile_crosstabs(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of every delivered cross-tab, as delivered."""
    return reduce(
        DataFrame.unionByName, [profile_summary(read_table(spark, folder, t), t) for t in CROSSTAB_TABLES]
    )


def null_count(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in every column of every cross-tab."""
    return reduce(DataFrame.unionByName, [null_counts(read_table(spark, folder, t), t) for t in CROSSTAB_TABLES])


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and distinct cell keys of each cross-tab."""
    return reduce(
        DataFrame.unionByName,
        [distinct_counts(read_table(spark, folder, t), t, cell_key(t)) for t in CROSSTAB_TABLES],
    )


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first six age-by-sex rows by area, age, sex, extraction time and count."""
    return preview_head(read_table(spark, folder, "age_sex_counts"), ["area_code", "age", "sex", "extracted_at", "persons"])


def crosstab_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The five-year-age by Indigenous cross-tab under its declared schema, rows unchanged."""
    return read_table(spark, folder, "age5_indig_sex_counts")


def first_seen_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct age labels numbered by the stored position of their first row.

    Stored order is the file and the row index inside it (from the scan's metadata), so the
    answer does not depend on how Spark splits the files into tasks.
    """
    raw = read_table(spark, folder, "age_assist_sex_counts").select(
        "age", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    firsts = raw.groupBy("age").agg(F.min(F.struct("_file", "_row")).alias("_first"))
    return firsts.select("age", F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"))


# --- dimensions ------------------------------------------------------------------------------


def dimension_type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the age-by-assistance table a dimension may be built from."""
    return check_dimension_types(read_table(spark, folder, "age_assist_sex_counts"))

RELIGION_FIRST_LEVELS = ["No religious affiliation, including secular and humanist beliefs", "Judaism"]


def make_dimension_religion(spark: SparkSession, folder: str) -> DataFrame:
    """Religion dimension over all delivered rows, with two labels pinned first."""
    raw = read_table(spark, folder, "religion_sex_counts")
    return make_dimension(raw, "religion", first_levels=RELIGION_FIRST_LEVELS, warn_nulls=False)


def encode_denomination(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered religion rows with denomination replaced by its dimension id."""
    raw = read_table(spark, folder, "religion_sex_counts")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        dim = make_dimension(raw, "denomination")
    return encode_dimension(raw, dim, "denomination")


def make_dimension_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Denomination dimension of the current religion cells, stored as d_denomination, and
    the current cells with the label replaced by its id."""
    out = _out(spark, out, "make_dimension_table")
    cur = Census(spark, folder).current("religion_sex_counts")
    dim = _store(make_dimension(cur, "denomination"), f"{out}/d_denomination")
    return encode_dimension(cur, dim, "denomination")


def star_schema_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The fitted table as a star schema: one stored dimension per label column and a fact of
    area, ids and persons."""
    out = _out(spark, out, "star_schema_extract")
    result = _fit(spark, folder, out)
    fact = fitted = _store(result.fitted, f"{out}/fitted")
    label_cols = [c for c in SEED_COLUMNS if c != "area_code"]
    for col in label_cols:
        dim = _store(make_dimension(fitted, col, warn_nulls=False), f"{out}/d_{col}")
        fact = encode_dimension(fact, dim, col)
    fact = fact.select("area_code", *[f"{c}_id" for c in label_cols], "persons")
    return _store(fact, f"{out}/fact")


# --- staging of archives -------------------------------------------------------------------


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_files")


def manifest_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries with no file at their destination yet."""
    return arc.manifest_pending(read_table(spark, folder, "archive_manifest"), _files(spark, folder))


def manifest_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries that repeat a destination or differ from a file only by letter case."""
    return arc.manifest_conflicts(read_table(spark, folder, "archive_manifest"), _files(spark, folder))


def archive_list(spark: SparkSession, folder: str) -> DataFrame:
    """Archives directly in the download folder."""
    return arc.archive_list(_files(spark, folder))


def archive_member_index(spark: SparkSession, folder: str) -> DataFrame:
    """Names, sizes and checksums of the members of every archive that opens."""
    return arc.archive_member_index(_files(spark, folder))


def archive_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Listed archives that are empty or cannot be fully expanded, also stored under ``out``."""
    out = _out(spark, out, "archive_quarantine")
    return _store(arc.archive_quarantine(_files(spark, folder)), f"{out}/quarantine")


def member_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Member names that occur in more than one archive."""
    return arc.member_name_clashes(arc.archive_member_index(_files(spark, folder)))


def stage_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Find manifest entries still to fetch, quarantine archives that do not open, and expand
    the rest into the staging area; returns the staged members."""
    out = _out(spark, out, "stage_archives")
    files = _files(spark, folder)
    write_table(arc.manifest_pending(read_table(spark, folder, "archive_manifest"), files), f"{out}/pending")
    write_table(arc.archive_quarantine(files), f"{out}/quarantine")
    return _store(arc.expand_archives(files), f"{out}/staging")


def incremental_expand(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Re-runnable expansion: only archives not recorded as expanded are expanded.

    Members are written partitioned by archive with dynamic overwrite before the archive is
    recorded, so a run stopped in between rewrites the same partition next time and no member
    is ever staged twice. The staging area holds the members' content; returns
    (archive, member, size).
    """
    out = _out(spark, out, "incremental_expand")
    files = _files(spark, folder)
    listed = files.where(arc.is_archive(F.col("path")))
    record = f"{out}/expanded"
    if "_SUCCESS" in list_children(spark, record) or any(
        n.startswith("part-") for n in list_children(spark, record)
    ):
        done = spark.read.parquet(record)
        listed = listed.join(done.select(F.col("archive").alias("path")), "path", "left_anti")
    members = arc.expand_archives(listed).withColumn("_part", F.col("archive"))
    staged = f"{out}/staging"
    (
        members.repartition("_part").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(staged)
    )
    this_run = listed.select(F.col("path").alias("archive"))
    held = spark.read.schema(arc.MEMBER_SCHEMA).parquet(staged)  # also fits a folder without archives
    new = held.select("archive").distinct().join(this_run, "archive", "left_semi")
    new.write.mode("append").parquet(record)
    return spark.read.schema(arc.MEMBER_SCHEMA).parquet(staged).select("archive", "member", "size")
