"""Census queries: margins, seeds, fitting steps and the reports built on them.

Every public function takes a session and the folder holding the delivered tables and returns
a lazy DataFrame. Raking queries write their per-sweep state under the session's checkpoint
folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakeweave.functions.bands import AGE04514_BREAKS, cut_bands
from rakeweave.functions.labels import flag_label
from rakeweave.operators.blocks import CellBlocks
from rakeweave.operators.current import changed_cells as _changed_cells
from rakeweave.operators.current import delivery_history as _delivery_history
from rakeweave.operators.margins import Margin
from rakeweave.operators.rake import RakeResult
from rakeweave.operators.rake import rake as _rake
from rakeweave.operators.rake import rake_step
from rakeweave.operators.seed import natural_full_join as _natural_full_join
from rakeweave.plans.census import (
    AREA,
    PARTITION_KEYS,
    RAKE_ORDER,
    SEX,
    Census,
    margin_keys,
)
from rakeweave.plans.jobs import fit_census, store_seed
from rakeweave.sources.crosstabs import CROSSTAB_TABLES, cell_key
from rakeweave.storage import scratch_path


AREA_MARGINS = RAKE_ORDER[:-1]  # all but the national one


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def group_label(keys: list[str]) -> Column:
    """Key values joined with '|' in key order, a null written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


# --- margins -------------------------------------------------------------------------------


def prepare_margin_residence(spark: SparkSession, folder: str) -> DataFrame:
    """pop1: persons by area, broad age band and usual residence, rescaled to the control total."""
    return Census(spark, folder).margin("pop1")


def prepare_margin_assist(spark: SparkSession, folder: str) -> DataFrame:
    """pop2: persons by area, age band, need for assistance and sex."""
    return Census(spark, folder).margin("pop2")


def prepare_margin_indigenous(spark: SparkSession, folder: str) -> DataFrame:
    """pop3: persons by area, five-year age band, Indigenous status and sex."""
    return Census(spark, folder).margin("pop3")


def prepare_margin_english(spark: SparkSession, folder: str) -> DataFrame:
    """pop4: persons by area, English only spoken at home, and sex."""
    return Census(spark, folder).margin("pop4")


def prepare_margin_religion(spark: SparkSession, folder: str) -> DataFrame:
    """pop5: persons by area, religion, denomination and sex."""
    return Census(spark, folder).margin("pop5")


def prepare_margin_bornaust(spark: SparkSession, folder: str) -> DataFrame:
    """pop6: persons by area, Australian birth and sex."""
    return Census(spark, folder).margin("pop6")


def prepare_margin_citizen(spark: SparkSession, folder: str) -> DataFrame:
    """pop7: persons by area, citizenship and sex."""
    return Census(spark, folder).margin("pop7")


def national_margin(spark: SparkSession, folder: str) -> DataFrame:
    """pop8: the national citizenship by Indigenous status table, rescaled to the control total."""
    return Census(spark, folder).margin("pop8")


def rescale_to_total(spark: SparkSession, folder: str) -> DataFrame:
    """Current citizenship cells scaled by one factor to the control total, labels untouched.

    ``scaled = persons * T / S``; a zero total ``S`` fails the job.
    """
    census = Census(spark, folder)
    cells = census.current("citizen_sex_counts")
    own = cells.agg(F.sum(F.col("persons").cast("double")).alias("_s"))
    factors = F.broadcast(own.crossJoin(census.control_total))
    scaled = F.when(F.col("_s") == 0, F.raise_error(F.lit("citizenship cross-tab sums to 0"))).otherwise(
        F.col("persons").cast("double") * F.col("total") / F.col("_s")
    )
    return cells.crossJoin(factors).select(AREA, "aust_citizen", SEX, "persons", scaled.alias("scaled"))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per cross-tab: current total, total as delivered, and current cell count."""
    census = Census(spark, folder)
    parts = []
    for table in CROSSTAB_TABLES:
        cur = census.current(table).agg(
            F.sum("persons").alias("persons_total"), F.count(F.lit(1)).alias("n_cells")
        )
        raw = census.raw(table).agg(F.sum("persons").alias("raw_total"))
        parts.append(cur.crossJoin(raw).select(
            F.lit(table).alias("table_name"), "persons_total", "raw_total", "n_cells"
        ))
    return _union(parts)


def zero_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells and cells published as exactly zero, per margin cross-tab."""
    census = Census(spark, folder)
    parts = [
        census.current(t).agg(
            F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("persons") == 0).alias("n_zero")
        ).select(F.lit(t).alias("table_name"), "n_cells", "n_zero")
        for t in CROSSTAB_TABLES if t != "age_sex_counts"
    ]
    return _union(parts)


def citizen_margin_gap(spark: SparkSession, folder: str) -> DataFrame:
    """National citizenship totals beside the area margin's, both on the same control total."""
    census = Census(spark, folder)
    area = census.margin("pop7").groupBy("aust_citizen").agg(F.sum("freq").alias("area_total"))
    national = census.margin("pop8").groupBy("aust_citizen").agg(F.sum("freq").alias("national_total"))
    joined = area.join(national, "aust_citizen", "full")
    return joined.select(
        "aust_citizen",
        F.coalesce("area_total", F.lit(0.0)).alias("area_total"),
        F.coalesce("national_total", F.lit(0.0)).alias("national_total"),
    ).withColumn("gap", F.col("national_total") - F.col("area_total"))


# --- delivered data checks -----------------------------------------------------------------


def state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current persons and areas per state (first character of the area code) per cross-tab."""
    census = Census(spark, folder)
    parts = [
        census.current(t).groupBy(F.substring(AREA, 1, 1).alias("state")).agg(
            F.sum("persons").alias("persons"), F.count_distinct(AREA).alias("n_areas")
        ).select(F.lit(t).alias("table_name"), "state", "persons", "n_areas")
        for t in CROSSTAB_TABLES
    ]
    return _union(parts)


def area_total_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's current total in every cross-tab side by side, and their spread.

    The eight per-area totals are stacked and pivoted in one shuffle instead of seven joins.
    """
    census = Census(spark, folder)
    stacked = _union([
        census.current(t).groupBy(AREA).agg(F.sum("persons").alias("total")).withColumn("table_name", F.lit(t))
        for t in CROSSTAB_TABLES
    ])
    names = [t.removesuffix("_counts") for t in CROSSTAB_TABLES]
    wide = stacked.groupBy(AREA).pivot("table_name", CROSSTAB_TABLES).agg(F.first("total"))
    cols = [F.col(t).alias(f"total_{n}") for t, n in zip(CROSSTAB_TABLES, names)]
    totals = [F.col(t) for t in CROSSTAB_TABLES]
    return wide.select(AREA, *cols, (F.greatest(*totals) - F.least(*totals)).alias("spread"))


def age_sex_banded(spark: SparkSession, folder: str) -> DataFrame:
    """Current age-by-sex counts summed into the published age04514 bands."""
    cur = Census(spark, folder).current("age_sex_counts")
    return cur.groupBy(AREA, cut_bands("age", AGE04514_BREAKS).alias("age04514"), SEX).agg(
        F.sum("persons").alias("persons")
    )


def age_band_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Banded age-by-sex totals beside the age-by-assistance totals per area, band and sex."""
    banded = age_sex_banded(spark, folder).withColumnRenamed("persons", "banded")
    assist = (
        Census(spark, folder).current("age_assist_sex_counts")
        .groupBy(AREA, F.col("age").alias("age04514"), SEX).agg(F.sum("persons").alias("assist"))
    )
    joined = natural_key_full_join(banded, assist, [AREA, "age04514", SEX])
    return joined.select(AREA, "age04514", SEX, "banded", "assist", (F.col("assist") - F.col("banded")).alias("diff"))


def natural_key_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` with null matching null and the keys merged."""
    return _natural_full_join(left, right, keys)


def delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts, rows and repeats per area of every cross-tab, as delivered."""
    census = Census(spark, folder)
    return _union([_delivery_history(census.raw(t), t) for t in CROSSTAB_TABLES])


def changed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Assistance cells delivered more than once: latest count beside the one before."""
    raw = Census(spark, folder).raw("age_assist_sex_counts")
    return _changed_cells(raw, cell_key("age_assist_sex_counts"))


def merge_deliveries_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current age-by-sex cells: the latest extract of every cell."""
    return Census(spark, folder).current("age_sex_counts")


def approx_area_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of area totals from a mergeable quantile sketch; the area count is exact."""
    totals = Census(spark, folder).current("age_sex_counts").groupBy(AREA).agg(F.sum("persons").alias("t"))
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    sketch = totals.agg(
        F.percentile_approx("t", ps, 10000).alias("_v"), F.count(F.lit(1)).alias("n_areas")
    )
    return sketch.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_v").alias("value"))).alias("_z"),
        "n_areas",
    ).select(F.col("_z.p").alias("p"), F.col("_z.value").cast("bigint").alias("value"), "n_areas")


def approx_distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct cells and areas per cross-tab, exact row counts."""
    census = Census(spark, folder)
    parts = []
    for t in CROSSTAB_TABLES:
        keys = cell_key(t)
        parts.append(census.raw(t).agg(
            F.approx_count_distinct(F.struct(*keys), 0.01).alias("cells"),
            F.approx_count_distinct(AREA, 0.01).alias("areas"),
            F.count(F.lit(1)).alias("n_rows"),
        ).select(F.lit(t).alias("table_name"), "cells", "areas", "n_rows"))
    return _union(parts)


# --- seeds -------------------------------------------------------------------------------


def build_partial_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Feasible (age band, assistance, five-year band, Indigenous) combinations per area and sex."""
    return Census(spark, folder).partial_seed()


def build_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The unit-weight seed over all eleven dimensions."""
    return Census(spark, folder).seed()


def seed_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seed cells per area and sex (null as its own value)."""
    return Census(spark, folder).seed().groupBy(AREA, SEX).agg(F.count(F.lit(1)).alias("n_cells"))


def natural_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every assistance group paired with every Indigenous-status group of the same area and sex."""
    census = Census(spark, folder)
    a = census.raw("age_assist_sex_counts").select(
        AREA, SEX, F.col("age").alias("age04514"), flag_label("needs_assistance").alias("needs_assistance")
    ).distinct()
    b = census.raw("age5_indig_sex_counts").select(
        AREA, SEX, "age5yr", flag_label("indigenous").alias("indigenous")
    ).distinct()
    return _natural_full_join(a, b, [AREA, SEX]).select(
        AREA, SEX, "age04514", "needs_assistance", "age5yr", "indigenous"
    )


# --- fitting -----------------------------------------------------------------------------


def adjustment_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Seed group totals beside pop2 targets and the factor each group is scaled by."""
    census = Census(spark, folder)
    keys = margin_keys("pop2")
    current = census.seed().groupBy(*keys).agg(F.sum("persons").alias("current"))
    target = census.margin("pop2").withColumnRenamed("freq", "target")
    return current.join(target, keys, "inner").select(
        *keys, "current", "target", F.try_divide("target", "current").alias("adj")
    )


def rake_step_assist(spark: SparkSession, folder: str) -> DataFrame:
    """The seed after one raking step to margin pop2, unrounded."""
    return _first_step(spark, folder).cells()


def _first_step(spark: SparkSession, folder: str) -> CellBlocks:
    margins, seed = store_seed(spark, folder, scratch_path(spark, "first_step"), AREA_MARGINS)
    return rake_step(seed, Margin("pop2", margins["pop2"], margin_keys("pop2")))


def margin_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after the pop2 step summed by pop3's keys: what the second step compares."""
    keys = [AREA, SEX, "age5yr", "indigenous"]
    return _first_step(spark, folder).sums(*keys).select(*keys, F.col("persons").alias("current"), "n_cells")


def _census_rake(spark: SparkSession, folder: str, **kwargs) -> RakeResult:
    """Fits under a fresh folder, where the margins are stored once for all that reads them."""
    return fit_census(Census(spark, folder), scratch_path(spark, "fit"), **kwargs)


def rake_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The seed after one full sweep over pop2 to pop8, rounded to one decimal."""
    return _census_rake(spark, folder, max_sweeps=1, tol=None).fitted


def rake(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted table: raking with rounding, a cap of 5 sweeps and the 0.4 stop rule."""
    return _census_rake(spark, folder).fitted


def rake_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly two sweeps of textbook raking: no rounding, no stop test."""
    return unrounded_fit(spark, folder).fitted


def unrounded_fit(spark: SparkSession, folder: str) -> RakeResult:
    """The result of ``rake_unrounded``, also as blocks."""
    return _census_rake(spark, folder, max_sweeps=2, tol=None, round_to=None)


def rake_converged(spark: SparkSession, folder: str, tol: float = 1e-6) -> DataFrame:
    """Unrounded raking until the mean absolute change of a sweep falls to ``tol``, however long it takes."""
    return _census_rake(spark, folder, max_sweeps=None, tol=tol, round_to=None).fitted


def sweep_change(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest absolute change of cells paired between the seed and one sweep."""
    swept = _census_rake(spark, folder, max_sweeps=1, tol=None).blocks
    return swept.change().select(
        F.coalesce("n", F.lit(0)).alias("n_paired"), F.col("mean").alias("mean_abs_change"), F.col("largest").alias("max_abs_change")
    )


def minimum_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per area who need assistance and are Indigenous, from one sweep over pop2, pop3."""
    census = Census(spark, folder)
    seed = census.partial_seed().withColumn("persons", F.lit(1.0))
    margins = [Margin(n, census.margin(n), margin_keys(n)) for n in ("pop2", "pop3")]
    fitted = _rake(seed, margins, max_sweeps=1, tol=None, partition_keys=PARTITION_KEYS).fitted
    return fitted.groupBy(AREA, "needs_assistance", "indigenous").agg(F.sum("persons").alias("persons"))


def rake_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Margin targets no seed cell matches, and seed cell groups no margin row matches."""
    margins, seed = store_seed(spark, folder, scratch_path(spark, "unmatched"))
    cells = seed.sums_of_each([margin_keys(name) for name in RAKE_ORDER]).select("_grouping", "_keys", F.col("n_cells").alias("n"))
    paired = _targets(margins).join(cells, ["_grouping", "_keys"], "full").where("grp is null or n is null")
    label = F.array_join("_keys", "|", "")
    return paired.select(
        F.get(F.array(*[F.lit(name) for name in RAKE_ORDER]), "_grouping").alias("margin"),
        F.when(F.col("n").isNull(), "target").otherwise("cell").alias("kind"),
        F.coalesce("grp", label).alias("grp"), F.coalesce("n", F.lit(0)).alias("n"), "freq",
    )


def _targets(margins: dict[str, DataFrame]) -> DataFrame:
    """The rows of pop2 to pop8 in one table, with keys as ``CellBlocks.sums_of_each`` gives them.

    ``_keys`` is null where one of them is, so that such a row matches no cell.
    """
    parts = []
    for number, name in enumerate(RAKE_ORDER):
        keys = margin_keys(name)
        known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        parts.append(margins[name].select(F.lit(number).alias("_grouping"), F.when(known, F.array(*keys)).alias("_keys"), group_label(keys).alias("grp"), "freq"))
    return _union(parts)


# --- reports on the fitted table -----------------------------------------------------------


def fitted_sums(spark: SparkSession, folder: str, fitted: DataFrame | CellBlocks | None, keys: list[str]) -> DataFrame:
    """Persons and cells of weight 0 for each group of a fitted table, given as rows or blocks, or else fitted now."""
    if fitted is None:
        fitted = _census_rake(spark, folder).blocks
    if isinstance(fitted, CellBlocks):
        return fitted.sums(*keys)
    return fitted.groupBy(*keys).agg(F.sum("persons").alias("persons"), F.count_if(F.col("persons") == 0).alias("zero_cells"))


def fit_report(spark: SparkSession, folder: str, fitted: DataFrame | CellBlocks | None = None) -> DataFrame:
    """Fitted total beside target for every group of every margin."""
    census = Census(spark, folder)
    fitted = fitted if fitted is not None else _census_rake(spark, folder).blocks
    groupings = [margin_keys(name) for name in RAKE_ORDER]
    if isinstance(fitted, CellBlocks):
        sums = fitted.sums_of_each(groupings).select("_grouping", "_keys", "persons")
    else:
        sums = _union([fitted_sums(spark, folder, fitted, keys).select(F.lit(i).alias("_grouping"), F.array(*keys).alias("_keys"), "persons") for i, keys in enumerate(groupings)])
    targets = _targets({name: census.margin(name) for name in RAKE_ORDER})
    return targets.join(sums, ["_grouping", "_keys"], "left").select(
        F.get(F.array(*[F.lit(name) for name in RAKE_ORDER]), "_grouping").alias("margin"),
        "grp", F.col("freq").alias("target"), F.coalesce("persons", F.lit(0.0)).alias("fitted"),
    ).withColumn("diff", F.col("fitted") - F.col("target"))


def fitted_area_totals(spark: SparkSession, folder: str, fitted: DataFrame | None = None) -> DataFrame:
    """Fitted persons and zero cells per area and sex, beside the published age-by-sex count."""
    sums = fitted_sums(spark, folder, fitted, [AREA, SEX]).withColumnRenamed("persons", "fitted")
    published = Census(spark, folder).current("age_sex_counts").groupBy(AREA, SEX).agg(
        F.sum("persons").alias("published")
    )
    return sums.join(published, [AREA, SEX], "left").select(AREA, SEX, "fitted", "zero_cells", "published")


def fitted_religion_citizen(spark: SparkSession, folder: str, fitted: DataFrame | None = None) -> DataFrame:
    """Persons by area, religion and citizenship: a table no delivery publishes."""
    keys = [AREA, "religion", "aust_citizen"]
    return fitted_sums(spark, folder, fitted, keys).select(*keys, "persons")


def fitted_state_profile(spark: SparkSession, folder: str, fitted: DataFrame | None = None) -> DataFrame:
    """Fitted persons by state, sex and five-year band, with the Indigenous part."""
    sums = fitted_sums(spark, folder, fitted, [AREA, SEX, "age5yr", "indigenous"])
    return sums.groupBy(F.substring(AREA, 1, 1).alias("state"), SEX, "age5yr").agg(
        F.sum("persons").alias("persons"),
        F.sum(F.when(F.col("indigenous") == "TRUE", F.col("persons")).otherwise(F.lit(0.0))).alias("indigenous_persons"),
    )

