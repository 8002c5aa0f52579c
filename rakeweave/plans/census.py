"""The census configuration: which cross-tab feeds which margin, and how the seed is built.

Margins pop1 to pop7 come from area-level cross-tabs; pop8 is the national citizenship by
Indigenous status table. All are rescaled to one control total, the sum of the current
age-by-sex table. Raking uses pop2 to pop8 in that order; pop1 is prepared but not used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakeweave.functions.bands import AGE04514_BREAKS, AGE014_BREAKS, AGE5YR_BREAKS, band_crosswalk
from rakeweave.functions.labels import checked_count, fill_unknown, flag_label
from rakeweave.operators.blocks import CellBlocks, product_blocks
from rakeweave.operators.current import current_cells
from rakeweave.operators.margins import Margin, grand_total, prepare_margin, rescale_to_total
from rakeweave.operators.seed import chained_full_join, feasible_pairs_join
from rakeweave.sources.crosstabs import CROSSTAB_TABLES, cell_key, read_table

AREA, SEX = "area_code", "sex"


@dataclass(frozen=True)
class MarginSpec:
    """How one margin is made from one cross-tab: (output name, source column, treatment).

    Treatments: ``keep`` copies the value, ``flag`` writes a boolean as TRUE/FALSE/unknown,
    ``fill`` replaces a null text value with the unknown label.
    """

    name: str
    table: str
    labels: tuple[tuple[str, str, str], ...]
    zero_value: float = 2.0

    @property
    def keys(self) -> list[str]:
        return [out for out, _, _ in self.labels]

    def label_exprs(self) -> list[tuple[str, Column]]:
        exprs = []
        for out, src, how in self.labels:
            if how == "flag":
                exprs.append((out, flag_label(src)))
            elif how == "fill":
                exprs.append((out, fill_unknown(src)))
            else:
                exprs.append((out, F.col(src)))
        return exprs


CENSUS_MARGINS: dict[str, MarginSpec] = {
    "pop1": MarginSpec("pop1", "age_residence_counts",
                       (("area_code", "area_code", "keep"), ("age014", "age", "keep"),
                        ("usual_residence", "usual_residence", "keep"))),
    "pop2": MarginSpec("pop2", "age_assist_sex_counts",
                       (("area_code", "area_code", "keep"), ("age04514", "age", "keep"),
                        ("needs_assistance", "needs_assistance", "flag"), ("sex", "sex", "keep"))),
    "pop3": MarginSpec("pop3", "age5_indig_sex_counts",
                       (("area_code", "area_code", "keep"), ("age5yr", "age5yr", "keep"),
                        ("indigenous", "indigenous", "flag"), ("sex", "sex", "keep"))),
    "pop4": MarginSpec("pop4", "english_sex_counts",
                       (("area_code", "area_code", "keep"), ("only_english", "only_english", "flag"),
                        ("sex", "sex", "keep"))),
    "pop5": MarginSpec("pop5", "religion_sex_counts",
                       (("area_code", "area_code", "keep"), ("religion", "religion", "keep"),
                        ("denomination", "denomination", "fill"), ("sex", "sex", "keep"))),
    "pop6": MarginSpec("pop6", "bornaust_sex_counts",
                       (("area_code", "area_code", "keep"), ("born_aust", "born_aust", "flag"),
                        ("sex", "sex", "keep"))),
    "pop7": MarginSpec("pop7", "citizen_sex_counts",
                       (("area_code", "area_code", "keep"), ("aust_citizen", "aust_citizen", "flag"),
                        ("sex", "sex", "keep"))),
}
# As pop1, but for fitting: residence not stated has a label of its own, since a null matches no cell.
CENSUS_MARGINS["residence"] = MarginSpec("residence", "age_residence_counts",
                                         (*CENSUS_MARGINS["pop1"].labels[:2], ("usual_residence", "usual_residence", "fill")))
NATIONAL_KEYS = ["aust_citizen", "indigenous"]
NATIONAL_ZERO_VALUE = 3.0
RAKE_ORDER = ["pop2", "pop3", "pop4", "pop5", "pop6", "pop7", "pop8"]
SEED_COLUMNS = [
    "area_code", "age04514", "needs_assistance", "sex", "age5yr", "indigenous",
    "only_english", "religion", "denomination", "born_aust", "aust_citizen",
]
PARTITION_KEYS = [AREA, SEX]


def margin_keys(name: str) -> list[str]:
    return NATIONAL_KEYS if name == "pop8" else CENSUS_MARGINS[name].keys


class Census:
    """Lazy DataFrames for every stage, read from one folder of delivered tables.

    Apart from the control total (one number, computed on first use), nothing runs until an
    action; each stage is a plan that Catalyst prunes and pushes down to the Parquet scans.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._given = tables or {}

    def raw(self, table: str) -> DataFrame:
        """A delivered table as stored, under its declared schema."""
        if table in self._given:
            return self._given[table]
        return read_table(self.spark, self.folder, table)

    def current(self, table: str) -> DataFrame:
        """Current cells of a cross-tab: latest extract per cell key, repeats once."""
        return current_cells(self.raw(table), cell_key(table))

    @cached_property
    def control_total(self) -> DataFrame:
        """One row, ``total``: persons over the current age-by-sex cells.

        The total is a single number that every margin needs, so it is computed once (one
        aggregate over the cross-tab) and handed to the margins as a one-row table, instead of
        being re-derived inside each margin's plan.
        """
        current = self.current("age_sex_counts").withColumn("persons", checked_count("persons"))
        value = grand_total(current, "persons").first()[0]
        return self.spark.createDataFrame([(value,)], "total DOUBLE")

    def margin(self, name: str) -> DataFrame:
        """Margin ``pop1`` to ``pop8``, labelled and rescaled to the control total."""
        if name == "pop8":
            national = self.raw("national_citizen_indig")
            labelled = national.withColumn("freq", checked_count("freq", "national count")).select(
                *NATIONAL_KEYS,
                F.when(F.col("freq") == 0, F.lit(NATIONAL_ZERO_VALUE)).otherwise(F.col("freq")).alias("_f0"),
            )
            scaled = rescale_to_total(labelled, "_f0", self.control_total, "freq")
            return scaled.select(*NATIONAL_KEYS, "freq")
        spec = CENSUS_MARGINS[name]
        return prepare_margin(
            self.current(spec.table), spec.label_exprs(), self.control_total, zero_value=spec.zero_value
        )

    def rake_margins(self, margins: dict[str, DataFrame] | None = None) -> list[Margin]:
        """pop2 to pop8 in fitting order, optionally from already stored tables."""
        source = margins or {}
        return [
            Margin(name, source.get(name) if name in source else self.margin(name), margin_keys(name))
            for name in RAKE_ORDER
        ]

    def crosswalk(self) -> DataFrame:
        """Distinct (age04514, age014, age5yr) label triples over single years 0 to 100."""
        return band_crosswalk(
            self.spark, {"age04514": AGE04514_BREAKS, "age014": AGE014_BREAKS, "age5yr": AGE5YR_BREAKS}
        )

    def partial_seed(self, pop2: DataFrame | None = None, pop3: DataFrame | None = None) -> DataFrame:
        """Every (age band, assistance, five-year band, Indigenous) combination within each area
        and sex whose two age bands overlap."""
        pop2 = pop2 if pop2 is not None else self.margin("pop2")
        pop3 = pop3 if pop3 is not None else self.margin("pop3")
        a = pop2.select(AREA, SEX, "age04514", "needs_assistance").distinct()
        b = pop3.select(AREA, SEX, "age5yr", "indigenous").distinct()
        pairs = self.crosswalk().select("age04514", "age5yr")
        joined = feasible_pairs_join(a, b, [AREA, SEX], pairs)
        return joined.select(AREA, "age04514", "needs_assistance", SEX, "age5yr", "indigenous")

    def with_residence(self, partial: DataFrame, residence: DataFrame) -> DataFrame:
        """Every cell of the partial seed once per usual residence known for its area and broad age band."""
        bands = self.crosswalk().select("age04514", "age014").distinct()
        known = residence.select(AREA, "age014", "usual_residence").distinct()
        return partial.join(F.broadcast(bands), "age04514").join(known, [AREA, "age014"])

    def seed(self, partial: DataFrame | None = None, margins: dict[str, DataFrame] | None = None) -> DataFrame:
        """The unit-weight seed over all eleven dimensions, and any more that the partial seed has."""
        partial, others = self._seed_lists(partial, margins or {})
        seed = chained_full_join(partial, others, [AREA, SEX])
        further = [c for c in partial.columns if c not in SEED_COLUMNS]
        return seed.select(*SEED_COLUMNS, *further, F.lit(1.0).alias("persons"))

    def _seed_lists(self, partial: DataFrame | None, source: dict[str, DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
        """The partial seed, and the labels that each further margin combines with it."""

        def get(name: str) -> DataFrame:
            return source[name] if name in source else self.margin(name)

        partial = partial if partial is not None else self.partial_seed(get("pop2"), get("pop3"))
        return partial, [get(n).select(*CENSUS_MARGINS[n].keys).distinct() for n in ("pop4", "pop5", "pop6", "pop7")]

    def seed_blocks(self, partial: DataFrame | None = None, margins: dict[str, DataFrame] | None = None) -> CellBlocks:
        """The same seed as lists of labels for each area, not as rows."""
        partial, others = self._seed_lists(partial, margins or {})
        further = [c for c in partial.columns if c not in SEED_COLUMNS]
        return product_blocks(partial, others, [AREA, SEX], [*SEED_COLUMNS, *further], lambda: self.seed(partial, margins))


def crosstab_names() -> list[str]:
    return list(CROSSTAB_TABLES)
