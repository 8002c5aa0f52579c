"""Laws of the queries that have no expected-result SQL: sketches, stored order, fitted reports."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from rakeweave.operators.margins import Margin
from rakeweave.operators.rake import rake as rake_cells
from rakeweave.plans import jobs, reports
from rakeweave.plans.census import PARTITION_KEYS, RAKE_ORDER, SEED_COLUMNS, Census, margin_keys
from rakeweave.sources.crosstabs import CROSSTAB_TABLES, cell_key


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def fitted(spark, small):
    return jobs.synthesize_population(spark, small)


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["table_name"]: r for r in reports.approx_distinct_cells(spark, folder).collect()}
    census = Census(spark, folder)
    for t in CROSSTAB_TABLES:
        raw = census.raw(t)
        cells = raw.select(*cell_key(t)).distinct().count()
        areas = raw.select("area_code").distinct().count()
        assert abs(got[t]["cells"] - cells) <= 0.05 * cells
        assert abs(got[t]["areas"] - areas) <= 0.05 * areas
        assert got[t]["n_rows"] == raw.count()


def test_approx_quantiles_rank_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.1"
    totals = sorted(
        r["t"] for r in Census(spark, folder).current("age_sex_counts").groupBy("area_code")
        .agg(F.sum("persons").alias("t")).collect()
    )
    n = len(totals)
    for r in reports.approx_area_quantiles(spark, folder).collect():
        assert r["n_areas"] == n
        ranks = [i + 1 for i, v in enumerate(totals) if v == r["value"]]
        assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1


def test_first_seen_levels_follow_file_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    order = con.execute(
        f"SELECT age FROM read_parquet('{folder}/age_assist_sex_counts.parquet', file_row_number=true) ORDER BY file_row_number"
    ).fetchall()
    want, seen = [], set()
    for (age,) in order:
        if age not in seen:
            seen.add(age)
            want.append(age)
    got = [r["age"] for r in jobs.first_seen_levels(spark, folder).orderBy("position").collect()]
    assert got == want


def test_profile_numeric_rows_match_duckdb(spark, data_root):
    folder = f"{data_root}/sf0.01"
    prof = jobs.profile_crosstabs(spark, folder).where(
        (F.col("table_name") == "age_sex_counts") & (F.col("column_name") == "persons")
    ).collect()[0]
    con = duckdb.connect()
    q = con.execute(
        f"SELECT min(persons), quantile_cont(persons, 0.25), median(persons), avg(persons), quantile_cont(persons, 0.75), max(persons) "
        f"FROM '{folder}/age_sex_counts.parquet'"
    ).fetchall()[0]
    assert [prof["minimum"], prof["q1"], prof["median"], prof["mean"], prof["q3"], prof["maximum"]] == pytest.approx(list(q))
    levels = jobs.profile_crosstabs(spark, folder).where(
        (F.col("table_name") == "english_sex_counts") & (F.col("column_name") == "only_english")
    ).collect()
    assert sum(r["n"] for r in levels) == Census(spark, folder).raw("english_sex_counts").count()
    assert {r["level"] for r in levels} <= {"true", "false", None}


def test_fitted_table_laws(spark, small, fitted):
    assert fitted.columns == SEED_COLUMNS + ["persons"]
    keys = fitted.select(*SEED_COLUMNS).distinct().count()
    assert keys == fitted.count()
    assert fitted.where(F.col("persons") < 0).count() == 0
    tenths = fitted.where(F.abs(F.col("persons") * 10 - F.round(F.col("persons") * 10)) > 1e-6)
    assert tenths.count() == 0


def test_fit_report_holds_the_last_margin_when_unrounded(spark, small):
    census = Census(spark, small)
    result = rake_cells(census.seed(), census.rake_margins(), max_sweeps=2, tol=None, round_to=None,
                        partition_keys=PARTITION_KEYS)
    report = reports.fit_report(spark, small, result.fitted)
    pop8 = report.where(F.col("margin") == "pop8").collect()
    assert len(pop8) == 6
    fitted_pop8 = [r for r in pop8 if r["fitted"] > 0]
    assert fitted_pop8 and all(abs(r["diff"]) <= 1e-6 * r["target"] for r in fitted_pop8)
    assert {r["margin"] for r in report.select("margin").distinct().collect()} == set(RAKE_ORDER)


def test_partitioned_publish_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "pub")
    back = jobs.partitioned_publish(spark, small, out)
    want = reports.rake(spark, small)
    assert back.schema == want.schema
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    area = back.select("area_code").first()[0]
    one = spark.read.parquet(f"{out}/published/area_code={area}")
    assert one.count() == back.where(F.col("area_code") == area).count()


def test_star_schema_ids_are_dense(spark, small, tmp_path):
    out = str(tmp_path / "star")
    fact = jobs.star_schema_extract(spark, small, out)
    fitted = spark.read.parquet(f"{out}/fitted")
    assert fact.count() == fitted.count()
    for col in [c for c in SEED_COLUMNS if c != "area_code"]:
        dim = spark.read.parquet(f"{out}/d_{col}")
        ids = sorted(r[0] for r in dim.select(f"{col}_id").collect())
        assert ids == list(range(1, len(ids) + 1))
        assert fact.where(F.col(f"{col}_id").isNull()).count() == 0


def test_rake_unmatched_reports_the_national_gap(spark, small):
    rows = reports.rake_unmatched(spark, small).collect()
    seed = Census(spark, small).seed()
    for r in rows:
        assert r["margin"] in RAKE_ORDER and r["kind"] in {"target", "cell"}
        if r["kind"] == "cell":
            keys = margin_keys(r["margin"])
            values = r["grp"].split("|")
            cond = F.lit(True)
            for k, v in zip(keys, values):
                cond = cond & (F.col(k).isNull() if v == "" else (F.col(k) == v))
            assert seed.where(cond).count() == r["n"]


def test_minimum_slice_sums_to_fitted_total(spark, small):
    census = Census(spark, small)
    seed = census.partial_seed().withColumn("persons", F.lit(1.0))
    margins = [Margin(n, census.margin(n), margin_keys(n)) for n in ("pop2", "pop3")]
    fitted = rake_cells(seed, margins, max_sweeps=1, tol=None, partition_keys=PARTITION_KEYS).fitted
    total = fitted.agg(F.sum("persons")).first()[0]
    assert reports.minimum_slice(spark, small).agg(F.sum("persons")).first()[0] == pytest.approx(total)
