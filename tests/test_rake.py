"""Raking: small exact cases, edge cases, a brute-force comparison and restart."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rakeweave.operators.margins import Margin
from rakeweave.operators.rake import rake, rake_step
from rakeweave.plans.census import PARTITION_KEYS, SEED_COLUMNS, Census, margin_keys
from rakeweave.plans.census import RAKE_ORDER
from rakeweave.storage import scratch_path


def two_by_two(spark, seed, rows, cols):
    seed = [float(v) for v in seed]
    cells = spark.createDataFrame(
        [("a", "x", seed[0]), ("a", "y", seed[1]), ("b", "x", seed[2]), ("b", "y", seed[3])],
        "r STRING, c STRING, persons DOUBLE",
    )
    mr = spark.createDataFrame([("a", float(rows[0])), ("b", float(rows[1]))], "r STRING, freq DOUBLE")
    mc = spark.createDataFrame([("x", float(cols[0])), ("y", float(cols[1]))], "c STRING, freq DOUBLE")
    return cells, [Margin("rows", mr, ["r"]), Margin("cols", mc, ["c"])]


def fitted_values(result):
    pdf = result.fitted.toPandas().sort_values(["r", "c"])
    return [round(v, 6) for v in pdf["persons"]]


@pytest.mark.parametrize(
    "seed,rows,cols,fitted,log",
    [
        ((1, 1, 1, 1), (60, 40), (30, 70), [18, 42, 12, 28], [50, 24, 0]),
        ((1, 2, 3, 4), (60, 40), (30, 70), [16, 44, 14, 26], [50, 22.5, 0.35]),
        ((9, 1, 1, 9), (600, 400), (300, 700), [295.2, 302.0, 4.8, 398.0], [500, 245, 57.55, 34.85, 12.85, 3.7]),
    ],
)
def test_two_by_two(spark, seed, rows, cols, fitted, log):
    cells, margins = two_by_two(spark, seed, rows, cols)
    result = rake(cells, margins)
    assert fitted_values(result) == pytest.approx(fitted, abs=1e-9)
    assert result.deltas == pytest.approx(log, abs=1e-9)
    assert [r["sweep"] for r in result.history.orderBy("sweep").collect()] == list(range(len(log)))


def test_only_the_last_margin_holds_when_margins_disagree(spark):
    cells, margins = two_by_two(spark, (1, 1, 1, 1), (60, 40), (60, 140))
    result = rake(cells, margins)
    assert fitted_values(result) == pytest.approx([36, 84, 24, 56])
    assert result.deltas[-1] == pytest.approx(0.0)


def test_no_sweep_when_first_margin_is_small(spark):
    cells, _ = two_by_two(spark, (1, 2, 3, 4), (60, 40), (30, 70))
    small = spark.createDataFrame([("a", 0.3), ("b", 0.3)], "r STRING, freq DOUBLE")
    cols = spark.createDataFrame([("x", 1.0), ("y", 1.0)], "c STRING, freq DOUBLE")
    result = rake(cells, [Margin("rows", small, ["r"]), Margin("cols", cols, ["c"])])
    assert result.sweeps == 0
    assert result.deltas == pytest.approx([0.3])
    assert sorted(r["persons"] for r in result.fitted.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_unmatched_cells_drop_and_unmatched_targets_are_ignored(spark):
    cells = spark.createDataFrame(
        [("a", "x", 1.0), ("a", "y", 1.0), ("b", "x", 1.0), (None, "x", 1.0), ("z", "y", 1.0)],
        "r STRING, c STRING, persons DOUBLE",
    )
    rows = spark.createDataFrame([("a", 10.0), ("b", 5.0), ("q", 99.0)], "r STRING, freq DOUBLE")
    cols = spark.createDataFrame([("x", 9.0), ("y", 6.0)], "c STRING, freq DOUBLE")
    result = rake(cells, [Margin("rows", rows, ["r"]), Margin("cols", cols, ["c"])], max_sweeps=1, tol=None, round_to=None)
    got = {(r["r"], r["c"]): r["persons"] for r in result.fitted.collect()}
    assert set(got) == {("a", "x"), ("a", "y"), ("b", "x")}
    assert got[("a", "x")] + got[("b", "x")] == pytest.approx(9.0)


def test_repeated_margin_key_is_an_error(spark):
    cells, _ = two_by_two(spark, (1, 1, 1, 1), (1, 1), (1, 1))
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1.0)], "r STRING, freq DOUBLE")
    cols = spark.createDataFrame([("x", 1.0), ("y", 1.0)], "c STRING, freq DOUBLE")
    with pytest.raises(ValueError, match="repeats key"):
        rake(cells, [Margin("rows", rows, ["r"]), Margin("cols", cols, ["c"])])


def test_rounding_keeps_zero_rows_and_zero_groups_stay_zero(spark):
    cells = spark.createDataFrame(
        [("a", "x", 0.049), ("a", "y", 0.07), ("b", "x", 0.25), ("c", "x", 0.0)], "r STRING, c STRING, persons DOUBLE"
    )
    rows = spark.createDataFrame([("a", 0.119), ("b", 0.25), ("c", 5.0)], "r STRING, freq DOUBLE")
    cols = spark.createDataFrame([("x", 0.299), ("y", 0.07)], "c STRING, freq DOUBLE")
    result = rake(cells, [Margin("rows", rows, ["r"]), Margin("cols", cols, ["c"])], max_sweeps=1, tol=None)
    got = {(r["r"], r["c"]): r["persons"] for r in result.fitted.collect()}
    assert got == {("a", "x"): 0.0, ("a", "y"): 0.1, ("b", "x"): 0.3, ("c", "x"): 0.0}


def test_zero_group_can_be_an_error(spark):
    cells = spark.createDataFrame([("a", "x", 0.0), ("b", "x", 1.0)], "r STRING, c STRING, persons DOUBLE")
    rows = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "r STRING, freq DOUBLE")
    cols = spark.createDataFrame([("x", 2.0)], "c STRING, freq DOUBLE")
    with pytest.raises(Exception, match="zero total weight"):
        rake(cells, [Margin("rows", rows, ["r"]), Margin("cols", cols, ["c"])], on_zero="error")


def test_step_matches_margin_and_is_idempotent(spark, data_root):
    census = Census(spark, f"{data_root}/sf0.001")
    pop2 = Margin("pop2", census.margin("pop2"), margin_keys("pop2"))
    once = rake_step(census.seed(), pop2)
    twice = rake_step(once, pop2)
    keys = pop2.keys
    sums = once.groupBy(*keys).agg(F.sum("persons").alias("s")).join(pop2.df, keys)
    assert sums.where(F.abs(F.col("s") - F.col("freq")) > 1e-6 * F.col("freq")).count() == 0
    diff = once.alias("a").join(twice.alias("b"), SEED_COLUMNS).where(F.abs(F.col("a.persons") - F.col("b.persons")) > 1e-9)
    assert diff.count() == 0


# --- brute force -----------------------------------------------------------------------------


def _round_half_up(values: np.ndarray) -> np.ndarray:
    return np.array([float(Decimal(repr(float(v))).quantize(Decimal("0.1"), ROUND_HALF_UP)) for v in values])


def numpy_rake(cells: pd.DataFrame, margins, max_sweeps=5, tol=0.4, rounding=True):
    """Plain IPF over a pandas table, written for clarity rather than speed."""
    cur = cells.reset_index(drop=True)
    log = [float(margins[0][1]["freq"].mean())]
    sweeps = 0
    while sweeps < max_sweeps and (tol is None or min(log) > tol):
        prev = cur["persons"].to_numpy().copy()
        cur = cur.assign(_prev=prev)
        for keys, m in margins:
            cur = cur.merge(m[keys + ["freq"]], on=keys, how="inner")
            s = cur.groupby(keys, dropna=False)["persons"].transform("sum").to_numpy()
            w = cur["persons"].to_numpy()
            with np.errstate(divide="ignore", invalid="ignore"):
                cur["persons"] = np.where(s == 0, 0.0, w * (cur["freq"].to_numpy() / s))
            cur = cur.drop(columns="freq")
        if rounding:
            cur["persons"] = _round_half_up(cur["persons"].to_numpy())
        log.append(float(np.mean(np.abs(cur["persons"].to_numpy() - cur["_prev"].to_numpy()))))
        cur = cur.drop(columns="_prev")
        sweeps += 1
    return cur, log


def test_census_rake_matches_brute_force(spark, data_root):
    census = Census(spark, f"{data_root}/sf0.001")
    seed = census.seed()
    seed_pdf = seed.toPandas()
    margins = [(margin_keys(n), census.margin(n).toPandas()) for n in RAKE_ORDER]
    want, want_log = numpy_rake(seed_pdf, margins)
    result = rake(seed, census.rake_margins(), partition_keys=PARTITION_KEYS)
    assert result.deltas == pytest.approx(want_log, rel=1e-6)
    got = result.fitted.toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=SEED_COLUMNS, suffixes=("_got", "_want"))
    assert len(merged) == len(want)
    off = np.abs(merged["persons_got"] - merged["persons_want"]) > 1e-6
    # A cell may differ by one rounding step only when it sits on a rounding tie.
    assert off.sum() <= max(1, len(want) // 10_000)


def test_restart_after_each_sweep_gives_the_same_result(spark, data_root):
    census = Census(spark, f"{data_root}/sf0.001")
    seed = census.seed()
    full = rake(seed, census.rake_margins(), partition_keys=PARTITION_KEYS)
    state = scratch_path(spark, "restart-test")
    partial = rake(seed, census.rake_margins(), partition_keys=PARTITION_KEYS, state_dir=state, stop_after=1)
    assert partial.sweeps == 1
    resumed = rake(seed, census.rake_margins(), partition_keys=PARTITION_KEYS, state_dir=state)
    again = rake(seed, census.rake_margins(), partition_keys=PARTITION_KEYS, state_dir=state)
    assert resumed.deltas == full.deltas
    assert again.deltas == full.deltas and again.sweeps == full.sweeps
    a = full.fitted.withColumnRenamed("persons", "a")
    b = resumed.fitted.withColumnRenamed("persons", "b")
    joined = a.join(b, SEED_COLUMNS, "full")
    assert joined.where(F.col("a").isNull() | F.col("b").isNull() | (F.col("a") != F.col("b"))).count() == 0
