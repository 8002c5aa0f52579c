"""Cells kept as lists of labels: the same cells, sums and fits as rows of cells give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rakeweave.operators.blocks import product_blocks
from rakeweave.operators.margins import Margin
from rakeweave.operators.rake import rake
from rakeweave.operators.seed import chained_full_join

ORDER = ["area", "sex", "age", "home", "faith"]


@pytest.fixture(scope="module")
def lists(spark):
    """Area a3 has no homes, a9 only homes, and one area or sex is null."""
    base = [(f"a{i}", s, g) for i in range(4) for s in "mf" for g in "xyz"] + [(None, "m", "x"), ("a1", None, "x")]
    homes = [(f"a{i}", s, h) for i in (0, 1, 2, 9) for s in "mf" for h in "pq"]
    faiths = [(f"a{i}", s, f) for i in range(4) for s in "mf" for f in "uvw"[: i + 1]]
    columns = "area string, sex string, "
    return [spark.createDataFrame(rows, f"{columns}{c} string") for rows, c in ((base, "age"), (homes, "home"), (faiths, "faith"))]


def _both(lists):
    rows = chained_full_join(lists[0], lists[1:], ["area", "sex"]).select(*ORDER, F.lit(1.0).alias("persons"))
    return rows, product_blocks(lists[0], lists[1:], ["area", "sex"], ORDER, lambda: rows)


@pytest.mark.parametrize("keys", [["area", "sex"], ["home", "age"], ["sex", "faith"]])
def test_blocks_count_the_cells_that_rows_have(lists, keys):
    rows, blocks = _both(lists)
    want = {tuple(r) for r in rows.groupBy(*keys).count().collect()}
    assert {tuple(r) for r in blocks.sums(*keys).select(*keys, "n_cells").collect()} == want


@pytest.mark.parametrize("decimals", [1, None])
def test_blocks_fit_as_rows_do(lists, tmp_path, decimals):
    rows, blocks = _both(lists)
    keys = {"age": ["area", "age"], "home": ["area", "sex", "home"], "national": ["age", "faith"], "faith": ["area", "sex", "faith"]}
    margins = [Margin(n, rows.dropna().select(*k).distinct().withColumn("freq", (F.abs(F.hash(*k)) % 90 + 5).cast("double")), k) for n, k in keys.items()]
    margins[1].df = margins[1].df.where("area <> 'a2' or home <> 'p'")  # cells of this group drop out
    options = {"max_sweeps": 3, "tol": None, "round_to": decimals}
    want = rake(rows, margins, partition_keys=["area"], **options)
    rake(blocks, margins, state_dir=str(tmp_path), stop_after=1, **options)  # stopped, and resumed below
    got = rake(blocks, margins, state_dir=str(tmp_path), **options)
    cells = {tuple(r)[:-1]: r.persons for r in got.fitted.collect()}
    assert cells == pytest.approx({tuple(r)[:-1]: r.persons for r in want.fitted.collect()}) and cells
    assert got.deltas == pytest.approx(want.deltas) and got.sweeps == 3


def test_groups_are_added_up_without_their_cells(spark):
    """27 billion cells: far more than fit in memory, but sums over three short lists."""
    labels = spark.range(3000).select(F.lit("a").alias("area"), F.lit("m").alias("sex"), F.col("id").cast("string").alias("x"))
    lists = [labels.withColumnRenamed("x", c) for c in ORDER[2:]]
    blocks = product_blocks(lists[0], lists[1:], ["area", "sex"], ORDER, None)
    assert blocks.sums("area", "sex").first().n_cells == 3000**3
    assert {r.n_cells for r in blocks.sums("home").collect()} == {3000**2}


def test_state_of_a_fit_does_not_grow_with_its_cells(spark, tmp_path):
    """A million cells above 0 from three lists of 100 labels: a sweep stores factors, not their weights."""
    labels = spark.range(100).select(F.lit("a").alias("area"), F.lit("m").alias("sex"), F.col("id").cast("string").alias("x"))
    lists = [labels.withColumnRenamed("x", c) for c in ORDER[2:]]
    margins = [Margin(c, df.withColumn("freq", F.col(c).cast("double") * 1e4 + 1e6), ["area", "sex", c]) for c, df in zip(ORDER[2:], lists)]
    fit = rake(product_blocks(lists[0], lists[1:], ["area", "sex"], ORDER, None), margins, max_sweeps=2, tol=None, state_dir=str(tmp_path))
    assert fit.blocks.sums("area").first().zero_cells == 0
    assert sum(f.stat().st_size for f in tmp_path.glob("work_0002/*.parquet")) < 100_000


def test_groups_of_several_keys_are_added_up_at_once(lists):
    _, blocks = _both(lists)
    groupings = [["area", "sex"], ["home"]]
    found = {(r[0], *r._keys): r.n_cells for r in blocks.sums_of_each(groupings).collect()}
    assert found == {(i, *tuple(r)[: len(keys)]): r.n_cells for i, keys in enumerate(groupings) for r in blocks.sums(*keys).collect()}
