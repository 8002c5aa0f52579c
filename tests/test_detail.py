"""Populations in more detail, and margins of any keys and size."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from rakeweave.operators.rake import rake
from rakeweave.operators.margins import Margin
from rakeweave.parallel import together
from rakeweave.plans.census import margin_keys
from rakeweave.storage import publish_version, read_published
from tests.test_rake import numpy_rake


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_margins_with_some_partition_keys_match_plain_fitting(spark, broadcast_rows):
    """Cells by area and sex, fitted to margins by both, by area alone, by neither, and by a column of many values."""
    rows = [(f"a{i}", s, g, h, float(1 + (i * 7 + j) % 5)) for i in range(12) for j, (s, g, h) in enumerate((s, g, h) for s in "mf" for g in "xyz" for h in "pq")]
    seed = spark.createDataFrame(rows, "area string, sex string, kind string, home string, persons double")
    keys = {"kind": ["area", "sex", "kind"], "home": ["area", "home"], "national": ["kind", "home"], "area": ["area"]}
    margins = [Margin(n, seed.groupBy(*k).agg((F.abs(F.hash(*k)) % 90 + 5).cast("double").alias("freq")), k) for n, k in keys.items()]
    margins[1].df = margins[1].df.where("area <> 'a3' or home <> 'p'")  # cells of this group drop out
    got = rake(seed, margins, max_sweeps=3, tol=None, round_to=None, partition_keys=["area", "sex"], broadcast_rows=broadcast_rows)
    want, log = numpy_rake(seed.toPandas(), [(m.keys, m.df.toPandas()) for m in margins], max_sweeps=3, tol=None, rounding=False)
    both = got.fitted.toPandas().merge(want, on=["area", "sex", "kind", "home"], how="outer")
    assert len(both) == len(want) == 12 * 12 - 6
    assert np.allclose(both["persons_x"], both["persons_y"]) and got.deltas == pytest.approx(log)


def test_versions_are_whole_or_absent(spark, tmp_path):
    place = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, place)
    publish_version(spark.range(3), place)
    old = read_published(spark, place)
    fails = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        publish_version(fails, place)
    assert read_published(spark, place).count() == 3
    publish_version(spark.range(5), place)
    assert read_published(spark, place).count() == 5 and old.count() == 3


def test_a_failure_among_jobs_run_together_is_raised(spark):
    assert together(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [3, 1, 2] and together(spark, len, []) == []
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda n: 1 // n, [1, 0])
