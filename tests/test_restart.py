"""Stopped and repeated jobs: the same result as one unbroken run on the same deliveries."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from rakeweave.operators.margins import Margin
from rakeweave.operators.rake import rake
from rakeweave.plans import jobs
from rakeweave.sources import archives as arc
from rakeweave.sources.crosstabs import CROSSTAB_TABLES


def _problem(spark):
    rows = [(f"a{i:03d}", s, g, 1.0) for i in range(60) for s in "mf" for g in "xy"]
    seed = spark.createDataFrame(rows, "area STRING, sex STRING, kind STRING, persons DOUBLE")
    by_kind = seed.groupBy("area", "sex", "kind").agg((F.abs(F.hash("area", "kind")) % 50 + 1).cast("double").alias("freq"))
    by_sex = seed.groupBy("area", "sex").agg((F.abs(F.hash("area", "sex")) % 90 + 5).cast("double").alias("freq"))
    return seed, [Margin("kind", by_kind, ["area", "sex", "kind"]), Margin("sex", by_sex, ["area", "sex"])]


@pytest.mark.parametrize("resumed_partitions", ["3", "16"])
def test_resumed_fit_keeps_every_cell_when_partitions_change(spark, tmp_path, resumed_partitions):
    seed, margins = _problem(spark)
    options = {"max_sweeps": 3, "tol": None}
    whole = {tuple(r) for r in rake(seed, margins, **options).fitted.collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    state = str(tmp_path / "state")
    first = rake(seed, margins, state_dir=state, stop_after=1, **options)
    assert not first.finished
    (tmp_path / "state" / "log_0002").mkdir()  # what a stop during the next write leaves behind
    try:
        spark.conf.set("spark.sql.shuffle.partitions", resumed_partitions)
        resumed = rake(seed, margins, state_dir=state, **options)
        assert resumed.finished and resumed.sweeps == 3
        assert {tuple(r) for r in resumed.fitted.collect()} == whole
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _deliveries(spark, source, target, change):
    for table in [*CROSSTAB_TABLES, "national_citizen_indig"]:
        df = spark.read.parquet(f"{source}/{table}.parquet")
        (change(df) if table == "age_sex_counts" else df).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def test_second_run_into_one_folder_follows_corrected_deliveries(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    doubled = _deliveries(spark, source, tmp_path / "doubled", lambda df: df.withColumn("persons", F.col("persons") * 2))
    total = lambda df: df.agg(F.sum("persons")).first()[0]
    out = str(tmp_path / "out")
    first = total(jobs.synthesize_population(spark, source, out))
    assert total(jobs.synthesize_population(spark, doubled, out)) == pytest.approx(2 * first, rel=0.01)


def test_negative_control_count_fails(spark, data_root, tmp_path):
    bad = _deliveries(spark, f"{data_root}/sf0.001", tmp_path / "bad", lambda df: df.withColumn("persons", -F.col("persons") - 1))
    with pytest.raises(Exception, match="null or negative"):
        jobs.prepare_margins(spark, bad, str(tmp_path / "out"))


def test_download_folder_with_a_damaged_member(spark, tmp_path):
    folder = tmp_path / "raw-data"
    folder.mkdir()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("good.txt", "kept")
        zf.writestr("bad.txt", "damaged content")
    # Made up for the test: the stored bytes of one member no longer fit its checksum.
    (folder / "a.zip").write_bytes(buffer.getvalue().replace(b"damaged content", b"DAMAGED content"))
    files = arc.read_download_folder(spark, str(folder))
    assert [r["path"] for r in arc.archive_list(files).collect()] == ["raw-data/a.zip"]
    assert [r["member"] for r in arc.expand_archives(files).collect()] == ["good.txt"]
    assert [r["reason"] for r in arc.archive_quarantine(files).collect()] == ["unreadable"]
