"""Streams give the batch answer for any arrival order and batching, and survive a restart."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from rakeweave.buckets import BucketTable
from rakeweave.operators.current import current_cells
from rakeweave.operators.validate import assist_delivery_rules, split_by_rules
from rakeweave.sources.crosstabs import cell_key, read_table
from rakeweave.streaming.deliveries import DeliveryStream, QuarantineStream, read_delivery_stream
from tests.compare import assert_same_rows


def _split(spark, table_df, folder, table, parts, newest_first=True):
    """Write the table as several files, one per slice of extraction times, newest slice first."""
    order = F.col("extracted_at").desc() if newest_first else F.col("extracted_at")
    ranked = table_df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/{table}_{i:03d}.parquet")


def test_stream_merge_equals_batch_merge_with_restart(spark, data_root, tmp_path):
    table = "age_sex_counts"
    raw = read_table(spark, f"{data_root}/sf0.01", table)
    landing = str(tmp_path / "landing")
    _split(spark, raw, landing, table, 4)
    out = str(tmp_path / "out")
    # First run sees two files, as if the job stopped after them; the rerun picks up the rest.
    job = DeliveryStream(spark, table, out, area_totals=True, control_total=True)
    first = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/{table}_00[12].parquet")
    job.run(first, checkpoint=str(tmp_path / "ckpt-a"))
    job.run(read_delivery_stream(spark, landing, table, files_per_batch=1), checkpoint=str(tmp_path / "ckpt-b"))
    want = current_cells(raw, cell_key(table))
    got = job.current.read().select(*raw.columns)
    assert_same_rows(got.toPandas(), want.toPandas())
    totals = want.groupBy("area_code").agg(F.sum("persons").alias("persons"), F.max("extracted_at").alias("last_extract"))
    assert_same_rows(job.area_totals.read().select("area_code", "persons", "last_extract").toPandas(), totals.toPandas())
    total = job.control_total.read().agg(F.sum("total")).first()[0]
    assert total == want.agg(F.sum("persons")).first()[0]


def test_replaying_the_same_files_changes_nothing(spark, data_root, tmp_path):
    table = "age_sex_counts"
    raw = read_table(spark, f"{data_root}/sf0.001", table)
    landing = str(tmp_path / "landing")
    _split(spark, raw, landing, table, 3, newest_first=False)
    out = str(tmp_path / "out")
    job = DeliveryStream(spark, table, out)
    job.run(read_delivery_stream(spark, landing, table, files_per_batch=1), checkpoint=str(tmp_path / "ckpt"))
    job.run(read_delivery_stream(spark, landing, table, files_per_batch=1), checkpoint=str(tmp_path / "ckpt"))
    want = current_cells(raw, cell_key(table))
    assert_same_rows(job.current.read().select(*raw.columns).toPandas(), want.toPandas())


def test_stream_quarantine_sets_bad_rows_aside(spark, data_root, tmp_path):
    table = "age_assist_sex_counts"
    raw = read_table(spark, f"{data_root}/sf0.001", table)
    # Made-up bad rows for the test: a short area code, an unknown band, a negative count.
    bad = spark.createDataFrame(
        [("123", "0-4", True, "Male", 5, None), ("10000000001", "0-3", None, "Male", 5, None),
         ("10000000001", "0-4", False, "Female", -2, None)],
        raw.schema,
    ).withColumn("extracted_at", F.lit("2026-05-01 00:00:00").cast("timestamp"))
    landing = str(tmp_path / "landing")
    _split(spark, raw.unionByName(bad), landing, table, 3)
    job = QuarantineStream(spark, str(tmp_path / "out"))
    job.run(read_delivery_stream(spark, landing, table, files_per_batch=1), checkpoint=str(tmp_path / "ckpt"))
    good, want_bad = split_by_rules(raw.unionByName(bad), assist_delivery_rules())
    assert_same_rows(job.quarantined().toPandas(), want_bad.toPandas())
    assert sorted(r["reason"] for r in job.quarantined().collect()) == ["age", "area_code", "persons"]
    want_current = current_cells(good, cell_key(table))
    got_current = job.current.read().select(*raw.columns)
    assert_same_rows(got_current.toPandas(), want_current.toPandas())


def test_a_later_file_without_a_column_fails_its_batch(spark, data_root, tmp_path):
    table = "age_sex_counts"
    raw = read_table(spark, f"{data_root}/sf0.001", table)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    raw.coalesce(1).write.parquet(f"{landing}/{table}_001.parquet")
    job = DeliveryStream(spark, table, out)
    stream = read_delivery_stream(spark, landing, table, files_per_batch=1)
    job.run(stream)
    raw.drop("persons").coalesce(1).write.parquet(f"{landing}/{table}_002.parquet")
    with pytest.raises(StreamingQueryException, match="missing column persons"):
        job.run(stream)
    assert_same_rows(job.current.read().toPandas(), current_cells(raw, cell_key(table)).toPandas())


def test_a_stopped_update_leaves_all_buckets_as_they_were(spark, tmp_path):
    rows = lambda ids, n: spark.createDataFrame([(f"k{i}", n) for i in ids], "k string, n int")
    table = BucketTable(spark, str(tmp_path / "t"), rows([0], 0).schema, "k", buckets=4)
    assert table.read().count() == 0
    table.replace(rows(range(40), 1))
    fails = rows(range(40), 2).withColumn("n", F.when(F.col("k") == "k7", F.raise_error(F.lit("stop"))).otherwise(F.col("n")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        table.replace(fails)
    assert {r.n for r in table.read().collect()} == {1} and table.read().count() == 40
    # Only the buckets of the new rows change, also for a second writer that expects another number of buckets.
    again = BucketTable(spark, str(tmp_path / "t"), table.schema, "k", buckets=9)
    touched = again.touched(rows([3], 3))
    rest = again.read([b for b in range(4) if b not in touched]).count()
    for n in (3, 4, 5, 6):
        reader = again.read()
        again.replace(rows([3], n))
        assert reader.count() > 0  # the rows read before the update are still there
        assert sorted(r.n for r in again.read().collect()) == [1] * rest + [n]
