"""Small built inputs for margins, bands, joins, dimensions, profiles and archives."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from rakeweave.functions.bands import AGE04514_BREAKS, AGE014_BREAKS, AGE5YR_BREAKS, band_crosswalk, cut_bands
from rakeweave.functions.labels import flag_label
from rakeweave.operators.current import current_cells
from rakeweave.operators.margins import prepare_margin
from rakeweave.operators.seed import chained_full_join, natural_full_join
from rakeweave.sources import archives as arc
from rakeweave.sources.crosstabs import SchemaMismatch, read_declared, crosstab_schema


def test_margin_labels_zero_and_rescale(spark):
    df = spark.createDataFrame([(True, 0), (False, 7), (None, 1)], "flag BOOLEAN, n BIGINT")
    total = spark.createDataFrame([(100.0,)], "total DOUBLE")
    got = prepare_margin(df, [("flag", flag_label("flag"))], total, count="n").collect()
    assert sorted((r["flag"], round(r["freq"], 9)) for r in got) == [
        ("FALSE", 70.0), ("TRUE", 20.0), ("Unknown or not available", 10.0)
    ]


@pytest.mark.parametrize("bad", [None, -1])
def test_margin_rejects_null_or_negative_counts(spark, bad):
    df = spark.createDataFrame([(True, 3), (False, bad)], "flag BOOLEAN, n BIGINT")
    total = spark.createDataFrame([(100.0,)], "total DOUBLE")
    with pytest.raises(Exception, match="null or negative"):
        prepare_margin(df, [("flag", flag_label("flag"))], total, count="n").collect()


def test_bands_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(v,) for v in (0, 4, 5, 14, 200, -1, 201, None)], "age INT")
    got = [r["b"] for r in df.select(cut_bands("age", AGE04514_BREAKS).alias("b")).collect()]
    assert got == ["0-4", "0-4", "5-14", "5-14", "85+", None, None, None]


def test_crosswalk_has_sixteen_rows_and_sixteen_pairs(spark):
    cw = band_crosswalk(spark, {"a": AGE04514_BREAKS, "b": AGE014_BREAKS, "c": AGE5YR_BREAKS})
    assert cw.count() == 16
    assert cw.select("a", "c").distinct().count() == 16


def test_two_kinds_of_full_join(spark):
    left = spark.createDataFrame([("x", 1), (None, 2)], "k STRING, a INT")
    right = spark.createDataFrame([("y", 3), (None, 4)], "k STRING, b INT")
    natural = {tuple(r) for r in natural_full_join(left, right, ["k"]).collect()}
    assert natural == {("x", 1, None), ("y", None, 3), (None, 2, 4)}
    chained = sorted(
        (tuple(r) for r in chained_full_join(left, [right], ["k"]).select("k", "a", "b").collect()),
        key=repr,
    )
    assert chained == sorted([("x", 1, None), (None, 2, None), (None, None, 3), (None, None, 4)], key=repr)


def test_current_cells_keep_latest_and_match_null_keys(spark):
    t1, t2 = dt.datetime(2026, 3, 2), dt.datetime(2026, 4, 2)
    rows = [("1", None, 5, t1), ("1", None, 7, t2), ("1", None, 7, t2), ("1", True, 1, t2), ("1", True, 9, t1)]
    df = spark.createDataFrame(rows, "area_code STRING, flag BOOLEAN, persons BIGINT, extracted_at TIMESTAMP")
    got = {(r["flag"], r["persons"]) for r in current_cells(df, ["area_code", "flag"]).collect()}
    assert got == {(None, 7), (True, 1)}


def test_scan_refuses_changed_types(spark, tmp_path):
    df = spark.createDataFrame([("1", 1, "Male", 3, dt.datetime(2026, 3, 2))],
                               "area_code STRING, age STRING, sex STRING, persons BIGINT, extracted_at TIMESTAMP")
    path = str(tmp_path / "age_sex_counts.parquet")
    df.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="age is string"):
        read_declared(spark, path, crosstab_schema("age_sex_counts"))


@pytest.mark.parametrize("lacking_first", [True, False])
def test_every_file_must_hold_the_declared_columns(spark, tmp_path, lacking_first):
    schema = crosstab_schema("english_sex_counts")
    whole = spark.createDataFrame([("10000000001", True, "Male", 3, dt.datetime(2026, 3, 2))], schema)
    path = str(tmp_path / "english sex.parquet")
    for part in (whole.drop("only_english"), whole) if lacking_first else (whole, whole.drop("only_english")):
        part.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column only_english"):
        read_declared(spark, path, schema)
    both = str(tmp_path / "both.parquet")
    whole.union(whole).repartition(2).write.parquet(both)
    assert read_declared(spark, both, schema).count() == 2


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_archive_staging(spark):
    when = dt.datetime(2026, 3, 2)
    good_a = _zip({"m.csv": b"1,2\n", "readme.txt": b"a"})
    good_b = _zip({"m.csv": b"3,4\n", "dir/": b""})
    # Made up for the test: two small archives, an empty file and a deliberately cut archive.
    files = [
        ("raw-data/a.zip", when, len(good_a), good_a),
        ("raw-data/b.zip", when, len(good_b), good_b),
        ("raw-data/U.ZIP", when, len(good_a), good_a),
        ("raw-data/notes.txt", when, 3, b"abc"),
        ("raw-data/old/c.zip", when, len(good_a), good_a),
        ("raw-data/empty.zip", when, 0, b""),
        ("raw-data/cut.zip", when, 10, good_a[:10]),
    ]
    files_df = spark.createDataFrame(files, "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY")
    manifest = spark.createDataFrame(
        [(1, "u1", "raw-data/a.zip"), (2, "u2", "raw-data/b.zip"), (3, "u3", "raw-data/c.zip"), (4, "u4", "raw-data/u.zip")],
        "archive_id BIGINT, url STRING, dest STRING",
    )
    pending = {r["dest"] for r in arc.manifest_pending(manifest, files_df).collect()}
    assert pending == {"raw-data/c.zip", "raw-data/u.zip"}
    listed = {r["path"] for r in arc.archive_list(files_df).collect()}
    assert listed == {"raw-data/a.zip", "raw-data/b.zip", "raw-data/empty.zip", "raw-data/cut.zip"}
    members = {(r["archive"], r["member"], r["size"]) for r in arc.expand_archives(files_df).collect()}
    assert members == {("raw-data/a.zip", "m.csv", 4), ("raw-data/a.zip", "readme.txt", 1), ("raw-data/b.zip", "m.csv", 4)}
    bad = {(r["path"], r["reason"]) for r in arc.archive_quarantine(files_df).collect()}
    assert bad == {("raw-data/empty.zip", "empty"), ("raw-data/cut.zip", "unreadable")}
    clashes = arc.member_name_clashes(arc.archive_member_index(files_df)).collect()
    assert [(r["member"], r["n_archives"], list(r["archives"])) for r in clashes] == [
        ("m.csv", 2, ["raw-data/a.zip", "raw-data/b.zip"])
    ]
    conflicts = {(r["archive_id"], r["reason"]) for r in arc.manifest_conflicts(manifest, files_df).collect()}
    assert conflicts == {(4, "case")}


def test_chained_full_join_expands_without_sorting_the_product(spark):
    base = spark.createDataFrame([("k", 1), ("k", 1), ("only", 2), (None, 3)], "k string, a int")
    first = spark.createDataFrame([("k", 10), ("k", None), ("else", 12)], "k string, b int")
    second = spark.createDataFrame([("k", "x"), ("k", "y")], "k string, c string")
    out = chained_full_join(base, [first, second], ["k"])
    pairs = [("k", 1, b, c) for b in (10, None) for c in "xy"]
    want = [*pairs, *pairs, ("only", 2, None, None), (None, 3, None, None), (None, None, 12, None)]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)
    assert "Generate explode" in out._jdf.queryExecution().toString()
