"""Staged download folders, and dimensions whose ids last."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from rakeweave.operators.validate import assist_delivery_rules, split_by_rules
from rakeweave.plans.warehouse import load_star_schema, stage_download_folder
from rakeweave.sources.crosstabs import crosstab_schema
from rakeweave.storage import read_published

UNKNOWN = "Unknown or not applicable"


def zipped(members: dict[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def test_download_folder(spark, tmp_path):
    folder = tmp_path / "downloads"
    (folder / "raw-data/old").mkdir(parents=True)
    long = os.urandom(1000) * 40_000  # more than two pieces
    stored = zipped({"good.txt": b"kept", "bad.txt": b"damaged here"}, zipfile.ZIP_STORED)
    squeezed = zipped({"one.txt": bytes(range(256)) * 400}, zipfile.ZIP_BZIP2)
    whole = zipped({"läs.txt": b"", "folder/": b"", "folder/a.csv": b"x,y", "long.bin": long})
    files = {
        "raw-data/whole.zip": whole, "raw-data/part.zip": stored.replace(b"damaged", b"DAMAGED"), "raw-data/cut.zip": whole[:300],
        "raw-data/bzip.zip": squeezed[:60] + bytes(20) + squeezed[80:], "raw-data/none.zip": b"", "raw-data/bare.zip": zipped({}),
        "raw-data/notes.txt": b"n", "raw-data/old/x.zip": whole, "raw-data/UPPER.ZIP": whole,
    }
    for path, content in files.items():
        (folder / path).write_bytes(content)
    dests = ["raw-data/whole.zip", "raw-data/whole.zip", "raw-data/old/x.zip", "raw-data/Whole.zip", "raw-data/none.zip"]
    manifest = spark.createDataFrame([(i, f"u{i}", d) for i, d in enumerate(dests)], "archive_id long, url string, dest string")
    out = str(tmp_path / "out")
    assert {tuple(r) for r in stage_download_folder(spark, manifest, str(folder), out).collect()} == {
        ("raw-data/whole.zip", 2, "expanded", 3, len(long) + 3),
        ("raw-data/part.zip", 0, "unreadable", 1, 4),
        ("raw-data/cut.zip", 0, "unreadable", 0, 0),
        ("raw-data/bzip.zip", 0, "unreadable", 0, 0),
        ("raw-data/none.zip", 1, "empty", 0, 0),
        ("raw-data/bare.zip", 0, "expanded", 0, 0),
        ("raw-data/old/x.zip", 1, "present", 0, 0),
        ("raw-data/Whole.zip", 1, "pending", 0, 0),
    }
    pieces = spark.read.parquet(f"{out}/staging/readable=true").where("member = 'long.bin'").orderBy("piece").collect()
    assert len(pieces) == 3 and b"".join(p.content for p in pieces) == long
    assert [r.url for r in spark.read.parquet(f"{out}/pending").collect()] == ["u3"]
    assert spark.read.parquet(f"{out}/quarantine").count() == 4


def test_folder_without_archives(spark, tmp_path):
    (tmp_path / "downloads").mkdir()
    manifest = spark.createDataFrame([(1, "u", "raw-data/a.zip")], "archive_id long, url string, dest string")
    report = stage_download_folder(spark, manifest, str(tmp_path / "downloads"), str(tmp_path / "out"))
    assert [tuple(r) for r in report.collect()] == [("raw-data/a.zip", 1, "pending", 0, 0)]


@pytest.mark.filterwarnings("ignore:kind")
def test_ids_last_over_loads(spark, tmp_path):
    def on(month: int, day: int) -> dt.datetime:
        return dt.datetime(2026, month, day)

    rows = [
        ("b", "x", 1, on(3, 2)), ("b", None, 2, on(3, 2)), ("b", UNKNOWN, 3, on(3, 5)), ("b", "x", 1, on(3, 2)),
        ("a", "x", 4, on(4, 1)), ("b", "x", 5, on(4, 1)), ("a", "é", 6, on(4, 2)), ("a", "w", 7, on(4, 9)),
    ]
    deliveries = spark.createDataFrame(rows, "area string, kind string, persons long, extracted_at timestamp")
    march, april = deliveries.where("extracted_at < '2026-04-01'"), deliveries.where("extracted_at >= '2026-04-01'")
    place = str(tmp_path / "steps")

    def stored(where: str) -> tuple:
        dims = [{tuple(r)[:2] for r in read_published(spark, f"{where}/d_{c}").collect()} for c in ("area", "kind")]
        return *dims, sorted((r.area_id, r.kind_id, r.persons) for r in read_published(spark, f"{where}/fact").collect())

    load_star_schema(march, ["area", "kind"], place)
    assert stored(place) == ({(1, "b")}, {(1, "x"), (2, UNKNOWN)}, [(1, 1, 1), (1, 2, 2), (1, 2, 3)])
    load_star_schema(april, ["area", "kind"], place)
    after = stored(place)
    assert after[:2] == ({(1, "b"), (2, "a")}, {(1, "x"), (2, UNKNOWN), (3, "w"), (4, "é")})
    assert after[2] == [(1, 1, 5), (1, 2, 2), (1, 2, 3), (2, 1, 4), (2, 3, 7), (2, 4, 6)]
    load_star_schema(march, ["area", "kind"], place)
    assert stored(place) == after
    load_star_schema(deliveries, ["area", "kind"], str(tmp_path / "at once"))
    assert stored(str(tmp_path / "at once")) == after


def test_area_code_with_a_newline_is_set_aside(spark):
    """The codes are made up for the test."""
    rows = [(code, "0-4", True, "Male", 1, dt.datetime(2026, 3, 2)) for code in ("12345678901", "12345678901\n")]
    good, bad = split_by_rules(spark.createDataFrame(rows, crosstab_schema("age_assist_sex_counts")), assist_delivery_rules())
    assert [r.area_code for r in good.collect()] == ["12345678901"] and bad.count() == 1
