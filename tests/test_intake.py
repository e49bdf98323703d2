"""Intake of made-up packages: empty feeds, unreadable archives, batch sizes and
layout versions."""

import datetime as dt
import io
import zipfile

from dealerlake.plans.load import process_inbox
from dealerlake.session import read_table
from dealerlake.sinks.tables import read_tenants
from dealerlake.sources import archives
from dealerlake.sources.layouts import load_layouts

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)
LINE = b"|ot1|af10|05/03/2024|1|2|m7|Ana|servicio|cliente\n"


def package(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members.items():
            archive.writestr(f"{name}.txt", data)
    return bytearray(out.getvalue())


def inbox(spark, *rows):
    return spark.createDataFrame(list(rows), "package string, received_at timestamp, content binary")


def test_an_empty_feed_empties_its_tenant(spark, small_dir, tmp_path):
    layouts = read_table(spark, small_dir, "layout_files")
    older = ("004702_20250601_1.zip", T0, package(a_SERTEC=LINE))
    newer = ("004702_20250701_1.zip", T0 + dt.timedelta(days=30), package(a_SERTEC=b""))
    for rows, loaded in (([older], 1), ([older, newer], 0)):
        status = process_inbox(inbox(spark, *rows), layouts, str(tmp_path)).collect()
        assert [(r.package, r.status, r.loaded, r.rejected) for r in status] == [(rows[-1][0], "ok", loaded, 0)]
        assert read_tenants(spark, f"{tmp_path}/tables/sertec").count() == loaded


def test_unreadable_packages_are_told_apart(spark):
    rows = inbox(spark, ("good.zip", T0, package(a_SERTEC=LINE)), ("bad.zip", T0, bytearray(b"made-up bytes, no archive")))
    assert [(r.package, r.member, r.size) for r in archives.archive_scan(rows).collect()] == [("good.zip", "a_SERTEC.txt", len(LINE))]
    assert [(r.package, r.reason.split(":")[0]) for r in archives.unreadable_packages(rows).collect()] == [("bad.zip", "BadZipFile")]


def test_frames_close_by_bytes_and_rows():
    sizes = lambda *given: [len(f) for f in archives._frames(((n, (n,)) for n in given), ["n"])]
    assert sizes(1, archives.BATCH_BYTES, 1, 1) == [2, 2]
    assert sizes(*[0] * (archives.BATCH_ROWS + 1)) == [archives.BATCH_ROWS, 1]
    assert sizes() == []


def test_highest_layout_version_counts_and_changes_are_seen(spark, tmp_path):
    text = "n,in,n,out,bind,type\n1,a,1,{},%s,int\n"
    path = f"{tmp_path}/layout_files.parquet"
    for names in ({"01": "old", "02": "new"}, {"01": "old", "02": "newer"}):
        rows = [(f"sertec{v}.csv", text.format(name)) for v, name in reversed(names.items())]
        spark.createDataFrame(rows, "file_name string, content string").toPandas().to_parquet(path)
        assert load_layouts(spark.read.parquet(path))["sertec"].outputs == ((names["02"], "int"),)
