"""Archive listing, decoding and layout parsing against plain-Python versions
written with the standard library."""

import csv
import io
import os
import zipfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealerlake import queries as q
from dealerlake.functions import values as V
from dealerlake.sources.packages import TOKENS


def archives(data_root, folder):
    return pd.read_parquet(os.path.join(data_root, folder, "feed_archives.parquet"))


def readable_members(content):
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        if zf.testzip() is not None:
            return None
        return [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
    except (zipfile.BadZipFile, OSError, EOFError, ValueError):
        return None


def decode(data):
    if data.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig", data[3:].decode("utf-8", errors="replace")
    for enc in ("utf-8", "cp1252"):
        try:
            return enc, data.decode(enc)
        except UnicodeDecodeError:
            pass
    return "latin-1", data.decode("latin-1")


def split_lines(text):
    pieces = text.split("\n")
    if pieces[-1] == "":
        pieces.pop()
    return [p[:-1] if p.endswith("\r") and i < len(text.split("\n")) - 1 else p for i, p in enumerate(pieces)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_scan_and_transcode(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want_members, want_lines = Counter(), Counter()
    for package, received, content in zip(*(archives(data_root, folder)[c] for c in ["package", "received_at", "content"])):
        members = readable_members(bytes(content))
        for name, data in members or []:
            want_members[(package, name, len(data), bytes(data))] += 1
            routed = name.lower().endswith(".txt") and any(t in name.upper() for t in TOKENS)
            if routed:
                enc, text = decode(bytes(data))
                for i, line in enumerate(split_lines(text), start=1):
                    want_lines[(package, name, enc, i, line)] += 1
    got_members = Counter((r.package, r.member, r.size, bytes(r.content)) for r in q.archive_scan(spark, d).collect())
    got_lines = Counter(tuple(r) for r in q.transcode_feeds(spark, d).collect())
    assert got_members == want_members
    assert got_lines == want_lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layout_catalog(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = pd.read_parquet(os.path.join(d, "layout_files.parquet"))
    want = Counter()
    for name, content in zip(files.file_name, files.content):
        report, version = name[:-6].lower(), name[-6:-4]
        rows = list(csv.reader(io.StringIO(content)))[1:]
        inputs = [r[1] for r in rows if len(r) > 1 and r[1].strip()]
        outputs = [(r[3], r[5]) for r in rows if len(r) > 3 and r[3].strip()]
        for i, n in enumerate(inputs):
            want[(report, version, "input", i, n.strip().strip("`"), None)] += 1
        for i, (n, t) in enumerate(outputs):
            want[(report, version, "output", i, n.strip().strip("`"), t.strip())] += 1
    got = Counter(tuple(r) for r in q.layout_catalog_rows(spark, d).collect())
    assert got == want


def test_to_int_rule(spark):
    values = ["12.7", "-3.9", "45,000", "NA", " 7 ", "2147483648", "-2147483648", "", None, "1e3", "+5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(V.to_int(F.col("v"))).collect()]
    assert got == [12, -3, None, None, 7, None, -2147483648, None, None, None, 5]
