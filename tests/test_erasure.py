"""Erasure of customers, against a plain statement of the rule."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlake.operators.erasure import PERSONAL
from dealerlake.operators.summary import service_invoice_summary
from dealerlake.plans.erasure import erase_customers
from dealerlake.plans.load import SUMMARY_TABLE, load_reports, report_table, table_schema
from dealerlake.session import read_table
from dealerlake.sinks.tables import read_manifest, read_named, read_tenants
from dealerlake.sources.layouts import load_layouts

REPORTS = ("refmos", "servta", "sertec")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def rejected(spark, target, layout):
    """Rejected rows with all columns that their files hold."""
    path = f"{target}/_rejects/{layout.report}"
    manifest = read_manifest(spark, path)
    names = StructType.fromJson(manifest["schema"])
    rows = read_named(spark, path, manifest, StructType([*names, *[f for f in table_schema(layout) if f.name not in names.names]]))
    return rows.withColumn("reasons", F.concat_ws(",", "reasons"))


def plainly_erased(df, asked):
    at = {c: i for i, c in enumerate(df.columns)}
    out = Counter()
    for row in df.collect():
        values = list(row)
        if (row.Client, row.RFC) in asked:
            for c in PERSONAL:
                if c in at:
                    values[at[c]] = None
        out[tuple(values)] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_erased_everywhere_and_for_good(spark, data_root, tmp_path, name):
    d, target = os.path.join(data_root, name), str(tmp_path / "tables")
    lines, files = read_table(spark, d, "feed_lines"), read_table(spark, d, "layout_files")
    layouts = load_layouts(files)
    load = lambda: load_reports(lines, files, target, reports=REPORTS)
    load()
    sold = {report: report_table(spark, target, layouts[report]) for report in ("refmos", "servta")}
    kept_aside = {report: rejected(spark, target, layouts[report]) for report in sold}
    known = {(r.Client, r.RFC) for df in [*sold.values(), *kept_aside.values()] for r in df.select("Client", "RFC").distinct().collect() if r.RFC}
    asked = set(sorted(known)[::2])
    assert any((r.Client, r.RFC) in asked for df in kept_aside.values() for r in df.collect())

    want = {report: plainly_erased(df, asked) for report, df in sold.items()}
    want_aside = {report: plainly_erased(df, asked) for report, df in kept_aside.items()}
    hit = {}
    for report, df in sold.items():
        for r in df.collect():
            if (r.Client, r.RFC) in asked:
                hit.setdefault((r.Client, r.Branch, report), []).append(r.RFC)
    sertec = bag(report_table(spark, target, layouts["sertec"]))

    # A blank tax id names nobody, and neither does one without a client.
    requests = spark.createDataFrame([*asked, (31, ""), (31, None), (None, "X")], "Client int, RFC string")
    figures = erase_customers(spark, target, requests, files).collect()
    assert {(r.Client, r.Branch, r.report): (r.erased, r.customers) for r in figures if r.erased} == {
        t: (len(ids), len(set(ids))) for t, ids in hit.items()}
    assert {r.report for r in figures} == set(sold)

    def check():
        for report in sold:
            now = report_table(spark, target, layouts[report])
            assert bag(now) == want[report]
            assert bag(rejected(spark, target, layouts[report])) == want_aside[report]
        assert bag(report_table(spark, target, layouts["sertec"])) == sertec
        assert bag(read_tenants(spark, f"{target}/{SUMMARY_TABLE}")) == bag(service_invoice_summary(report_table(spark, target, layouts["servta"])))
        return {(r.Client, r.Branch, r.report): (r.rows, r.customers_left) for r in figures}

    left = check()
    for (client, branch, report), (rows, customers) in left.items():
        mine = [r for r in report_table(spark, target, layouts[report]).where(f"Client = {client} and Branch = {branch}").collect()]
        assert (rows, customers) == (len(mine), len({r.RFC for r in mine if r.RFC}))
    again = erase_customers(spark, target, requests, files).collect()
    assert all(r.erased == 0 for r in again)
    check()
    load()
    check()
