"""Plan checks: a report is one narrow projection over its lines (no shuffle,
no Python), and scans read only the columns they use."""

import datetime as dt

import pytest

from dealerlake.operators.conform import conform_types
from dealerlake.plans.reports import LINE_ID, SPECS, stage_report, type_report
from dealerlake.session import read_table
from dealerlake.sources.feeds import line_scan
from dealerlake.sources.layouts import load_layouts


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", sorted(SPECS))
def test_report_is_one_narrow_projection(spark, small_dir, tmp_path, report):
    layouts = load_layouts(read_table(spark, small_dir, "layout_files"))
    lines = line_scan(read_table(spark, small_dir, "feed_lines"))
    lines.write.partitionBy("report").parquet(str(tmp_path / "lines"))
    staged_lines = spark.read.parquet(str(tmp_path / "lines")).where(f"report = '{report}'")
    staged = stage_report(staged_lines, layouts[report], dt.date(2026, 1, 1), keep=LINE_ID)
    plan = plan_text(type_report(conform_types(staged, layouts[report]), layouts[report], keep=LINE_ID))
    for banned in ("Exchange", "BatchEvalPython", "ArrowEvalPython", "SortMergeJoin"):
        assert banned not in plan, banned
    assert "PartitionFilters: [isnotnull(report" in plan


def test_line_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(line_scan(read_table(spark, small_dir, "feed_lines")))
    schemas = []
    for line in plan.split("\n"):
        if "FileScan parquet" in line:
            fields = line.split("ReadSchema: struct<")[1].split(">")[0]
            schemas.append({f.split(":")[0] for f in fields.split(",")})
    # The lines are read with the four columns the scan returns; member
    # routing reads only package, member and arrival time.
    assert {"package", "member", "line_no", "line"} in schemas
    for cols in schemas:
        assert cols in ({"package", "member", "line_no", "line"}, {"package", "member", "received_at"},
                        {"package", "member"})
