"""Properties over generated feed lines (made-up text, including control
characters, pipes, quotes, mojibake and digits)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealerlake.operators.conform import conform_types, good_rows
from dealerlake.operators.summary import service_invoice_summary
from dealerlake.plans.reports import LINE_ID, stage_report, type_report
from dealerlake.session import read_table
from dealerlake.sources.layouts import load_layouts

ALPHABET = st.sampled_from(list("0123456789./-,| \t\r'\"<>#@ÃÑñéá‰¢‘“ßÆabcXYZ"))
FIELD = st.text(ALPHABET, max_size=12)
LINE = st.lists(FIELD, min_size=0, max_size=50).map(lambda fs: "|" + "|".join(fs))


def _lines(spark, texts):
    rows = [("004702_x.zip", "m.txt", i + 1, 47, 2, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "package string, member string, line_no int, client int, branch int, line string")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=40))
def test_reports_never_raise_and_split_whole(spark, small_dir, texts):
    layouts = load_layouts(read_table(spark, small_dir, "layout_files"))
    lines = _lines(spark, texts)
    for report in ["refmos", "servta", "invusa"]:
        staged = stage_report(lines, layouts[report], dt.date(2026, 1, 1), keep=LINE_ID)
        conformed = conform_types(staged, layouts[report]).cache()
        total = conformed.count()
        good = good_rows(conformed).count()
        bad = conformed.where(~F.col("good")).count()
        assert good + bad == total
        type_report(conformed, layouts[report]).collect()
        conformed.unpersist()


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=40))
def test_invoice_summary_preserves_totals(spark, small_dir, texts):
    layouts = load_layouts(read_table(spark, small_dir, "layout_files"))
    staged = stage_report(_lines(spark, texts), layouts["servta"], dt.date(2026, 1, 1), keep=LINE_ID)
    lines = type_report(staged, layouts["servta"])
    summary = service_invoice_summary(lines)
    for column in ["Venta$", "VentaMO$", "CostoTotal$"]:
        want = lines.agg(F.sum(F.col(f"`{column}`"))).first()[0]
        got = summary.agg(F.sum(F.col(f"`{column}`"))).first()[0]
        assert got == want
