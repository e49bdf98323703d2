"""Business rules at their edges, and small table operations, on made-up values."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealerlake import queries
from dealerlake.functions import measures as M
from dealerlake.functions import values as V
from dealerlake.operators.summary import invoice_net_sign_summary, service_invoice_summary
from dealerlake.plans.load import loaded_rows
from dealerlake.session import read_table
from dealerlake.sinks import tables


def values(spark, schema, rows, column):
    """What a column gives for each row, in the rows' order."""
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"i int, {schema}")
    return [r[1] for r in sorted(df.select("i", column).collect())]


def test_workshop(spark):
    types = {"HYP": "HYP", "x LYP-2": "HYP", "CARROCERIA": "HYP", "ASEGURADO": "HYP", "hyp": "SERVICIO", "H.P.": "SERVICIO", "": "SERVICIO", None: "SERVICIO"}
    assert values(spark, "t string", [(t,) for t in types], M.classify_workshop(F.col("t"))) == list(types.values())


def test_profit(spark):
    rows = {(10, 4): 6, (4, 10): -6, (0, 4): 0, (10, 0): 0, (None, 0): 0, (0, None): 0, (None, 4): None, (10, None): None}
    amounts = [tuple(None if v is None else Decimal(v) for v in row) for row in rows]
    assert values(spark, "s decimal(18,4), c decimal(18,4)", amounts, M.guarded_profit(F.col("s"), F.col("c"))) == list(rows.values())


def test_reported_profit(spark):
    # A missing field is 0, a blank one unknown.
    given = {"12.5": Decimal("12.5"), "-3": Decimal(-3), None: Decimal(0), "": None, "N/D": None}
    assert values(spark, "p string", [(p,) for p in given], M.reported_profit(F.col("p"))) == list(given.values())
    sale = M.reported_profit(F.lit("1"), F.col("s"), use_sale=True)
    assert values(spark, "s string", [("7",), (None,)], sale) == [Decimal(7), Decimal(0)]


@pytest.mark.parametrize("default", [0, None])
def test_stock_age(spark, default):
    rows = [(dt.date(2025, 12, 30),), (dt.date(2026, 1, 1),), (dt.date(2026, 1, 3),), (None,)]
    age = V.stock_age_days(F.col("d"), F.lit(dt.date(2026, 1, 1)), default)
    assert values(spark, "d date", rows, age) == [2, 0, -2, default]


def test_purchases_need_a_valid_date(spark, small_dir):
    dates = ["02/03/24", "31/02/24", "", "2024-03-02", "29/02/24"]
    rows = [("004702_20250601_1.zip", dt.datetime(2025, 6, 1), "a_REFCOM.txt", k, f"|F{k}|{day}|a|b|1|1|1|c|d|e|f") for k, day in enumerate(dates)]
    lines = spark.createDataFrame(rows, "package string, received_at timestamp, member string, line_no int, line string")
    got = loaded_rows(lines, read_table(spark, small_dir, "layout_files"), "refcom").collect()
    assert {(r.Factura, r.FechaFactura) for r in got} == {("F0", dt.date(2024, 3, 2)), ("F4", dt.date(2024, 2, 29))}


def test_invoice_summary(spark):
    """Lines of one invoice are summed if all its attributes agree; the sign follows the sum."""
    lines = spark.createDataFrame(
        [(1, 1, "A", "X", 5, 1), (1, 1, "A", "X", -9, 1), (1, 1, "A", None, 3, 0), (1, 1, "A", None, -3, 2), (1, 2, "A", "X", 2, None)],
        "Client int, Branch int, Factura string, RFC string, v int, c int").select(
        "Client", "Branch", "Factura", "RFC", F.col("v").cast("decimal(18,4)").alias("Venta$"), F.col("c").cast("decimal(18,4)").alias("Costo$"))
    got = {tuple(r) for r in service_invoice_summary(lines).collect()}
    assert got == {(1, 1, "A", "X", -4, 2, -1), (1, 1, "A", None, 0, 2, 0), (1, 2, "A", "X", 2, None, 1)}
    assert {tuple(r) for r in invoice_net_sign_summary(lines).collect()} == {(1, 1, "A", -4, 4, -1), (1, 2, "A", 2, None, 1)}


def test_money_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "Costo int, CostoUnit int, `CostoUnit$` int, costo_compra int, CostoActual int")
    renamed = tables.money_rename(df)
    assert renamed.columns == ["Costo$", "CostoUnit", "CostoUnit$", "costo_compra", "CostoActual$"]
    assert tuple(renamed.first()) == (1, 2, 3, 4, 5)


def test_parquet_tables(spark, tmp_path):
    rows = [(31, 1, "a"), (31, 1, "a"), (31, 2, None), (32, 1, "b")]
    df = spark.createDataFrame(rows, "client int, branch int, v string")
    for _ in range(2):
        tables.parquet_sink(df, str(tmp_path / "plain"))
    assert sorted(map(str, tables.parquet_scan(spark, str(tmp_path / "plain")).collect())) == sorted(map(str, df.collect()))
    part = tables.partitioned_view(df, str(tmp_path / "parts"), 31, 1, "one_branch")
    assert part.columns == df.columns and [tuple(r) for r in part.collect()] == rows[:2]


def test_empty_report_tables_have_the_declared_types(spark, small_dir):
    columns = queries.create_report_table(spark, small_dir).collect()
    root = queries.job_folder(spark, "empty_tables", small_dir)
    assert len({c.report for c in columns}) == 12
    for report in {c.report for c in columns}:
        want = [(c.name, c.spark_type) for c in sorted(columns, key=lambda c: c.position) if c.report == report]
        table = spark.read.parquet(os.path.join(root, report))
        assert table.dtypes == want and table.count() == 0
    money = {c.name: c.spark_type for c in columns if c.report == "refmos"}
    assert (money["Costo$"], money["FechaFactura"], money["VentasNetas"], money["RFC"]) == ("decimal(35,10)", "date", "tinyint", "string")
