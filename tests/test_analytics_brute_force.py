"""Analytics over the loaded report tables against pandas versions."""

import math
import os
from decimal import Decimal

import pandas as pd
import pytest

from dealerlake import queries as q
from dealerlake.sinks.tables import read_tenants
from dealerlake.sources import packages as P
from dealerlake.sources.feeds import member_list
from tests import plain_rules as R


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    target = q._load_target(spark, d)

    def table(report):
        return read_tenants(spark, os.path.join(target, report)).toPandas()

    return spark, d, table


def dec_sum(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    return sum(vals, Decimal(0)) if vals else None


def test_monthly_vehicle_sales(loaded):
    spark, d, table = loaded
    want = {}
    for report, kind in [("vtanue", "new"), ("vtausa", "used")]:
        t = table(report)
        for row in t.itertuples(index=False):
            day = getattr(row, "FechaFactura")
            month = None if day is None or pd.isna(day) else day.replace(day=1)
            key = (int(row.Client), int(row.Branch), kind, month)
            acc = want.setdefault(key, [0, [], []])
            acc[0] += int(row.VentasNetas)
            acc[1].append(row[t.columns.get_loc("Venta$")])
            acc[2].append(row[t.columns.get_loc("Costo$")])
    want = {k: (u, dec_sum(s), dec_sum(c), R.markup(dec_sum(s), dec_sum(c))) for k, (u, s, c) in want.items()}
    got = {(r.Client, r.Branch, r.kind, r.month): (r.units, r.sale, r.cost, r.markup)
           for r in q.monthly_vehicle_sales(spark, d).collect()}
    assert got == want


def test_parts_stock_value(loaded):
    spark, d, table = loaded
    t = table("refinv")
    want = {}
    for (c, b, a), g in t.groupby(["Client", "Branch", "Almacen"], dropna=False):
        parts = len({p for p in g.NumeroParte if p})
        want[(int(c), int(b), a)] = (parts, dec_sum(g.Existencia), dec_sum(g["Costo$"]))
    got = {(r.Client, r.Branch, r.Almacen): (r.parts, r.units, r.value) for r in q.parts_stock_value(spark, d).collect()}
    assert got == want


def test_vehicle_service_history(loaded):
    spark, d, table = loaded
    sold = pd.concat([table("vtanue"), table("vtausa")])
    sold = sold[sold.Vin != ""].groupby(["Client", "Vin"]).FechaFactura.min()
    service = table("servta")
    want = {}
    for (client, vin), first in sold.items():
        s = service[(service.Client == client) & (service.Vin == vin)]
        visits = len({f for f in s.Factura if f})
        sale = dec_sum(s["Venta$"]) if len(s) else None
        want[(int(client), vin)] = (None if pd.isna(first) else first, visits, sale)
    got = {(r.Client, r.Vin): (r.sold_on, r.visits, r.service_sale) for r in q.vehicle_service_history(spark, d).collect()}
    assert got == want


def test_open_order_parts_value(loaded):
    spark, d, table = loaded
    orders, parts = table("seroep"), table("refoep")
    orders = orders[orders.NumeroOT != ""]
    want = {}
    for (c, b, ot), g in orders.groupby(["Client", "Branch", "NumeroOT"]):
        p = parts[(parts.Client == c) & (parts.Branch == b) & (parts.NumeroOT == ot)]
        want[(int(c), int(b), ot)] = (dec_sum(g["Venta$"]), len(p),
                                      dec_sum(p["Venta$"]) if len(p) else None, dec_sum(p["Costo$"]) if len(p) else None)
    got = {(r.Client, r.Branch, r.NumeroOT): (r.order_sale, r.part_lines, r.parts_sale, r.parts_cost)
           for r in q.open_order_parts_value(spark, d).collect()}
    assert got == want


def test_distinct_customers_and_quantiles(loaded):
    spark, d, table = loaded
    ids = pd.concat([table(r)[["Client", "Branch", "RFC"]] for r in ["vtanue", "vtausa", "refmos", "servta"]])
    ids = ids[ids.RFC != ""]
    want = {(int(c), int(b)): g.RFC.nunique() for (c, b), g in ids.groupby(["Client", "Branch"])}
    got = {(r.Client, r.Branch): r.customers for r in q.approx_distinct_customers(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert got[k] == exact if exact < 100 else abs(got[k] - exact) <= 0.05 * exact
    sales = table("refmos")
    for r in q.sale_amount_quantiles(spark, d).collect():
        v = sorted(float(x) for x in sales[(sales.Client == r.Client) & (sales.Branch == r.Branch)]["Venta$"] if x is not None)
        assert r.n == len(v)
        for p, got_q in [(0.5, r.p50), (0.9, r.p90)]:
            lo = sum(1 for x in v if x < got_q)
            hi = sum(1 for x in v if x <= got_q)
            assert lo - 0.01 * len(v) <= p * len(v) <= hi + 0.01 * len(v)


def rows_of(table):
    """Rows as dicts, missing values as None."""
    return [{c: None if pd.isna(v) else v for c, v in row.items()} for row in table.to_dict("records")]


def by_key(rows, *keys):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[k] for k in keys), []).append(row)
    return groups


def result(df, *keys):
    return {tuple(r[k] for k in keys): tuple(v for c, v in r.asDict().items() if c not in keys) for r in df.collect()}


def month(day):
    return None if day is None else day.replace(day=1)


SALES = {"new": "vtanue", "used": "vtausa", "counter": "refmos", "workshop": "refser", "service": "servta"}


def all_sales(table):
    return [row | {"department": d, "month": month(row["FechaFactura"])} for d, r in SALES.items() for row in rows_of(table(r))]


def test_customer_value(loaded):
    spark, d, table = loaded
    want = {}
    for key, rows in by_key([r for r in all_sales(table) if r["RFC"]], "Client", "RFC").items():
        days = [r["FechaFactura"] for r in rows if r["FechaFactura"]]
        sale = lambda *of: dec_sum(r["Venta$"] for r in rows if r["department"] in of)
        want[key] = (len({r["Branch"] for r in rows}), min(days, default=None), max(days, default=None),
                     sum(r["VentasNetas"] or 0 for r in rows if r["department"] in ("new", "used")),
                     sale("new", "used"), sale("counter", "workshop"), sale("service"))
    assert result(q.customer_value(spark, d), "Client", "RFC") == want


def test_department_profit(loaded):
    spark, d, table = loaded
    want = {}
    for key, rows in by_key(all_sales(table), "Client", "Branch", "month").items():
        profits = [dec_sum(r["Utilidad$"] for r in rows if r["department"] == name) for name in SALES]
        want[key] = (*profits, *[dec_sum(r[c] for r in rows) for c in ("Venta$", "Costo$", "Utilidad$")])
        assert want[key][-1] == dec_sum(profits)
    assert result(q.department_profit(spark, d), "Client", "Branch", "month") == want


def test_parts_purchase_costs(loaded):
    spark, d, table = loaded
    rows = [r | {"month": month(r["FechaFactura"])} for r in rows_of(table("refcom"))]
    keys = ["Client", "Branch", "NumeroProveedor", "month"]
    want = {k: (len(g), dec_sum(r["Cantidad"] for r in g), dec_sum(r["Costo$"] for r in g)) for k, g in by_key(rows, *keys).items()}
    assert result(q.parts_purchase_costs(spark, d), *keys) == want


def test_parts_turnover(loaded):
    spark, d, table = loaded
    keys = ["Client", "Branch", "NumeroParte"]
    counter, workshop = (by_key(rows_of(table(r)), *keys) for r in ("refmos", "refser"))
    want = {}
    for key, rows in by_key([r for r in rows_of(table("refinv")) if r["NumeroParte"]], *keys).items():
        sold = [side.get(key, []) for side in (counter, workshop)]
        want[key] = (dec_sum(r["Existencia"] for r in rows), dec_sum(r["Costo$"] for r in rows),
                     *[dec_sum(r["Cantidad"] for r in side) or 0 for side in sold],
                     max((r["FechaFactura"] for side in sold for r in side if r["FechaFactura"]), default=None))
    assert result(q.parts_turnover(spark, d), *keys) == want


def test_refresh_impact(loaded):
    spark, d, _ = loaded
    new, tenants = q.newest_counter_sales(spark, d)
    columns = ["client", "branch", "factura", "venta"]
    before, after = (by_key(rows_of(t.select(*columns).toPandas()), "client", "branch")
                     for t in (spark.read.parquet(os.path.join(d, "refmos_published.parquet")), new))
    want = {}
    for tenant in tenants.collect():
        sides = [side.get((tenant.client, tenant.branch), []) for side in (before, after)]
        old, fresh = ({r["factura"] for r in side if r["factura"]} for side in sides)
        want[tenant.client, tenant.branch] = (tenant.package, *map(len, sides), *[dec_sum(r["venta"] for r in side) for side in sides],
                                              len(old - fresh), len(fresh - old))
    assert result(q.refresh_impact(spark, d), "client", "branch") == want


def test_missing_feeds(spark):
    # Made-up packages: 1/1 sends counter sales under the other name at last, 1/2 stops sending purchases.
    sent = [("000101_a.zip", 1, ["X_SERTEC.txt"]), ("000101_b.zip", 2, ["X_REFVTA.TXT"]), ("000102_a.zip", 1, ["refcom.txt", "notes.doc"]),
            ("000102_c.zip", 3, ["x.txt"]), ("000102_b.zip", 3, ["x.txt"]), ("bad.zip", 9, ["refcom.txt"])]
    lines = spark.createDataFrame([(p, m, at) for p, at, members in sent for m in members for _ in range(2)],
                                  "package string, member string, received_at int")
    found = result(P.missing_feeds(member_list(lines)), "client", "branch", "report")
    assert found.pop((1, 1, "sertec")) == ("000101_b.zip", "000101_a.zip", 1)
    assert found.pop((1, 2, "refcom")) == ("000102_c.zip", "000102_a.zip", 2)
    reports = set(P.LAYOUT_REPORTS)
    assert found == {(1, 1, r): ("000101_b.zip", None, 2) for r in reports - {"sertec", "refmos"}} | {
        (1, 2, r): ("000102_c.zip", None, 3) for r in reports - {"refcom"}}
