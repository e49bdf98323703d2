"""Line-level jobs against brute-force pandas versions built from the plain
rules: feed quality counts, duplicate lines, markup and net sign."""

import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from dealerlake import queries as q
from dealerlake.sources.packages import LAYOUT_REPORTS, TOKENS
from tests import plain_rules as R

# Key field, key cleaner and header token of each report.
KEYS = {
    "invnue": ("Vin", lambda s: R.clean_text(None if s is None else s[:20]), "VIN"),
    "invusa": ("Vin", lambda s: None if s is None else s[:20], "VIN"),
    "vtanue": ("Vin", lambda s: R.clean_text(None if s is None else s[:20]), "VIN"),
    "vtausa": ("Vin", lambda s: R.clean_text(None if s is None else s[:20]), "VIN"),
    "refcom": ("Factura", R.clean_code, "FACTURA"),
    "refinv": ("NumeroParte", R.clean_text, "NUMERO"),
    "refmos": ("Factura", R.clean_text, "FACTURA"),
    "refoep": ("NumeroOT", R.clean_text, "NUMEROOT"),
    "refser": ("Factura", R.clean_text, "FACTURA"),
    "seroep": ("Vin", R.clean_text, "VIN"),
    "sertec": ("NumeroOT", lambda s: R.clean_text(None if s is None else s[:10]), "NUMEROOT"),
    "servta": ("Factura", R.clean_code, "FACTURA"),
}


def route(member, has_own_refmos):
    if not member.lower().endswith(".txt"):
        return None
    token = next((t for t in TOKENS if t in member.upper()), None)
    if token is None:
        return None
    if token == "REFVTA" and not has_own_refmos:
        return "refmos"
    return token.lower()


def valid(package):
    if len(package) < 8:
        return False
    c, b = package[:4], package[4:6]
    return c.isdigit() and len(c) == 4 and c != "0000" and b.isdigit() and len(b) == 2


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    lines = pd.read_parquet(os.path.join(d, "feed_lines.parquet")).drop_duplicates(["package", "member", "line_no"])
    own = {p for p, m in zip(lines.package, lines.member) if route(m, True) == "refmos"}
    lines["report"] = [route(m, p in own) for p, m in zip(lines.package, lines.member)]
    lines = lines[lines.report.isin(LAYOUT_REPORTS) & lines.package.map(valid)]
    layouts = {r: q.load_layouts(q._layouts(spark, d))[r] for r in LAYOUT_REPORTS}
    return spark, d, lines, layouts


def fields(line, n):
    parts = line.split("|")
    return [parts[i] if i < len(parts) else None for i in range(n)]


def test_feed_quality_report(data):
    spark, d, lines, layouts = data
    want = {}
    for (pkg, mem, rep), grp in lines.groupby(["package", "member", "report"]):
        layout = layouts[rep]
        name, clean, token = KEYS[rep]
        c = Counter()
        for line_no, line in zip(grp.line_no, grp.line):
            if rep == "invusa" and line_no <= 2:
                continue
            f = fields(line, len(layout.inputs))
            key = clean(f[layout.inputs.index(name)])
            pieces = len(line.split("|"))
            c["lines"] += 1
            c["headers"] += key == token
            c["blank"] += key != token and (key is None or key == "")
            c["short"] += pieces < len(layout.inputs)
            c["long"] += pieces > len(layout.inputs)
        want[(pkg, mem)] = (rep, c["lines"], c["headers"], c["blank"], c["short"], c["long"],
                            c["lines"] - c["headers"] - c["blank"])
    got = {(r.package, r.member): (r.report, r.lines, r.headers, r.blank_key, r.short, r.long, r.data)
           for r in q.feed_quality_report(spark, d).collect()}
    assert got == want


def test_duplicate_line_audit(data):
    spark, d, lines, layouts = data
    want = Counter()
    first = {}
    for pkg, mem, rep, line_no, line in zip(lines.package, lines.member, lines.report, lines.line_no, lines.line):
        layout = layouts[rep]
        name, clean, token = KEYS[rep]
        key = clean(fields(line, len(layout.inputs))[layout.inputs.index(name)])
        if key is None or key in ("", token):
            continue
        want[(pkg, mem, line)] += 1
        first[(pkg, mem, line)] = min(first.get((pkg, mem, line), line_no), line_no)
    want = {k: (n, first[k]) for k, n in want.items() if n >= 2}
    got = {(r.package, r.member, r.line): (r.copies, r.first_line) for r in q.duplicate_line_audit(spark, d).collect()}
    assert got == want


def test_markup_and_net_sign(data):
    spark, d, lines, layouts = data
    layout = layouts["refmos"]
    want_m, want_s = {}, {}
    refmos = lines[lines.report == "refmos"]
    for pkg, mem, line_no, line in zip(refmos.package, refmos.member, refmos.line_no, refmos.line):
        f = fields(line, len(layout.inputs))
        key = R.clean_text(f[1])
        if key in ("", "FACTURA"):
            continue
        sale = Decimal(0) if f[8] is None else R.to_decimal(f[8], 10)
        cost = Decimal(0) if f[6] is None else R.to_decimal(f[6], 10)
        want_m[(pkg, mem, line_no)] = (sale, cost, R.markup(sale, cost))
        sign = 0 if sale == 0 or cost == 0 else -1 if (sale is not None and sale < 0) or (cost is not None and cost < 0) else 1
        want_s[(pkg, mem, line_no)] = sign
    got_m = {(r.package, r.member, r.line_no): (r.sale, r.cost, r.Margen) for r in q.markup_pct(spark, d).collect()}
    got_s = {(r.package, r.member, r.line_no): r.VentasNetas for r in q.net_sale_sign(spark, d).collect()}
    assert got_m == want_m
    assert got_s == want_s


def test_conform_types_counter_sales(data):
    """Reasons per counter-sales row: text wider than declared, or a raw
    quantity that is not a number fitting decimal(15,4)."""
    spark, d, lines, layouts = data
    layout = layouts["refmos"]
    idx = {n: i for i, n in enumerate(layout.inputs)}

    def cut(n):
        return lambda s: None if s is None else s[:n]

    text_rules = {
        "Factura": R.clean_text, "TipoPago": R.clean_text, "TipoVenta": R.clean_text, "TipoParte": R.clean_text,
        "NumeroParte": R.clean_text, "NumeroVendedor": R.clean_text, "Direccion": R.clean_text,
        "CP": lambda s: R.clean_text(cut(5)(s)), "NombreCliente": lambda s: R.clean_text(cut(30)(s)),
        "NombreVendedor": cut(30), "Telefono": R.clean_code, "RFC": lambda s: R.clean_code(cut(13)(s)),
        "Email": lambda s: R.clean_email(cut(40)(s)),
    }
    widths = {n: int(t.split("(")[1].rstrip(")")) for n, t in layout.outputs if "char" in t}
    want = {}
    refmos = lines[lines.report == "refmos"]
    for pkg, mem, line_no, line in zip(refmos.package, refmos.member, refmos.line_no, refmos.line):
        f = fields(line, len(layout.inputs))
        key = R.clean_text(f[idx["Factura"]])
        if key in ("", "FACTURA"):
            continue
        reasons = []
        for name, _ in layout.outputs:
            if name in widths:
                value = text_rules[name](f[idx[name]])
                if value is not None and len(value) > widths[name]:
                    reasons.append(f"{name}:width")
            elif name == "Cantidad":
                raw = f[idx[name]]
                value = R.to_decimal(raw, 4)
                fits = value is not None and len(str(abs(value)).split(".")[0]) <= 11
                if raw is not None and not fits:
                    reasons.append(f"{name}:type")
        want[(pkg, mem, line_no)] = (not reasons, reasons)
    got = {(r.package, r.member, r.line_no): (r.good, list(r.reasons)) for r in q.conform_types_check(spark, d).collect()}
    assert got == want
