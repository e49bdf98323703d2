"""The twelve dealership reports, each a spec turned into one Spark projection.

A report is data: its header key and token, an optional preamble length,
whether it is a snapshot (stamped with the load date) and one rule per output
column.  The input field order and the output names and types come from the
report's layout file.  ``stage_report`` turns lines into cleaned values,
``type_report`` casts them to the declared types; the plan is scan, project,
filter, project, with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import measures as M
from dealerlake.functions import text as T
from dealerlake.functions import values as V
from dealerlake.operators.fields import as_of_column, header_filter, split_fields, split_versions
from dealerlake.sources.layouts import Layout, spark_type_name
from dealerlake.operators.conform import TOO_LARGE

Rule = Callable[[dict, dict], Column]


def _parsed(name: str, parse: Callable[[Column], Column]) -> Rule:
    """A number parsed from a field.  The field stays known, so that a number too
    large for its column can be told from a blank or junk one."""
    rule = lambda f, o: parse(f[name])
    rule.number = name
    return rule

LINE_ID = ["package", "member", "line_no"]


def _cut(c: Column, n: int | None) -> Column:
    return c if n is None else T.truncate_field(c, n)


def text(name: str, cut: int | None = None) -> Rule:
    return lambda f, o: T.clean_text(_cut(f[name], cut))


def code(name: str, cut: int | None = None) -> Rule:
    return lambda f, o: T.clean_code(_cut(f[name], cut))


def email(name: str, cut: int | None = None) -> Rule:
    return lambda f, o: T.clean_email(_cut(f[name], cut))


def ascii_text(name: str, cut: int | None = None) -> Rule:
    return lambda f, o: T.clean_text_ascii_first(_cut(f[name], cut))


def cut(name: str, n: int) -> Rule:
    return lambda f, o: T.truncate_field(f[name], n)


def raw(name: str) -> Rule:
    return lambda f, o: f[name]


def date(name: str, fmt: str) -> Rule:
    return lambda f, o: V.parse_date(f[name], fmt)


def dec(name: str, p: int, s: int) -> Rule:
    return _parsed(name, lambda c: V.to_decimal(c, p, s))


def zero(name: str, p: int, s: int) -> Rule:
    return _parsed(name, lambda c: V.zero_fill_decimal(c, p, s))


def integer(name: str) -> Rule:
    return _parsed(name, V.to_int)


def abs_dec(name: str, p: int, s: int) -> Rule:
    return _parsed(name, lambda c: F.abs(V.to_decimal(c, p, s)))


def price_or_zero(name: str) -> Rule:
    return _parsed(name, lambda c: V.blank_price_to_zero(c, 18, 4))


def stock_age(bought: str, default: int | None) -> Rule:
    return lambda f, o: V.stock_age_days(o[bought], o["Date"], default)


def markup(sale: str = "Venta$", cost: str = "Costo$") -> Rule:
    return lambda f, o: M.markup_pct(o[sale], o[cost])


def net_sign(sale: str = "Venta$", cost: str = "Costo$") -> Rule:
    return lambda f, o: M.net_sale_sign(o[sale], o[cost])


def profit(name: str = "Utilidad$") -> Rule:
    return _parsed(name, M.reported_profit)


def phone_after_code(name: str) -> Rule:
    return lambda f, o: T.clean_phone(T.clean_code(f[name]))


def postal(name: str) -> Rule:
    return lambda f, o: T.clean_postal_code(f[name])


def workshop(name: str) -> Rule:
    return lambda f, o: M.classify_workshop(f[name])


def days_between(invoiced: str, opened: str) -> Rule:
    return lambda f, o: V.cycle_days(o[invoiced], o[opened])


def service_total(mo: str, materials: str, sublet: str) -> Rule:
    return lambda f, o: M.service_totals(o[mo], o[materials], o[sublet])


def guarded(sale: str, cost: str) -> Rule:
    return lambda f, o: M.guarded_profit(o[sale], o[cost])


@dataclass(frozen=True)
class ReportSpec:
    """How one report turns feed fields into output values."""

    report: str
    job: str
    key: str
    token: str
    rules: dict[str, Rule]
    snapshot: bool = False
    preamble: int = 0
    require: tuple[str, ...] = ()


def _vehicle_sales(report: str, job: str) -> ReportSpec:
    rules = {
        **{n: text(n) for n in ["TipoVenta", "TipoPago", "Ano", "Marca", "Color", "Interior",
                                "NumeroVendedor", "Direccion", "CP"]},
        "Vin": text("Vin", 20),
        **{n: text(n, 30) for n in ["Modelo", "NombreVendedor", "NombreCliente"]},
        **{n: code(n) for n in ["Factura", "NumeroInventario", "Telefono"]},
        "RFC": code("RFC", 13),
        "Email": email("Email"),
        **{n: date(n, "dd/MM/yyyy") for n in ["FechaFactura", "FechaCompra", "FechaEntrega"]},
        "Isan$": zero("Isan$", 18, 4),
        "Costo$": zero("Costo$", 35, 10),
        "Venta$": zero("Venta$", 35, 10),
        "Utilidad$": profit(),
        "Margen": markup(),
        "VentasNetas": net_sign(),
    }
    return ReportSpec(report, job, "Vin", "VIN", rules)


SPEC_LIST = [
    ReportSpec(
        "invnue", "new_vehicle_inventory", "Vin", "VIN", snapshot=True,
        rules={
            **{n: text(n) for n in ["Ano", "Color", "Interior", "Status", "TipoCompra"]},
            "NumeroInventario": text("NumeroInventario", 10),
            "Marca": text("Marca", 10),
            "Version": text("Version", 15),
            "Vin": text("Vin", 20),
            "Modelo": text("Modelo", 30),
            "FechaCompra": date("FechaCompra", "MM/dd/yyyy"),
            "Costo$": dec("Costo$", 18, 2),
            "Dias": stock_age("FechaCompra", 0),
        },
    ),
    ReportSpec(
        "invusa", "used_vehicle_inventory", "Vin", "VIN", snapshot=True, preamble=2,
        rules={
            "NumeroInventario": cut("NumeroInventario", 10),
            "Marca": cut("Marca", 10),
            "Version": cut("Version", 15),
            "Vin": cut("Vin", 20),
            "Modelo": cut("Modelo", 30),
            "Status": ascii_text("Status"),
            "TipoCompra": ascii_text("TipoCompra"),
            "Color": raw("Color"),
            "Interior": raw("Interior"),
            "Ano": integer("Ano"),
            "FechaCompra": date("FechaCompra", "dd/MM/yyyy"),
            "Costo$": dec("Costo$", 18, 2),
            "Dias": stock_age("FechaCompra", None),
        },
    ),
    _vehicle_sales("vtanue", "new_vehicle_sales"),
    _vehicle_sales("vtausa", "used_vehicle_sales"),
    ReportSpec(
        "refcom", "parts_purchases", "Factura", "FACTURA", require=("FechaFactura",),
        rules={
            **{n: text(n) for n in ["TipoProveedor", "TipoCompra", "NumeroParte"]},
            "NombreProveedor": text("NombreProveedor", 30),
            "Descripcion": text("Descripcion", 30),
            "Factura": code("Factura"),
            "NumeroProveedor": code("NumeroProveedor"),
            "FechaFactura": date("FechaFactura", "dd/MM/yy"),
            "CostoUnit$": abs_dec("CostoUnit$", 18, 4),
            "Cantidad": raw("Cantidad"),
            "Costo$": raw("Costo$"),
        },
    ),
    ReportSpec(
        "refinv", "parts_inventory", "NumeroParte", "NUMERO", snapshot=True,
        rules={
            "NumeroParte": text("NumeroParte"),
            "TipoParte": text("TipoParte"),
            "Almacen": text("Almacen", 10),
            "Descripcion": text("Descripcion", 30),
            **{n: date(n, "dd/MM/yyyy") for n in ["UltimaCompra", "UltimaVenta", "FechaAlta"]},
            "Existencia": dec("Existencia", 15, 4),
            **{n: dec(n, 18, 4) for n in ["CostoUnit$", "Precio$", "Precio2$", "Precio3$"]},
            "Costo$": dec("Costo$", 35, 10),
            "Precio4$": price_or_zero("Precio4$"),
            "Precio5$": raw("Precio5$"),
        },
    ),
    ReportSpec(
        "refmos", "parts_counter_sales", "Factura", "FACTURA",
        rules={
            **{n: text(n) for n in ["Factura", "TipoPago", "TipoVenta", "TipoParte", "NumeroParte",
                                    "NumeroVendedor", "Direccion"]},
            "CP": text("CP", 5),
            "NombreCliente": text("NombreCliente", 30),
            "NombreVendedor": cut("NombreVendedor", 30),
            "Telefono": code("Telefono"),
            "RFC": code("RFC", 13),
            "Email": email("Email", 40),
            "FechaFactura": date("FechaFactura", "dd/MM/yyyy"),
            "Cantidad": raw("Cantidad"),
            "VentaUnit$": zero("VentaUnit$", 18, 4),
            "CostoUnit$": zero("CostoUnit$", 18, 4),
            "Venta$": zero("Venta$", 35, 10),
            "Costo$": zero("Costo$", 35, 10),
            "Utilidad$": profit(),
            "Margen": markup(),
            "VentasNetas": net_sign(),
        },
    ),
    ReportSpec(
        "refoep", "parts_open_orders", "NumeroOT", "NUMEROOT", snapshot=True,
        rules={
            **{n: text(n) for n in ["NumeroOT", "Taller", "TipoOrden"]},
            "NumeroParte": text("NumeroParte", 20),
            "Descripcion": text("Descripcion", 30),
            "FechaEntrega": date("FechaEntrega", "dd/MM/yyyy"),
            "Cantidad": raw("Cantidad"),
            **{n: dec(n, 18, 4) for n in ["VentaUnit$", "CostoUnit$", "Utilidad$"]},
            "Venta$": dec("Venta$", 35, 10),
            "Costo$": dec("Costo$", 35, 10),
            "Margen": dec("Margen", 15, 4),
        },
    ),
    ReportSpec(
        "refser", "parts_service_sales", "Factura", "FACTURA",
        rules={
            **{n: text(n) for n in ["Factura", "NumeroParte", "NumeroOT", "TipoOrden", "Taller"]},
            "Descripcion": text("Descripcion", 30),
            "RFC": code("RFC", 13),
            "FechaFactura": date("FechaFactura", "dd/MM/yyyy"),
            "Cantidad": raw("Cantidad"),
            "VentaUnit$": zero("VentaUnit$", 18, 4),
            "CostoUnit$": zero("CostoUnit$", 18, 4),
            "Venta$": zero("Venta$", 35, 10),
            "Costo$": zero("Costo$", 35, 10),
            "Utilidad$": profit(),
            "Margen": markup(),
        },
    ),
    ReportSpec(
        "seroep", "service_open_orders", "Vin", "VIN", snapshot=True,
        rules={
            **{n: text(n) for n in ["NumeroOT", "Vin", "Taller", "TipoOrden", "NumeroAsesor",
                                    "NombreAsesor", "Direccion", "Telefono", "CP"]},
            "NombreCliente": text("NombreCliente", 30),
            "FechaApertura": date("FechaApertura", "dd/MM/yyyy"),
            "Venta$": dec("Venta$", 35, 10),
            "Costo$": dec("Costo$", 35, 10),
            "Dias": raw("Dias"),
        },
    ),
    ReportSpec(
        "sertec", "technician_hours", "NumeroOT", "NUMEROOT",
        rules={
            **{n: text(n) for n in ["CodigoOperacion", "Taller", "TipoOrden", "NumeroMecanico",
                                    "NombreMecanico"]},
            "NumeroOT": text("NumeroOT", 10),
            "FechaCierre": date("FechaCierre", "dd/MM/yyyy"),
            "HorasPagadas": dec("HorasPagadas", 18, 2),
            "HorasFacturadas": dec("HorasFacturadas", 18, 2),
        },
    ),
    ReportSpec(
        "servta", "service_sales", "Factura", "FACTURA",
        rules={
            **{n: text(n) for n in ["TipoOrden", "TipoPago", "Descripcion", "NombreAsesor", "NombreCliente",
                                    "Direccion", "Marca", "Modelo", "Color", "Interior", "TipoOperacion"]},
            **{n: code(n) for n in ["Factura", "NumeroOT", "CodigoOperacion", "NumeroAsesor", "RFC", "Vin"]},
            "Telefono": phone_after_code("Telefono"),
            "CP": postal("CP"),
            "Email": email("Email"),
            **{n: date(n, "dd/MM/yy") for n in ["FechaFactura", "FechaApertura", "FechaEntrega"]},
            "Dias": days_between("FechaFactura", "FechaApertura"),
            "Odometro": integer("Odometro"),
            "Ano": integer("Ano"),
            "Taller": workshop("TipoOrden"),
            **{f"{kind}{part}$": dec(f"{kind}{part}$", 18, 4)
               for kind in ["Venta", "Descuento", "Costo"] for part in ["MO", "Materiales", "TOT", "Partes"]},
            "VentaTotal$": dec("VentaTotal$", 35, 10),
            "CostoTotal$": dec("CostoTotal$", 18, 4),
            "Venta$": service_total("VentaMO$", "VentaMateriales$", "VentaTOT$"),
            "Costo$": service_total("CostoMO$", "CostoMateriales$", "CostoTOT$"),
            "VentasNetas": net_sign(),
            "Utilidad$": guarded("Venta$", "Costo$"),
            "Margen": markup(),
        },
    ),
]

SPECS: dict[str, ReportSpec] = {s.report: s for s in SPEC_LIST}

# Rules that read other output columns are evaluated after these.
_DERIVED_LAST = ["Dias", "Venta$", "Costo$", "Utilidad$", "Margen", "VentasNetas"]


def _rule_order(spec: ReportSpec, outputs) -> list[str]:
    derived = {"Dias", "Margen", "VentasNetas"} | ({"Venta$", "Costo$", "Utilidad$"} if spec.report == "servta" else set())
    first = [n for n in outputs if n not in derived]
    last = [n for n in _DERIVED_LAST if n in outputs and n in derived]
    return first + last


def stage_report(lines: DataFrame, layout: Layout, as_of=None, keep=LINE_ID) -> DataFrame:
    """Cleaned, not yet typed, output values of one report.

    ``lines`` has client, branch and line (plus the ``keep`` columns), and
    ``version`` where feeds of several layout versions are read together.  Rows
    whose cleaned key is the header token, '' or NULL are dropped, and so are
    rows missing a required date.  Text columns stay strings until
    ``type_report``; amounts, dates and measures are already typed.  ``too_large``
    lists the columns, comma-joined, whose field holds a number that they cannot.
    """
    spec = SPECS[layout.report]
    outputs = [n for n, _ in layout.outputs]
    if "version" in lines.columns:
        raw_fields = split_versions(F.col("line"), layout.inputs, F.col("version"), layout.versions)
    else:
        raw_fields = split_fields(F.col("line"), layout.inputs)
    split = lines.select(*keep, "client", "branch", *[c.alias(f"_f{i}") for i, c in enumerate(raw_fields.values())])
    fields = {n: F.col(f"_f{i}") for i, n in enumerate(layout.inputs)}
    out: dict[str, Column] = {
        "Client": F.col("client").cast("int"),
        "Branch": F.col("branch").cast("int"),
        "Date": as_of_column(as_of),
    }
    for name in _rule_order(spec, outputs):
        if name in out:
            continue
        rule = spec.rules.get(name, raw(name))
        out[name] = rule(fields, out)
    numbers = {n: spec.rules[n].number for n in outputs if hasattr(spec.rules.get(n), "number")}
    large = F.concat_ws(",", *[F.when(V.is_too_large(fields[source], out[n]), F.lit(n)) for n, source in numbers.items()])
    staged = split.select(*keep, *[out[n].alias(n) for n in outputs], large.alias(TOO_LARGE))
    key = F.col(f"`{spec.key}`")
    cond = header_filter(key, spec.token)
    for req in spec.require:
        cond = cond & F.col(f"`{req}`").isNotNull()
    return staged.where(cond)


def typed_value(c: Column, source_type: str, sql_type: str) -> Column:
    """Cast a staged value to the Spark type of its declared SQL type; values
    that do not fit become NULL."""
    target = spark_type_name(sql_type)
    if target == "string":
        return c.cast("string")
    if source_type == "string":
        if target.startswith("decimal"):
            p, s = target[8:-1].split(",")
            return V.to_decimal(c, int(p), int(s))
        if target == "date":
            return V.parse_date(c, "dd/MM/yyyy")
        return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast(target))
    return c.try_cast(target)


def type_report(staged: DataFrame, layout: Layout, keep=(), whole_units: bool = False) -> DataFrame:
    """Staged values cast to the layout's declared types, in layout order.

    ``whole_units=True`` rounds every decimal amount to whole units (half away
    from zero) before the cast, as some older service loads stored them.
    """
    types = dict(staged.dtypes)
    cols = []
    for n, _ in layout.outputs:
        value = typed_value(F.col(f"`{n}`"), types[n], layout.output_type(n))
        if whole_units and spark_type_name(layout.output_type(n)).startswith("decimal"):
            value = F.round(value, 0).try_cast(spark_type_name(layout.output_type(n)))
        cols.append(value.alias(n))
    return staged.select(*keep, *cols)


def key_column(layout: Layout, fields: dict) -> Column:
    """The report's header key as the report cleans it (raw for invusa)."""
    spec = SPECS[layout.report]
    rule = spec.rules.get(spec.key, raw(spec.key))
    return rule(fields, {})


def data_fields(lines: DataFrame, layout: Layout, keep=LINE_ID, header_rows: bool = False) -> DataFrame:
    """Raw fields of a report's lines, named by input name, plus ``key`` (the
    cleaned key).  Header and blank-keyed lines are dropped unless
    ``header_rows`` is set."""
    parts = split_fields(F.col("line"), layout.inputs)
    fields = {n: F.col(f"`{n}`") for n in parts}
    out = lines.select(*keep, *[c.alias(n) for n, c in parts.items()])
    out = out.withColumn("key", key_column(layout, fields))
    if not header_rows:
        out = out.where(header_filter(F.col("key"), SPECS[layout.report].token))
    return out


def keyed_lines(lines: DataFrame, layouts: dict[str, Layout]) -> DataFrame:
    """``lines`` (with a ``report`` column) plus, in one pass over all reports:
    ``key`` (the cleaned key field of the line's report), ``token`` (the
    report's header token) and ``n_inputs`` (its input field count).  The
    rule is picked per row by report, so the lines are scanned once."""
    parts = F.split(F.col("line"), r"\|", -1)
    key = token = n_inputs = None
    for report, layout in layouts.items():
        spec = SPECS[report]
        index = layout.inputs.index(spec.key)
        rule = spec.rules.get(spec.key, raw(spec.key))
        this = F.col("report") == report
        k = rule({spec.key: F.get(parts, index)}, {})
        key = F.when(this, k) if key is None else key.when(this, k)
        token = F.when(this, F.lit(spec.token)) if token is None else token.when(this, F.lit(spec.token))
        n = F.lit(len(layout.inputs))
        n_inputs = F.when(this, n) if n_inputs is None else n_inputs.when(this, n)
    return lines.select("*", key.alias("key"), token.alias("token"), n_inputs.alias("n_inputs"))


def is_data_line(key="key", token="token"):
    """Not a header (cleaned key equal to the token), not blank-keyed."""
    return header_filter(F.col(key), F.col(token))
