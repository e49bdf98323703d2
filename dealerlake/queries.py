"""Jobs over a folder of input tables, one function per job.

Each function takes a Spark session and the folder holding the input tables
(``feed_lines``, ``feed_archives``, ``layout_files``, ``refmos_published`` as
Parquet) and returns a DataFrame.  Jobs that write tables write them under the
shared folder named by ``spark.checkpoint.dir`` (see ``dealerlake.session``),
in a folder determined by the job and its input, so a rerun after a stop
rewrites the same tables.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dealerlake.functions import measures as M
from dealerlake.functions import text as T
from dealerlake.functions import values as V
from dealerlake.operators import analytics, customers
from dealerlake.operators.fields import as_of_column
from dealerlake.operators.summary import invoice_net_sign_summary
from dealerlake.operators.summary import service_invoice_summary as service_invoice_summary_rows
from dealerlake.plans import load as L
from dealerlake.plans.reports import (
    LINE_ID, SPECS, data_fields, is_data_line, keyed_lines, stage_report, type_report,
)
from dealerlake.operators.conform import conform_types
from dealerlake import session
from dealerlake.session import job_folder, new_folder
from dealerlake.sinks import tables as K
from dealerlake.sinks.dump import sql_tuple, table_dump, write_dumps
from dealerlake.sources import archives as A
from dealerlake.sources import packages as P
from dealerlake.sources.feeds import line_scan, member_list, routed_members, skip_preamble
from dealerlake.sources.layouts import layout_catalog, load_layouts, report_table_columns, spark_type
from dealerlake.sources.layouts import layout_column_list as _column_list

AS_OF = "2026-01-01"
EXCLUDED = ("05",)
PUBLISHED_CLIENT = 31
PUBLISHED_BRANCH = 1


def read_table(spark, d, name):
    """One input table; the session at hand gets the cleaners that jobs apply."""
    T.register_functions(spark)
    return session.read_table(spark, d, name)


def _lines(spark, d):
    return read_table(spark, d, "feed_lines")


def _layouts(spark, d):
    return read_table(spark, d, "layout_files")


def _published(spark, d):
    return read_table(spark, d, "refmos_published")


def _report_lines(spark, d, report, dedup=True):
    return line_scan(_lines(spark, d), dedup=dedup).where(F.col("report") == report)


def _staged(spark, d, report):
    """Staged (cleaned, untyped) rows of one report over every package."""
    layouts = load_layouts(_layouts(spark, d))
    lines = _report_lines(spark, d, report)
    if SPECS[report].preamble:
        lines = skip_preamble(lines, SPECS[report].preamble)
    return stage_report(lines, layouts[report], AS_OF, keep=LINE_ID), layouts[report]


def _distinct_field(spark, d, report, index, data_only=False):
    """Distinct raw values of one field of a report's lines (NULL once)."""
    layouts = load_layouts(_layouts(spark, d))
    lines = line_scan(_lines(spark, d), dedup=False).where(F.col("report") == report)
    if data_only:
        rows = data_fields(lines, layouts[report], keep=())
        return rows.select(F.col(f"`{layouts[report].inputs[index]}`").alias("raw")).distinct()
    return lines.select(F.get(F.split("line", r"\|", -1), index).alias("raw")).distinct()


def _cleaned(df, fn):
    return df.select("raw", fn(F.col("raw")).alias("cleaned"))


# Intake and whole-batch jobs


def intake_packages(spark: SparkSession, d: str) -> DataFrame:
    staged = L.intake_packages(read_table(spark, d, "feed_archives"), job_folder(spark, "intake", d))
    return staged.where("line is not null").select("package", "client", "branch", "member", "report", "canonical_name",
                         "encoding", "line_no", "line")


def load_reports(spark: SparkSession, d: str) -> DataFrame:
    return L.load_reports(_lines(spark, d), _layouts(spark, d), new_folder(spark, "load"), AS_OF, EXCLUDED)


def dump_reports(spark: SparkSession, d: str) -> DataFrame:
    target = _load_target(spark, d)
    status = spark.read.parquet(os.path.join(target, "_status"))
    return L.dump_reports(spark, target, status, _layouts(spark, d))


def process_inbox(spark: SparkSession, d: str) -> DataFrame:
    return L.process_inbox(read_table(spark, d, "feed_archives"), _layouts(spark, d),
                           new_folder(spark, "inbox"), AS_OF, EXCLUDED)


def feed_quality_report(spark: SparkSession, d: str) -> DataFrame:
    """Per package member: lines, headers, blank keys, short, long, data.
    One pass over the lines; the key rule is chosen per line by report."""
    layouts = load_layouts(_layouts(spark, d))
    lines = line_scan(_lines(spark, d))
    lines = lines.where(~((F.col("report") == "invusa") & (F.col("line_no") <= SPECS["invusa"].preamble)))
    keyed = keyed_lines(lines, layouts)
    pieces = F.size(F.split("line", r"\|", -1))
    is_header = F.coalesce(F.col("key") == F.col("token"), F.lit(False))
    is_blank = ~is_header & (F.col("key").isNull() | (F.col("key") == ""))
    out = keyed.groupBy("package", "member", "report").agg(
        F.count("*").alias("lines"),
        F.count(F.when(is_header, 1)).alias("headers"),
        F.count(F.when(is_blank, 1)).alias("blank_key"),
        F.count(F.when(pieces < F.col("n_inputs"), 1)).alias("short"),
        F.count(F.when(pieces > F.col("n_inputs"), 1)).alias("long"),
    )
    return out.withColumn("data", F.col("lines") - F.col("headers") - F.col("blank_key"))


def reject_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows failing each width or type check, per report, tenant and column,
    counted from the rejects tables the load writes."""
    target = _load_target(spark, d)
    return L.reject_counts(spark, target, load_layouts(_layouts(spark, d)))


# Line-level measures and operators


def _refmos_amounts(spark, d):
    staged, _ = _staged(spark, d, "refmos")
    return staged.select(*LINE_ID, F.col("`Venta$`").alias("sale"), F.col("`Costo$`").alias("cost"))


def markup_pct(spark: SparkSession, d: str) -> DataFrame:
    rows = _refmos_amounts(spark, d)
    return rows.select(*LINE_ID, "sale", "cost", M.markup_pct(F.col("sale"), F.col("cost")).alias("Margen"))


def net_sale_sign(spark: SparkSession, d: str) -> DataFrame:
    rows = _refmos_amounts(spark, d)
    return rows.select(*LINE_ID, "sale", "cost", M.net_sale_sign(F.col("sale"), F.col("cost")).alias("VentasNetas"))


def classify_workshop(spark: SparkSession, d: str) -> DataFrame:
    raw = _distinct_field(spark, d, "servta", 41, data_only=True)
    return raw.select("raw", M.classify_workshop(F.col("raw")).alias("Taller"))


def invoice_net_sign(spark: SparkSession, d: str) -> DataFrame:
    staged, layout = _staged(spark, d, "servta")
    return invoice_net_sign_summary(type_report(staged, layout))


def layout_column_list(spark: SparkSession, d: str) -> DataFrame:
    return _column_list(_layouts(spark, d))


def stamp_tenant(spark: SparkSession, d: str) -> DataFrame:
    lines = _report_lines(spark, d, "sertec")
    return lines.select(*LINE_ID, F.col("client").alias("Client"), F.col("branch").alias("Branch"))


def stamp_snapshot_date(spark: SparkSession, d: str) -> DataFrame:
    snapshot = [r for r, s in SPECS.items() if s.snapshot]
    lines = line_scan(_lines(spark, d)).where(F.col("report").isin(snapshot))
    return lines.select(*LINE_ID, "report", as_of_column(AS_OF).alias("Date"))


def drop_header_rows(spark: SparkSession, d: str) -> DataFrame:
    layouts = load_layouts(_layouts(spark, d))
    keyed = keyed_lines(line_scan(_lines(spark, d)), layouts)
    return keyed.where(is_data_line()).select(*LINE_ID, "report", "key")


def require_date(spark: SparkSession, d: str) -> DataFrame:
    staged, _ = _staged(spark, d, "refcom")
    return staged.select(*LINE_ID, "FechaFactura")


def exclude_branches(spark: SparkSession, d: str) -> DataFrame:
    ids = P.package_identity(_lines(spark, d))
    return P.exclude_branches(ids.where(F.col("valid")), EXCLUDED).select("package", "client", "branch_code")


def conform_types_check(spark: SparkSession, d: str) -> DataFrame:
    """Counter-sales rows split into good ones, written typed, and rejected ones,
    written with the reasons."""
    staged, layout = _staged(spark, d, "refmos")
    path = new_folder(spark, "conformed")
    run = L.write_split(conform_types(staged, layout), layout, path)
    schema = "package string, member string, line_no int, good boolean, reasons array<string>"
    return spark.read.schema(schema).parquet(f"{path}/{run}").select(*LINE_ID, "good", "reasons")


def _report_job(spark, d, report):
    """Typed rows of one report over every package (copies collapsed,
    headers and blank keys dropped), values kept at their cleaned length."""
    staged, layout = _staged(spark, d, report)
    return type_report(staged, layout)


def technician_hours(spark: SparkSession, d: str) -> DataFrame:
    """Technician operations with paid and billed hours."""
    return _report_job(spark, d, "sertec")


def new_vehicle_inventory(spark: SparkSession, d: str) -> DataFrame:
    """New vehicles in stock, with cost and days in stock at the load date."""
    return _report_job(spark, d, "invnue")


def used_vehicle_inventory(spark: SparkSession, d: str) -> DataFrame:
    """Used vehicles in stock (title lines skipped), with cost and stock age."""
    return _report_job(spark, d, "invusa")


def new_vehicle_sales(spark: SparkSession, d: str) -> DataFrame:
    """New vehicle invoices with markup on cost and net unit."""
    return _report_job(spark, d, "vtanue")


def used_vehicle_sales(spark: SparkSession, d: str) -> DataFrame:
    """Used vehicle invoices with markup on cost and net unit."""
    return _report_job(spark, d, "vtausa")


def parts_purchases(spark: SparkSession, d: str) -> DataFrame:
    """Parts purchase lines with a valid invoice date and positive unit cost."""
    return _report_job(spark, d, "refcom")


def parts_inventory(spark: SparkSession, d: str) -> DataFrame:
    """Parts in stock per warehouse with costs and price list."""
    return _report_job(spark, d, "refinv")


def parts_counter_sales(spark: SparkSession, d: str) -> DataFrame:
    """Counter sale lines with markup on cost and net unit."""
    return _report_job(spark, d, "refmos")


def parts_open_orders(spark: SparkSession, d: str) -> DataFrame:
    """Parts on open work orders with their amounts."""
    return _report_job(spark, d, "refoep")


def parts_service_sales(spark: SparkSession, d: str) -> DataFrame:
    """Parts sold through service orders, with markup on cost."""
    return _report_job(spark, d, "refser")


def service_open_orders(spark: SparkSession, d: str) -> DataFrame:
    """Open service work orders with their amounts."""
    return _report_job(spark, d, "seroep")


def service_sales(spark: SparkSession, d: str) -> DataFrame:
    """Invoiced service operations: workshop, labour, materials and sublet
    amounts, totals, profit, markup and net unit."""
    return _report_job(spark, d, "servta")


def service_invoice_summary(spark: SparkSession, d: str) -> DataFrame:
    """Service lines summed per tenant and invoice attributes, with the
    invoice's net sign, as the load writes it."""
    none = service_invoice_summary_rows(L.report_table(spark, new_folder(spark, "none"), load_layouts(_layouts(spark, d))["servta"]))
    return K.read_tenants(spark, os.path.join(_load_target(spark, d, "servta"), L.SUMMARY_TABLE), none.schema)


# Sinks and table operations over the published counter-sales table


def publish_tenant(spark: SparkSession, d: str) -> DataFrame:
    root = job_folder(spark, "publish", d)
    K.publish_tenant(_published(spark, d), PUBLISHED_CLIENT, root, "refmos")
    out = K.read_namespace(spark, PUBLISHED_CLIENT, "refmos")
    published = _published(spark, d)
    return spark.createDataFrame([], published.schema) if out is None else out.select(*published.columns)


def create_report_table(spark: SparkSession, d: str) -> DataFrame:
    """Typed schema of every report table; empty tables are created too."""
    columns = report_table_columns(_layouts(spark, d))
    root = job_folder(spark, "empty_tables", d)
    for report, layout in load_layouts(_layouts(spark, d)).items():
        schema = StructType([StructField(n, spark_type(layout.output_type(n)), True) for n, _ in layout.outputs])
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(root, report))
    return columns


def money_rename(spark: SparkSession, d: str) -> DataFrame:
    return K.money_rename(_published(spark, d))


def sql_dump(spark: SparkSession, d: str) -> DataFrame:
    """Write one dump file per tenant of the counter-sales table; gives the rows as
    they stand in the dumps."""
    table = _published(spark, d)
    write_dumps(table_dump(table, "refmos"), new_folder(spark, "dumps"))
    return table.select("client", "branch", sql_tuple(table).alias("tuple"))


def parquet_sink(spark: SparkSession, d: str) -> DataFrame:
    path = os.path.join(job_folder(spark, "parquet_sink", d), "refmos")
    table = _published(spark, d)
    K.parquet_sink(table, path)
    K.parquet_sink(table, path)
    return K.parquet_scan(spark, path)


def partitioned_view(spark: SparkSession, d: str) -> DataFrame:
    path = os.path.join(job_folder(spark, "partitioned_view", d), "refmos")
    return K.partitioned_view(_published(spark, d), path, PUBLISHED_CLIENT, PUBLISHED_BRANCH, "refmos_tenant")


def branch_lookup(spark: SparkSession, d: str) -> DataFrame:
    return K.branch_lookup(_published(spark, d), PUBLISHED_CLIENT, PUBLISHED_BRANCH,
                           ["factura", "fecha_factura", "numero_parte", "venta"])


def parquet_scan(spark: SparkSession, d: str) -> DataFrame:
    return K.parquet_scan(spark, os.path.join(d, "refmos_published.parquet"))


# Packages, members and layouts


def archive_scan(spark: SparkSession, d: str) -> DataFrame:
    """Members of every readable package; unreadable ones are written aside with
    the reason."""
    archives = read_table(spark, d, "feed_archives")
    K.parquet_sink(A.unreadable_packages(archives), job_folder(spark, "unreadable_packages", d))
    return A.archive_scan(archives)


def package_identity(spark: SparkSession, d: str) -> DataFrame:
    names = read_table(spark, d, "feed_archives").select("package").unionByName(_lines(spark, d).select("package"))
    return P.package_identity(names)


def latest_package(spark: SparkSession, d: str) -> DataFrame:
    return P.latest_package(routed_members(_lines(spark, d)))


def route_members(spark: SparkSession, d: str) -> DataFrame:
    return routed_members(_lines(spark, d)).select(
        "package", "member", "token", "report", "has_layout", "canonical_name")


def report_alias(spark: SparkSession, d: str) -> DataFrame:
    routed = routed_members(_lines(spark, d))
    return routed.where(F.col("token").isin("REFVTA", "REFMOS")).select(
        "package", "member", "token", F.when(F.col("aliased") | (F.col("token") == "REFMOS"), F.lit("refmos"))
        .otherwise(F.lit("refvta")).alias("report"), "aliased")


def transcode_feeds(spark: SparkSession, d: str) -> DataFrame:
    members = A.archive_scan(read_table(spark, d, "feed_archives"))
    routed = members.where(P.member_token(F.col("member")).isNotNull())
    return A.transcode_feeds(routed)


def layout_catalog_rows(spark: SparkSession, d: str) -> DataFrame:
    return layout_catalog(_layouts(spark, d))


def line_scan_rows(spark: SparkSession, d: str) -> DataFrame:
    return line_scan(_lines(spark, d))


def skip_preamble_rows(spark: SparkSession, d: str) -> DataFrame:
    return skip_preamble(_report_lines(spark, d, "invusa"), 2).select(*LINE_ID, "line")


# Value cleaners and parsers over the distinct values of one feed field


def trim_edges(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "refmos", 13), T.trim_edges)


def repair_mojibake(spark: SparkSession, d: str) -> DataFrame:
    raw = _distinct_field(spark, d, "refmos", 13)
    return raw.select("raw", T.repair_mojibake(F.col("raw")).alias("basic"),
                      T.repair_mojibake(F.col("raw"), extended=True).alias("extended"))


def fold_ascii(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "refmos", 13), T.fold_ascii)


def clean_code(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "refmos", 1), T.clean_code)


def clean_code_angle(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "invusa", 2), T.clean_code_angle)


def clean_text(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "refmos", 13), T.clean_text)


def clean_text_ascii_first(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "invusa", 13), T.clean_text_ascii_first)


def clean_text_nfkd(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "refmos", 13), T.clean_text_nfkd)


def clean_email(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "refmos", 18), T.clean_email)


def clean_phone(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "servta", 31), T.clean_phone)


def clean_postal_code(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "servta", 32), T.clean_postal_code)


def truncate_field(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(_distinct_field(spark, d, "vtanue", 5), lambda c: T.truncate_field(c, 20))


def parse_date(spark: SparkSession, d: str) -> DataFrame:
    raw = _distinct_field(spark, d, "refmos", 2, data_only=True)
    c = F.col("raw")
    return raw.select("raw", V.parse_date(c, "dd/MM/yyyy").alias("d_dmy4"),
                      V.parse_date(c, "MM/dd/yyyy").alias("d_mdy4"), V.parse_date(c, "dd/MM/yy").alias("d_dmy2"))


def stock_age_days(spark: SparkSession, d: str) -> DataFrame:
    out = None
    for report in ["invnue", "invusa"]:
        staged, _ = _staged(spark, d, report)
        part = staged.select(*LINE_ID, F.lit(report).alias("report"),
                             F.col("FechaCompra").alias("bought"), F.col("Dias").cast("int").alias("Dias"))
        out = part if out is None else out.unionByName(part)
    return out


def cycle_days(spark: SparkSession, d: str) -> DataFrame:
    staged, _ = _staged(spark, d, "servta")
    return staged.select(*LINE_ID, "FechaFactura", "FechaApertura", F.col("Dias").cast("int").alias("Dias"))


def to_decimal(spark: SparkSession, d: str) -> DataFrame:
    raw = _distinct_field(spark, d, "sertec", 4, data_only=True)
    return raw.select("raw", V.to_decimal(F.col("raw"), 18, 2).alias("value"))


def zero_fill_decimal(spark: SparkSession, d: str) -> DataFrame:
    raw = _distinct_field(spark, d, "refmos", 8, data_only=True)
    return raw.select("raw", V.zero_fill_decimal(F.col("raw"), 35, 10).alias("value"))


def to_int(spark: SparkSession, d: str) -> DataFrame:
    raw = _distinct_field(spark, d, "servta", 34, data_only=True)
    return raw.select("raw", V.to_int(F.col("raw")).alias("value"))


def blank_price_to_zero(spark: SparkSession, d: str) -> DataFrame:
    raw = _distinct_field(spark, d, "refinv", 10, data_only=True)
    return raw.select("raw", V.blank_price_to_zero(F.col("raw"), 18, 4).alias("value"))


# Analytics over the rows a load writes


def _load_target(spark, d, *reports):
    """Folder of the report tables loaded from ``d``: the named reports, or all.
    Every call loads anew, so results follow the present input alone."""
    target = new_folder(spark, "load")
    L.load_reports(_lines(spark, d), _layouts(spark, d), target, AS_OF, EXCLUDED, reports=reports or None)
    return target


def _loaded(spark, d, *reports):
    """Typed good rows that a load writes for the reports, in layout order."""
    target, layouts = _load_target(spark, d, *reports), load_layouts(_layouts(spark, d))
    return [L.report_table(spark, target, layouts[report]) for report in reports]


def monthly_vehicle_sales(spark: SparkSession, d: str) -> DataFrame:
    rows = None
    for table, kind in zip(_loaded(spark, d, "vtanue", "vtausa"), ("new", "used")):
        part = table.select(
            "Client", "Branch", F.lit(kind).alias("kind"),
            F.trunc("FechaFactura", "month").alias("month"),
            "VentasNetas", F.col("`Venta$`").alias("v"), F.col("`Costo$`").alias("c"))
        rows = part if rows is None else rows.unionByName(part)
    out = rows.groupBy("Client", "Branch", "kind", "month").agg(
        F.sum("VentasNetas").cast("bigint").alias("units"),
        F.sum("v").cast("decimal(38,10)").alias("sale"),
        F.sum("c").cast("decimal(38,10)").alias("cost"),
    )
    return out.withColumn("markup", M.markup_pct(F.col("sale"), F.col("cost")))


def vehicle_stock_value(spark: SparkSession, d: str) -> DataFrame:
    rows = None
    for table, kind in zip(_loaded(spark, d, "invnue", "invusa"), ("new", "used")):
        part = table.select(
            "Client", "Branch", F.lit(kind).alias("kind"), F.col("`Costo$`").alias("c"), "Dias")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("Client", "Branch", "kind").agg(
        F.count("*").alias("vehicles"),
        F.sum("c").cast("decimal(38,10)").alias("cost"),
        F.avg("Dias").cast("double").alias("avg_days"),
        F.max("Dias").cast("int").alias("max_days"),
    )


def parts_stock_value(spark: SparkSession, d: str) -> DataFrame:
    rows, = _loaded(spark, d, "refinv")
    part = F.when(F.col("NumeroParte") != "", F.col("NumeroParte"))
    return rows.groupBy("Client", "Branch", "Almacen").agg(
        F.countDistinct(part).alias("parts"),
        F.sum("Existencia").cast("decimal(25,4)").alias("units"),
        F.sum(F.col("`Costo$`")).cast("decimal(38,10)").alias("value"),
    )


def technician_efficiency(spark: SparkSession, d: str) -> DataFrame:
    rows, = _loaded(spark, d, "sertec")
    out = rows.groupBy("Client", "Branch", "NumeroMecanico").agg(
        F.count("*").alias("operations"),
        F.sum("HorasPagadas").cast("decimal(25,4)").alias("paid"),
        F.sum("HorasFacturadas").cast("decimal(38,10)").alias("billed"),
    )
    ratio = F.when(F.col("paid").isNull() | (F.col("paid") == 0), F.lit(None)).otherwise(
        F.col("billed").cast("double") / F.col("paid").cast("double"))
    return out.withColumn("ratio", ratio.cast("double"))


def vehicle_service_history(spark: SparkSession, d: str) -> DataFrame:
    """Sold vehicles per client with their service visits at any of the
    client's branches.  Both sides are aggregated to one row per (client, VIN)
    before the join, so a common VIN value is never a hot join key."""
    new, used, services = (t.where(F.col("Vin") != "") for t in _loaded(spark, d, "vtanue", "vtausa", "servta"))
    sold = new.select("Client", "Vin", "FechaFactura").unionByName(used.select("Client", "Vin", "FechaFactura"))
    sold = sold.groupBy("Client", "Vin").agg(F.min("FechaFactura").alias("sold_on"))
    service = services.groupBy("Client", "Vin").agg(
        F.countDistinct(F.when(F.col("Factura") != "", F.col("Factura"))).alias("visits"),
        F.sum(F.col("`Venta$`")).cast("decimal(38,10)").alias("service_sale"),
    )
    out = sold.join(service, ["Client", "Vin"], "left")
    return out.select("Client", "Vin", "sold_on", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                      "service_sale")


def open_order_parts_value(spark: SparkSession, d: str) -> DataFrame:
    keys = ["Client", "Branch", "NumeroOT"]
    orders, parts = _loaded(spark, d, "seroep", "refoep")
    orders = orders.where(F.col("NumeroOT") != "").groupBy(*keys).agg(
        F.sum(F.col("`Venta$`")).cast("decimal(38,10)").alias("order_sale"))
    parts = parts.groupBy(*keys).agg(
        F.count("*").alias("part_lines"),
        F.sum(F.col("`Venta$`")).cast("decimal(38,10)").alias("parts_sale"),
        F.sum(F.col("`Costo$`")).cast("decimal(38,10)").alias("parts_cost"),
    )
    out = orders.join(parts, keys, "left")
    return out.select(*keys, "order_sale", F.coalesce("part_lines", F.lit(0)).cast("bigint").alias("part_lines"),
                      "parts_sale", "parts_cost")


def duplicate_line_audit(spark: SparkSession, d: str) -> DataFrame:
    """Data lines whose exact text repeats within one member: copies and the
    first line number.  Partial aggregation collapses a much-repeated line
    before the shuffle."""
    layouts = load_layouts(_layouts(spark, d))
    data = keyed_lines(line_scan(_lines(spark, d)), layouts).where(is_data_line())
    out = data.groupBy("package", "member", "line").agg(
        F.count("*").alias("copies"), F.min("line_no").alias("first_line"))
    return out.where(F.col("copies") >= 2)


# Size parameter of the distinct-count sketch: 2^14 registers, about 0.8%
# relative error; small counts are kept exactly in the sketch's coupon list.
CUSTOMER_SKETCH_LG_K = 14


def approx_distinct_customers(spark: SparkSession, d: str) -> DataFrame:
    """Distinct customers (cleaned tax ids) per tenant across vehicle, parts
    and service sales.

    Each task folds its rows into a mergeable HLL sketch per tenant before the
    shuffle, so the shuffle carries one bounded sketch per tenant and task,
    whatever a tenant's size.  Counts up to a few hundred stay exact.
    """
    ids = None
    for table in _loaded(spark, d, "vtanue", "vtausa", "refmos", "servta"):
        part = table.where(F.col("RFC") != "").select("Client", "Branch", "RFC")
        ids = part if ids is None else ids.unionByName(part)
    sketch = F.hll_sketch_agg("RFC", CUSTOMER_SKETCH_LG_K)
    return ids.groupBy("Client", "Branch").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("customers"))


def sale_amount_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile of counter-sale amounts per
    tenant, from mergeable quantile sketches (rank error at most 1/10,000)."""
    rows, = _loaded(spark, d, "refmos")
    rows = rows.where(F.col("`Venta$`").isNotNull())
    q = F.percentile_approx(F.col("`Venta$`").cast("double"), [0.5, 0.9], 10_000)
    out = rows.groupBy("Client", "Branch").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("Client", "Branch", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def customer_value(spark: SparkSession, d: str) -> DataFrame:
    """What each customer of a client bought across all branches."""
    return analytics.customer_value(*_loaded(spark, d, "vtanue", "vtausa", "refmos", "refser", "servta"))


def department_profit(spark: SparkSession, d: str) -> DataFrame:
    """Monthly profit of each branch by department."""
    return analytics.department_profit(*_loaded(spark, d, "vtanue", "vtausa", "refmos", "refser", "servta"))


def parts_purchase_costs(spark: SparkSession, d: str) -> DataFrame:
    """Purchase cost of parts per tenant, supplier and month."""
    return analytics.parts_purchase_costs(*_loaded(spark, d, "refcom"))


def parts_turnover(spark: SparkSession, d: str) -> DataFrame:
    """Parts in stock next to what was sold of them."""
    return analytics.parts_turnover(*_loaded(spark, d, "refinv", "refmos", "refser"))


def workshop_parts_check(spark: SparkSession, d: str) -> DataFrame:
    """Service invoices whose billed parts differ from the parts issued to them."""
    return analytics.workshop_parts_check(*_loaded(spark, d, "servta", "refser"))


def customer_groups(spark: SparkSession, d: str) -> DataFrame:
    """Customers of a client that share a phone or an e-mail address, directly or
    through others."""
    contacts = customers.customer_contacts(*_loaded(spark, d, "vtanue", "vtausa", "refmos", "servta"))
    return customers.customer_groups(spark, contacts, new_folder(spark, "customer-groups"))


def missing_feeds(spark: SparkSession, d: str) -> DataFrame:
    """Reports that each tenant's newest package lacks, whose tables keep older
    data."""
    return P.missing_feeds(member_list(_lines(spark, d)))


# Full refresh of the published counter-sales table


def published_name(name: str) -> str:
    """Column name in the published table for a layout output name."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name.replace("$", "")).lower()


def newest_counter_sales(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """(rows, tenants): counter-sales rows of each tenant's newest refmos
    package under the published table's column names, and the refreshed
    tenants with that package."""
    layouts = load_layouts(_layouts(spark, d))
    lines = _lines(spark, d)
    routed = routed_members(lines)
    newest = L.newest_packages(routed).where(F.col("report") == "refmos")
    tagged = L.newest_lines(lines, (), routed).where(F.col("report") == "refmos")
    layout = layouts["refmos"]
    typed = type_report(stage_report(tagged, layout, AS_OF, keep=[]), layout)
    rows = typed.select(*[F.col(f"`{n}`").alias(published_name(n)) for n, _ in layout.outputs])
    return rows, newest.select("client", "branch", "package")


def refresh_impact(spark: SparkSession, d: str) -> DataFrame:
    """What the next counter-sales refresh would change, per tenant; the
    published table is only read."""
    rows, tenants = newest_counter_sales(spark, d)
    return analytics.refresh_impact(_published(spark, d), rows, tenants)


# The same results stated in plain SQL over the input tables (registered as
# views under their names), used to check the jobs above.

_TOKEN_CASE = "CASE " + " ".join(
    f"WHEN contains(upper(member), '{t}') THEN '{t}'" for t in P.TOKENS) + " END"
_LAYOUT_LIST = ", ".join(f"'{r}'" for r in P.LAYOUT_REPORTS)

PACKAGE_IDENTITY_SQL = """
WITH names AS (SELECT package FROM feed_archives UNION SELECT package FROM feed_lines),
codes AS (
  SELECT package,
         CASE WHEN length(package) >= 8 THEN substr(package, 1, 4) END AS client_code,
         CASE WHEN length(package) >= 8 THEN substr(package, 5, 2) END AS branch_code
  FROM names),
parsed AS (
  SELECT package, client_code, branch_code,
         CASE WHEN regexp_full_match(client_code, '[0-9]{4}') AND client_code <> '0000'
              THEN CAST(client_code AS INTEGER) END AS client,
         CASE WHEN regexp_full_match(branch_code, '[0-9]{2}') THEN CAST(branch_code AS INTEGER) END AS branch
  FROM codes)
SELECT package, client_code, client, branch_code, branch,
       coalesce(client IS NOT NULL AND branch IS NOT NULL, false) AS valid
FROM parsed
"""

ROUTED_MEMBERS_SQL = f"""
WITH members AS (SELECT DISTINCT package, member FROM feed_lines),
tokens AS (
  SELECT package, member, CASE WHEN lower(member) LIKE '%.txt' THEN {_TOKEN_CASE} END AS token
  FROM members),
routed AS (
  SELECT *, max(CASE WHEN token = 'REFMOS' THEN 1 ELSE 0 END) OVER (PARTITION BY package) AS own_refmos
  FROM tokens WHERE token IS NOT NULL)
SELECT package, member, token,
       CASE WHEN token = 'REFVTA' AND own_refmos = 0 THEN 'refmos' ELSE lower(token) END AS report,
       (CASE WHEN token = 'REFVTA' AND own_refmos = 0 THEN 'refmos' ELSE lower(token) END) IN ({_LAYOUT_LIST})
         AS has_layout,
       token || substr(package, 5, 2) || '.txt' AS canonical_name
FROM routed
"""

ROUTE_MEMBERS_SQL = f"SELECT * FROM ({ROUTED_MEMBERS_SQL}) r"

REPORT_ALIAS_SQL = f"""
SELECT package, member, token, CASE WHEN token = 'REFMOS' THEN 'refmos' ELSE report END AS report,
       token = 'REFVTA' AND report = 'refmos' AS aliased
FROM ({ROUTED_MEMBERS_SQL}) r WHERE token IN ('REFVTA', 'REFMOS')
"""

_LOADABLE_SQL = f"""
SELECT r.package, r.member, r.report, i.client, i.branch, i.branch_code
FROM ({ROUTED_MEMBERS_SQL}) r JOIN ({PACKAGE_IDENTITY_SQL}) i USING (package)
WHERE i.valid AND r.has_layout
"""

LATEST_PACKAGE_SQL = f"""
WITH held AS (
  SELECT DISTINCT m.client, m.branch, m.report, m.package, l.received_at
  FROM ({_LOADABLE_SQL}) m JOIN (SELECT DISTINCT package, received_at FROM feed_lines) l USING (package)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client, branch, report ORDER BY received_at DESC, package DESC) AS rk,
         count(DISTINCT package) OVER (PARTITION BY client, branch, report) AS packages
  FROM held)
SELECT client, branch, report, package, received_at, packages FROM ranked WHERE rk = 1
"""

LINE_SCAN_SQL = f"""
SELECT DISTINCT l.package, l.member, l.line_no, m.client, m.branch, m.report, l.line
FROM feed_lines l JOIN ({_LOADABLE_SQL}) m USING (package, member)
"""

SKIP_PREAMBLE_SQL = f"""
SELECT package, member, line_no, line FROM ({LINE_SCAN_SQL}) s WHERE report = 'invusa' AND line_no > 2
"""

STAMP_TENANT_SQL = f"""
SELECT package, member, line_no, client AS "Client", branch AS "Branch"
FROM ({LINE_SCAN_SQL}) s WHERE report = 'sertec'
"""

EXCLUDE_BRANCHES_SQL = """
WITH p AS (SELECT DISTINCT package FROM feed_lines)
SELECT package, CAST(ltrim(substr(package, 1, 4), '0') AS INTEGER) AS client, substr(package, 5, 2) AS branch_code
FROM p
WHERE length(package) >= 8 AND regexp_full_match(substr(package, 1, 4), '[0-9]{4}')
  AND substr(package, 1, 4) <> '0000' AND regexp_full_match(substr(package, 5, 2), '[0-9]{2}')
  AND substr(package, 5, 2) NOT IN ('05')
"""

BRANCH_LOOKUP_SQL = """
SELECT factura, fecha_factura, numero_parte, venta FROM refmos_published WHERE client = 31 AND branch = 1
"""

PARQUET_SCAN_SQL = "SELECT * FROM refmos_published"

PUBLISH_TENANT_SQL = "SELECT * FROM refmos_published WHERE client = 31"

PURGE_TENANT_SQL = "SELECT * FROM refmos_published WHERE client <> 31"

STAMP_SNAPSHOT_DATE_SQL = f"""
SELECT package, member, line_no, report, DATE '{AS_OF}' AS "Date"
FROM ({LINE_SCAN_SQL}) s WHERE report IN ('invnue', 'invusa', 'refinv', 'refoep', 'seroep')
"""

LAYOUT_COLUMN_LIST_SQL = """
WITH lines AS (
  SELECT lower(regexp_extract(file_name, '^(.*?)([0-9]{2})\\.csv$', 1)) AS report,
         regexp_extract(file_name, '^(.*?)([0-9]{2})\\.csv$', 2) AS version,
         unnest(string_split(replace(content, chr(13), ''), chr(10))) AS text,
         generate_subscripts(string_split(replace(content, chr(13), ''), chr(10)), 1) AS idx
  FROM layout_files),
cells AS (
  SELECT report, version, idx, string_split(text, ',') AS c FROM lines WHERE idx > 1 AND trim(text) <> ''),
outputs AS (
  SELECT report, version, idx, trim(trim(c[4]), '`') AS name, c[5] AS placeholder
  FROM cells WHERE coalesce(trim(c[4]), '') <> '')
SELECT report, version, string_agg(name, ',' ORDER BY idx) AS columns,
       string_agg(placeholder, ',' ORDER BY idx) AS placeholders, CAST(count(*) AS INTEGER) AS n
FROM outputs GROUP BY report, version
"""
