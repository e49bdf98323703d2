"""Whole-batch jobs: intake of inbox packages, loading of all reports for all
tenants, and SQL dumps of the loaded tables.

Load plan, per batch:

1. Route members once (a partial aggregate of the lines) and pick the newest
   package per tenant and report.
2. Keep only lines of those members (size-checked broadcast join), collapse
   landed copies (one shuffle on the line key) and write them once,
   partitioned by report; this cuts the lineage, and every report reads only
   its own partition.
3. Per report: one projection (clean, derive), conformance checks, then a
   tenant-level full refresh of the typed table and of the rejects table.
   A report that fails is reported as failed and never stops the others.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from dealerlake.functions.text import register_functions
from dealerlake.operators.conform import conform_types, good_rows, truncate_to_width
from dealerlake.operators.erasure import erased_rows
from dealerlake.operators.summary import service_invoice_summary
from dealerlake.plans.reports import LINE_ID, SPECS, stage_report, type_report
from dealerlake.session import BROADCAST_MAX_ROWS, join_small
from dealerlake.sinks.dump import sql_dump, write_dumps
from dealerlake.sinks.tables import exists, name_tenants, read_tenants, replace_tenants, write_lines, write_run
from dealerlake.sources.archives import archive_lines
from dealerlake.sources.feeds import attach_members, loadable_members, routed_members, skip_preamble
from dealerlake.sources.layouts import Layout, load_layouts, read_version, spark_type
from dealerlake.sources.packages import exclude_branches, latest_package, tenant_columns

log = logging.getLogger(__name__)

STATUS_SCHEMA = "client int, branch int, report string, package string, status string, loaded bigint, rejected bigint"
SUMMARY_TABLE = "servtc"
# Keys of customers who asked to be erased, beside the tables.
ERASED = "_erased"


def newest_packages(routed: DataFrame, excluded=()) -> DataFrame:
    """Newest package per (client, branch, report), excluded branches left out."""
    codes = routed.select("client", "branch", "branch_code").distinct()
    latest = latest_package(routed).join(codes, ["client", "branch"], "inner")
    return exclude_branches(latest, excluded).select("client", "branch", "report", "package", "received_at")


def with_version(df: DataFrame, versions: DataFrame, layouts: dict[str, Layout]) -> DataFrame:
    """Add ``version``, the layout version that a client's feed of a report is
    read by, from ``versions`` (client, version)."""
    versions = versions.groupBy("client").agg(F.max("version").alias("version"))
    return df.join(versions, "client", "left").withColumn("version", read_version(layouts, F.col("report"), F.col("version")))


def newest_lines(lines: DataFrame, excluded=(), routed: DataFrame | None = None,
                 versions: DataFrame | None = None, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """Lines of the newest package per tenant and report (copies collapsed),
    tagged with client, branch, report and, given ``versions``, version."""
    routed = routed if routed is not None else routed_members(lines)
    latest = newest_packages(routed, excluded).select("client", "branch", "report", "package")
    members = loadable_members(routed).join(latest, ["client", "branch", "report", "package"], "inner")
    members = members.select("package", "member", "client", "branch", "report")
    return attach_members(lines, members if versions is None else with_version(members, versions, layouts))


def stage_newest_lines(lines: DataFrame, path: str, excluded=(), routed: DataFrame | None = None,
                       versions: DataFrame | None = None, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """Write the newest lines once, partitioned by report, and read them back.

    This cuts the lineage of the join and the copy-collapsing shuffle, and
    every report then scans only its own partition.
    """
    staged = newest_lines(lines, excluded, routed, versions, layouts)
    write_lines(staged, path)
    # Without any line there is no file to take the schema from.
    return lines.sparkSession.read.schema(staged.schema).parquet(path)


# What a load does with values that do not fit their declared type or width:
# reject the row (kept aside with reasons), truncate over-wide text and keep
# the row, or fail the report.
MISFIT_POLICIES = ("reject", "truncate", "fail")


def report_rows(lines: DataFrame, layout: Layout, as_of, on_misfit: str = "reject") -> DataFrame:
    """Conformed rows of one report from its tagged lines (preamble skipped):
    staged values plus ``reasons`` and ``good``."""
    spec = SPECS[layout.report]
    mine = lines.where(F.col("report") == layout.report)
    if spec.preamble:
        mine = skip_preamble(mine, spec.preamble)
    staged = stage_report(mine, layout, as_of, keep=LINE_ID)
    if on_misfit == "truncate":
        staged = truncate_to_width(staged, layout)
    return conform_types(staged, layout)


def loaded_rows(lines: DataFrame, layout_files: DataFrame, report: str, as_of="2026-01-01",
                excluded=("05",), layouts: dict[str, Layout] | None = None) -> DataFrame:
    """The typed good rows a load writes for one report (newest package per
    tenant, excluded branches left out), without writing anything."""
    layouts = layouts or load_layouts(layout_files)
    layout = layouts[report]
    conformed = report_rows(newest_lines(lines, excluded), layout, as_of)
    return type_report(good_rows(conformed), layout)


def table_schema(layout: Layout) -> StructType:
    return StructType([StructField(n, spark_type(layout.output_type(n))) for n, _ in layout.outputs])


def erased_customers(spark: SparkSession, target: str) -> DataFrame | None:
    """Distinct keys of the customers erased from the tables under ``target``; None if
    nobody ever asked."""
    path = f"{target}/{ERASED}"
    return spark.read.schema("customer string").parquet(path).distinct() if exists(spark, path) else None


def write_split(conformed: DataFrame, layout: Layout, path: str, erased: DataFrame | None = None) -> str:
    """Write conformed rows once, typed, with good and rejected ones in folders of
    their own; gives the name of the run.  Customers in ``erased`` stay unknown."""
    typed = type_report(conformed, layout, keep=[*LINE_ID, "reasons", "good"])
    if erased is not None and "RFC" in typed.columns:
        typed = erased_rows(typed, erased)
    return write_run(typed, path, ("good", "Client", "Branch"))


def _load_one(staged: DataFrame, layout: Layout, target: str, as_of, tenants,
              on_misfit: str = "reject") -> list[tuple]:
    """Load one report: refresh its typed table, rejects and (for service
    sales) the invoice summary for every tenant in ``tenants``.  Returns
    (client, branch, loaded, rejected) per tenant with rows.

    Rows are cleaned and written once.  They are counted where they lie, which reads
    no more than the files' own row counts."""
    spark, report = staged.sparkSession, layout.report
    path, rejects = os.path.join(target, report), os.path.join(target, "_rejects", report)
    run = write_split(report_rows(staged, layout, as_of, on_misfit), layout, path, erased_customers(spark, target))
    good = table_schema(layout)
    bad = StructType.fromDDL("package string, member string, line_no int, Client int, Branch int, reasons array<string>")
    written = spark.read.schema(StructType([StructField("good", BooleanType()), *good])).parquet(f"{path}/{run}")
    counts = written.groupBy("Client", "Branch").agg(F.count_if("good").alias("loaded"), F.count_if(~F.col("good")).alias("rejected")).collect()
    if on_misfit == "fail" and any(r.rejected for r in counts):
        raise ValueError(f"{report}: rows do not fit the declared types and widths")
    name_tenants(spark, path, good, f"{run}/good=true", tenants)
    name_tenants(spark, rejects, bad, f"{run}/good=false", tenants, data=f"../../{report}")
    if report == "servta":
        replace_tenants(service_invoice_summary(written.where("good").drop("good")), os.path.join(target, SUMMARY_TABLE), tenants)
    return [(r.Client, r.Branch, r.loaded, r.rejected) for r in counts]


def load_reports(lines: DataFrame, layout_files: DataFrame, target: str, as_of="2026-01-01",
                 excluded=("05",), reports=None, parallel: int = 12, on_misfit: str = "reject",
                 versions: DataFrame | None = None) -> DataFrame:
    """Load the newest feed of every report for every tenant into typed tables
    under ``target`` (``<target>/<report>``, partitioned by Client and Branch),
    with rejected rows under ``<target>/_rejects/<report>`` and the service
    invoice summary under ``<target>/servtc``.

    Reports are independent, so up to ``parallel`` of them are planned and run
    at the same time from driver threads (Spark schedules their jobs side by
    side).  ``on_misfit`` chooses what happens to values that do not fit
    their declared type or width (see ``MISFIT_POLICIES``).  ``versions``
    (client, version) names the layout version that a client's feeds follow;
    without it, the highest version of each report counts.  Returns one status
    row per loaded (client, branch, report): package, status ``ok``/``failed``,
    loaded and rejected row counts.
    """
    if on_misfit not in MISFIT_POLICIES:
        raise ValueError(f"on_misfit must be one of {MISFIT_POLICIES}")
    spark = lines.sparkSession
    register_functions(spark)
    layouts = load_layouts(layout_files)
    reports = [r for r in (reports or SPECS) if r in layouts]
    routed = routed_members(lines).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per tenant and report: small, so each report's refresh can name
    # its tenants directly.
    newest = newest_packages(routed, excluded).where(F.col("report").isin(reports)).collect()

    staged = stage_newest_lines(lines, os.path.join(target, "_lines"), excluded, routed, versions, layouts)
    routed.unpersist()

    errors = []

    def run(report):
        tenants = [(r.client, r.branch) for r in newest if r.report == report]
        try:
            return report, _load_one(staged, layouts[report], target, as_of, tenants, on_misfit)
        except Exception as error:  # one failing report never stops the others
            log.exception("report %s failed", report)
            errors.append((report, f"{type(error).__name__}: {error}"))
            return report, None

    # Widest reports first: they take longest to plan and compile, so
    # starting them early shortens the whole load.
    order = sorted(reports, key=lambda r: -len(layouts[r].outputs))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = dict(pool.map(run, order))

    # Why a report failed stays on record beside the status.
    spark.createDataFrame(errors, "report string, error string").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(target, "_errors"))
    found = {report: None if counts is None else {(c[0], c[1]): (c[2], c[3]) for c in counts} for report, counts in results.items()}
    rows = []
    for r in newest:
        counts = found[r.report]
        if counts is None:
            rows.append((r.client, r.branch, r.report, r.package, "failed", None, None))
            continue
        mine = counts.get((r.client, r.branch), (0, 0))
        rows.append((r.client, r.branch, r.report, r.package, "ok", int(mine[0]), int(mine[1])))
    status_path = os.path.join(target, "_status")
    spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(status_path)


def report_table(spark: SparkSession, target: str, layout: Layout) -> DataFrame:
    """A loaded report table, columns in layout order; empty if no tenant sent
    the report."""
    table = read_tenants(spark, os.path.join(target, layout.report), table_schema(layout))
    return table.select(*[F.col(f"`{n}`") for n, _ in layout.outputs])


def load_mixed_versions(lines: DataFrame, layout_files: DataFrame, versions: DataFrame, target: str, as_of="2026-01-01",
                        excluded=("05",)) -> DataFrame:
    """Load all reports of clients whose systems send different layout versions
    (``versions``: client, version) into one table a report.  Returns the load's
    status rows with the version read and the cost of the loaded rows."""
    spark, layouts = lines.sparkSession, load_layouts(layout_files)
    status = load_reports(lines, layout_files, target, as_of, excluded, versions=versions)
    costs = spark.createDataFrame([], "client int, branch int, report string, cost decimal(38,10)")
    for report, layout in layouts.items():
        if "Costo$" in dict(layout.outputs):
            rows = report_table(spark, target, layout).groupBy(F.col("Client").alias("client"), F.col("Branch").alias("branch"))
            costs = costs.unionByName(rows.agg(F.sum("`Costo$`").cast("decimal(38,10)").alias("cost")).withColumn("report", F.lit(report)))
    found = with_version(status, versions, layouts).join(costs, ["client", "branch", "report"], "left")
    return found.select("client", "branch", "report", "version", "package", "status", "loaded", "rejected",
                        F.when(F.col("status") == "ok", F.col("cost")).alias("cost"))


def reject_counts(spark: SparkSession, target: str, layouts: dict[str, Layout]) -> DataFrame:
    """Rows failing each check per (client, branch, report, column, reason),
    from the rejects tables of a load.  A row failing two columns counts once
    in each."""
    out = spark.createDataFrame([], "client int, branch int, report string, code string")
    none = StructType.fromDDL("Client int, Branch int, reasons array<string>")
    for report in sorted(layouts):
        part = read_tenants(spark, os.path.join(target, "_rejects", report), none).select(
            F.col("Client").alias("client"), F.col("Branch").alias("branch"),
            F.lit(report).alias("report"), F.explode("reasons").alias("code"))
        out = out.unionByName(part)
    code = F.split(F.col("code"), ":")
    return out.groupBy("client", "branch", "report", F.element_at(code, 1).alias("column"),
                       F.element_at(code, -1).alias("reason")).agg(F.count("*").alias("rows"))


def dump_reports(spark: SparkSession, target: str, status: DataFrame, layout_files: DataFrame,
                 dump_root: str | None = None) -> DataFrame:
    """Write a SQL dump per loaded (client, branch, report) with status ok.

    Dumps go to ``<dump_root>/client=<n>/<REPORT><bb>.sql.dump``.
    Returns client, branch, report, file_name and the number of rows each dump
    recreates.
    """
    register_functions(spark)
    layouts = load_layouts(layout_files)
    dump_root = dump_root or os.path.join(target, "_dumps")
    # One row per loaded tenant and report: bounded metadata, read once.
    ok = status.where(F.col("status") == "ok").select("client", "branch", "report").collect()
    by_report: dict[str, list[tuple[int, int]]] = {}
    for r in ok:
        by_report.setdefault(r.report, []).append((r.client, r.branch))

    def dump_one(report):
        pairs = by_report[report]
        tenants = spark.createDataFrame(pairs, "Client int, Branch int")
        small = F.broadcast(tenants) if len(pairs) <= BROADCAST_MAX_ROWS else tenants
        rows = read_tenants(spark, os.path.join(target, report)).join(small, ["Client", "Branch"], "left_semi")
        layout = layouts[report]
        statements = sql_dump(rows, tenants, report, [(n, layout.output_type(n)) for n, _ in layout.outputs])
        write_dumps(statements, dump_root)
        # Counted from the files' own row counts.
        sizes = {(r.Client, r.Branch): r["count"] for r in rows.groupBy("Client", "Branch").count().collect()}
        return [(client, branch, report, f"{report.upper()}{branch:02d}.sql.dump", sizes.get((client, branch), 0)) for client, branch in pairs]

    # Reports are dumped side by side; each job replaces only its own files
    # under the shared root.
    with ThreadPoolExecutor(max_workers=max(1, len(by_report))) as pool:
        listing_rows = [row for rows in pool.map(dump_one, sorted(by_report)) for row in rows]
    listing = os.path.join(target, "_dump_listing")
    schema = "client int, branch int, report string, file_name string, rows bigint"
    spark.createDataFrame(listing_rows, schema).coalesce(1).write.mode("overwrite").parquet(listing)
    return spark.read.parquet(listing)


def intake_packages(archives: DataFrame, staging: str, excluded=()) -> DataFrame:
    """Unpack, decode and route every inbox package into staged lines.

    Packages whose names carry no valid tenant, or whose archives cannot be
    read, are written to ``<staging>/quarantine`` with a reason and give no
    lines.  Decoded lines land once in ``<staging>/decoded``; routed lines go
    to ``<staging>/lines``, partitioned by report.  Returns the staged lines:
    package, client, branch, member, report, canonical_name, encoding,
    line_no, line (plus received_at).  An empty feed file has one row, with
    line_no 0 and a NULL line: loading it empties its tenant's report.
    """
    spark = archives.sparkSession
    ids = archives.select("package", "received_at", "content", *[
        c.alias(n) for n, c in tenant_columns(F.col("package")).items()])
    ids = exclude_branches(ids, excluded) if excluded else ids
    bad_names = ids.where(~F.col("valid")).select("package", "received_at", F.lit("invalid package name").alias("reason"))

    decoded_path = os.path.join(staging, "decoded")
    # An archive is unpacked by one task.  The adaptive rebalance deals packages
    # by their bytes, so tasks stay small however much the inbox holds.
    valid = ids.where(F.col("valid")).hint("rebalance", "package")
    archive_lines(valid).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)

    unreadable = decoded.where(F.col("reason").isNotNull()).select("package", "received_at", "reason")
    bad_names.unionByName(unreadable).write.mode("overwrite").parquet(os.path.join(staging, "quarantine"))

    lines = decoded.where(F.col("reason").isNull())
    routed = routed_members(lines).where(F.col("valid"))
    members = routed.select("package", "member", "client", "branch", "report", "canonical_name")
    encodings = lines.select("package", "member", "received_at", "encoding", "line_no", "line")
    staged = join_small(encodings, members, ["package", "member"]).select(
        "package", "received_at", "client", "branch", "member", "report", "canonical_name",
        "encoding", "line_no", "line")
    lines_path = os.path.join(staging, "lines")
    staged.write.mode("overwrite").partitionBy("report").parquet(lines_path)
    return spark.read.parquet(lines_path).select(
        "package", "received_at", "client", "branch", "member", "report", "canonical_name",
        "encoding", "line_no", "line")


def process_inbox(archives: DataFrame, layout_files: DataFrame, target: str, as_of="2026-01-01",
                  excluded=("05",)) -> DataFrame:
    """The whole batch from the inbox: intake, load of every report for every
    tenant (newest package by arrival), then one SQL dump per tenant and
    report.  Returns the load status rows."""
    spark = archives.sparkSession
    staged = intake_packages(archives, os.path.join(target, "_intake"))
    feed = staged.select("package", "received_at", "member", "line_no", "line")
    status = load_reports(feed, layout_files, os.path.join(target, "tables"), as_of, excluded)
    dump_reports(spark, os.path.join(target, "tables"), status, layout_files, os.path.join(target, "dumps"))
    return status
