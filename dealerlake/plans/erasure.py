"""Erase customers from everything a load has stored.

Requests are added to a list beside the tables first; every later load applies it.
Then the tables are searched, which reads two columns, and only tenants that hold
such customers are written anew.  Stopped at any point, a rerun does the rest.

Files of earlier runs, staged lines and dumps hold the old values until the
storage's clean-up takes them, as do the packages themselves.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlake.operators.erasure import erased_rows, request_keys, rows_to_erase
from dealerlake.operators.summary import service_invoice_summary
from dealerlake.plans.load import ERASED, SUMMARY_TABLE, erased_customers, report_table, table_schema
from dealerlake.sinks.tables import read_manifest, read_named, rewrite_tenants
from dealerlake.sources.layouts import load_layouts


def erase_table(spark: SparkSession, path: str, customers: DataFrame, more: StructType | None = None, rows_of=None) -> list:
    """Erase ``customers`` from the table at ``path``; gives the figures of
    ``rows_to_erase``.  ``more`` has columns that the files hold beyond the table's;
    ``rows_of`` makes the tenants' new rows, instead of the table's own."""
    manifest = read_manifest(spark, path)
    if not manifest:
        return []
    schema = StructType.fromJson(manifest["schema"])
    schema = StructType([*schema, *[f for f in more or [] if f.name not in schema.names]])
    found = rows_to_erase(read_named(spark, path, manifest, schema), customers).collect()
    if found:
        hit = {f"Client={r.Client}/Branch={r.Branch}" for r in found}
        old = manifest | {"tenants": {t: run for t, run in manifest["tenants"].items() if t in hit}}
        rows = rows_of(found) if rows_of else read_named(spark, path, old, schema)
        rewrite_tenants(erased_rows(rows, customers), path, old)
    return found


def erase_customers(spark: SparkSession, target: str, requests: DataFrame, layout_files: DataFrame) -> DataFrame:
    """Erase the customers in ``requests`` (Client, RFC) from the tables under
    ``target``, their rejected rows and the service invoice summary.  A request
    covers all branches of its client.

    One row per tenant and report that carries a tax id and was loaded: rows in its
    table, rows erased now, the customers they belonged to, and customers left.  A
    tenant that a load refreshes meanwhile keeps the load's rows; if that load
    began before the requests, run this again.
    """
    layouts = {name: layout for name, layout in load_layouts(layout_files).items() if "RFC" in dict(layout.outputs)}
    request_keys(requests).write.mode("append").parquet(f"{target}/{ERASED}")
    customers = erased_customers(spark, target)

    def erase(report):
        erase_table(spark, f"{target}/_rejects/{report}", customers, more=table_schema(layouts[report]))
        return [(r.Client, r.Branch, report, r.erased, r.customers) for r in erase_table(spark, f"{target}/{report}", customers)]

    with ThreadPoolExecutor(max_workers=max(1, len(layouts))) as pool:
        found = [row for rows in pool.map(erase, layouts) for row in rows]

    def summed(tenants):
        tenants = spark.createDataFrame([(t.Client, t.Branch) for t in tenants], "Client int, Branch int")
        lines = report_table(spark, target, layouts["servta"]).join(tenants, ["Client", "Branch"], "left_semi")
        return service_invoice_summary(erased_rows(lines, customers))

    erase_table(spark, f"{target}/{SUMMARY_TABLE}", customers, rows_of=summed)

    tenant = ["Client", "Branch", "report"]
    left = reduce(DataFrame.unionAll, [report_table(spark, target, layout).groupBy("Client", "Branch", F.lit(report).alias("report")).agg(
        F.count("*").alias("rows"), F.countDistinct(F.when(F.col("RFC") != "", F.col("RFC"))).alias("customers_left"))
        for report, layout in layouts.items()])
    erased = spark.createDataFrame(found, "Client int, Branch int, report string, erased long, customers long")
    loaded = spark.read.parquet(f"{target}/_status").where(F.col("status") == "ok").where(F.col("report").isin(*layouts))
    loaded = loaded.select(F.col("client").alias("Client"), F.col("branch").alias("Branch"), "report")
    return loaded.join(left, tenant, "left").join(erased, tenant, "left").fillna(0).select(
        *tenant, "rows", "erased", "customers", "customers_left")
