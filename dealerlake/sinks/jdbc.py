"""Relational database sink: a report table loaded through a staging table.

Spark's JDBC writer commits per partition, so rows first go to a staging
table, which then replaces the target on the driver's connection.  If any insert
fails, the target keeps its previous content and the error is raised to the
caller.  Some databases (MySQL among them) commit each DROP and RENAME at once:
there, a stop between the two leaves the rows in the staging table alone.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from dealerlake.sources.layouts import Layout, spark_type_name


def column_types(layout: Layout) -> str:
    """``createTableColumnTypes`` text from a layout's declared SQL types.

    Spark accepts only its own type names there: text widths, decimals and
    dates are kept as declared, integer display widths and ``unsigned`` are
    mapped to the Spark integer type that holds the values.
    """
    def jdbc_type(sql_type: str) -> str:
        t = sql_type.strip().lower()
        if re.match(r"^(var)?char\(\d+\)$", t) or t.startswith("decimal") or t == "date":
            return t
        return spark_type_name(sql_type).upper()

    return ", ".join(f"`{n}` {jdbc_type(layout.output_type(n))}" for n, _ in layout.outputs)


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              create_types: str | None = None, batchsize: int = 10_000, partitions: int | None = None,
              rename_sql: str = "RENAME TABLE {src} TO {dst}") -> None:
    """Replace ``table`` at ``url`` with the rows of ``df``, all or nothing.

    ``rename_sql`` is the database's statement for renaming a table (the
    default suits MySQL and Derby).
    """
    properties = dict(properties or {})
    staging = f"{table}__staging"
    out = df if partitions is None else df.repartition(partitions)
    writer = (out.write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", staging).option("batchsize", batchsize))
    if create_types:
        writer = writer.option("createTableColumnTypes", create_types)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()

    jvm = df.sparkSession._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        if _table_exists(conn, table):
            statement.executeUpdate(f"DROP TABLE {table}")
        statement.executeUpdate(rename_sql.format(src=staging, dst=table))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in {table, table.upper(), table.lower()}:
        rs = meta.getTables(None, None, name, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def export_to_database(tables: dict[str, DataFrame], url_for_client, properties=None,
                       client_col: str = "Client", branch_col: str = "Branch") -> list[tuple]:
    """Copy report tables into per-client databases, one table
    ``<report><branch code>`` per tenant, each replaced once its rows are staged.
    ``url_for_client(client)`` gives the JDBC URL of that client's database.
    Returns (client, branch, report, table) for every table written."""
    written = []
    for report, df in tables.items():
        tenants = df.select(client_col, branch_col).distinct().collect()
        for client, branch in tenants:
            name = f"{report}{branch:02d}"
            rows = df.where((df[client_col] == client) & (df[branch_col] == branch))
            jdbc_load(rows, url_for_client(client), name, properties)
            written.append((client, branch, report, name))
    return written
