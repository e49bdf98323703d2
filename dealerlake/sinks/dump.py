"""SQL dumps of report tables: text files that recreate a table elsewhere.

A dump holds a comment header, ``DROP TABLE``, ``CREATE TABLE`` with the
layout's declared types, and ``INSERT`` statements of bounded row count (none
for an empty table).  Rows are rendered to SQL tuples by native expressions;
statements are assembled per bounded bucket of rows inside each task, so this
work is spread over many tasks however large a tenant is.  A dump is one file: the
task that writes it streams its statements in order, and holds only what it sorts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.text import quoted_literal

# Rows per INSERT statement.
ROWS_PER_INSERT = 500

_IDX_BITS = 33

# Stands for the per-tenant table name in header statement templates.
TABLE_PLACEHOLDER = "{table}"


def sql_literal(c: Column) -> Column:
    """One value as SQL text: NULL, else single-quoted with backslash and quote
    escaped.  Decimals keep their full scale in plain notation; dates are
    yyyy-MM-dd."""
    return quoted_literal(c)


def sql_tuple(df: DataFrame, columns=None) -> Column:
    """``(v1,v2,...)`` for the given columns (default: all) in order."""
    cols = list(columns or df.columns)
    return F.concat(F.lit("("), F.concat_ws(",", *[sql_literal(F.col(f"`{n}`")) for n in cols]), F.lit(")"))


def create_table_sql(table: str, outputs) -> str:
    """``CREATE TABLE`` text from (name, declared SQL type) pairs."""
    body = ",\n".join(f"  `{n}` {t}" for n, t in outputs)
    return f"CREATE TABLE `{table}` (\n{body}\n);"


def header_statements(table: str, outputs) -> list[str]:
    return [
        f"-- Dump of table `{table}`",
        f"DROP TABLE IF EXISTS `{table}`;",
        create_table_sql(table, outputs),
    ]


def insert_statements(rows: DataFrame, table_col: Column, columns, key_cols) -> DataFrame:
    """INSERT statements of at most ``ROWS_PER_INSERT`` rows each.

    Rows are bucketed by the task that holds them and their position in it
    (from ``monotonically_increasing_id``), so no tenant is gathered into one
    task.  Returns key columns, ``table``, ``seq`` (orders statements within a
    dump) and ``statement``.
    """
    col_list = ",".join(f"`{c}`" for c in columns)
    mono = F.monotonically_increasing_id()
    tagged = rows.select(
        *key_cols, table_col.alias("table"), sql_tuple(rows, columns).alias("t"), mono.alias("_id")
    ).select(
        *key_cols, "table", "t",
        F.shiftright("_id", _IDX_BITS).alias("_part"),
        (F.col("_id").bitwiseAND(F.lit((1 << _IDX_BITS) - 1))).alias("_idx"),
    ).withColumn("_chunk", F.floor(F.col("_idx") / ROWS_PER_INSERT))
    grouped = tagged.groupBy(*key_cols, "table", "_part", "_chunk").agg(
        F.array_sort(F.collect_list(F.struct("_idx", "t"))).alias("_rows")
    )
    values = F.array_join(F.transform("_rows", lambda x: x["t"]), ",\n")
    statement = F.concat(F.lit("INSERT INTO `"), F.col("table"), F.lit(f"` ({col_list}) VALUES\n"), values, F.lit(";"))
    seq = F.lit(1_000) + F.col("_part") * F.lit(1 << 24) + F.col("_chunk")
    return grouped.select(*key_cols, "table", seq.alias("seq"), statement.alias("statement"),
                          F.size("_rows").cast("bigint").alias("rows"))


def sql_dump(rows: DataFrame, tenants: DataFrame, report: str, outputs,
             client_col: str = "Client", branch_col: str = "Branch") -> DataFrame:
    """Dump statements of one report for every tenant in ``tenants``.

    Returns client, branch, report, file_name (``<REPORT><bb>.sql.dump``),
    seq, statement and rows (table rows the statement inserts).  A tenant
    without rows gets the header statements only.
    """
    columns = [n for n, _ in outputs]
    table = F.concat(F.lit(report), F.lpad(F.col(branch_col).cast("string"), 2, "0"))
    keys = [client_col, branch_col]
    body = insert_statements(rows, table, columns, keys)
    heads = tenants.select(*keys, table.alias("table"))
    templates = header_statements(TABLE_PLACEHOLDER, outputs)
    head_rows = heads.select(
        *keys, "table",
        F.posexplode(F.array(*[
            F.replace(F.lit(t), F.lit(TABLE_PLACEHOLDER), F.col("table")) for t in templates
        ])).alias("seq", "statement"),
    ).withColumn("seq", F.col("seq").cast("long")).withColumn("rows", F.lit(0).cast("bigint"))
    both = head_rows.unionByName(body)
    return both.select(
        F.col(client_col).alias("client"), F.col(branch_col).alias("branch"), F.lit(report).alias("report"),
        F.concat(F.upper(F.lit(report)), F.lpad(F.col(branch_col).cast("string"), 2, "0"), F.lit(".sql.dump")).alias("file_name"),
        "seq", "statement", "rows",
    )


def table_dump(table: DataFrame, report: str, tenants: DataFrame | None = None) -> DataFrame:
    """Dump statements of a published table (client, branch, ...), with column types
    from its schema, for ``tenants`` or else for every tenant with rows."""
    text = {"string": "text", "int": "int(11)", "tinyint": "tinyint(4)"}
    outputs = [(name, text.get(kind, kind)) for name, kind in table.dtypes]
    tenants = table.select("client", "branch").distinct() if tenants is None else tenants
    return sql_dump(table, tenants, report, outputs, "client", "branch")


def write_dumps(statements: DataFrame, root: str) -> None:
    """Write each dump as one text file ``<root>/client=<n>/<file_name>``, replacing
    an older one.  Dumps are written aside first and take their names when all are
    whole."""
    spark, run = statements.sparkSession, f"{root}/_run-{uuid.uuid4().hex}"
    # Names that cannot be NULL keep the sort: for others the writer sorts anew.
    rows = statements.select(F.coalesce("client", F.lit(0)).alias("client"), F.coalesce("file_name", F.lit("")).alias("file_name"), "seq", "statement")
    (rows.repartition("client", "file_name").sortWithinPartitions("client", "file_name", "seq")
        .select("client", "file_name", "statement").write.partitionBy("client", "file_name").text(run))
    hadoop, options = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway.new_array(
        getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").valueOf("OVERWRITE")
    made = hadoop.Path(run)
    store = made.getFileSystem(spark._jsc.hadoopConfiguration())
    files = hadoop.FileContext.getFileContext(made.toUri(), spark._jsc.hadoopConfiguration())
    # There is a file for each tenant, so it gets as few calls as can be.
    for client in store.listStatus(made):
        client = client.getPath()
        if client.getName().startswith("client="):
            store.mkdirs(hadoop.Path(root, client.getName()))
            for part in store.globStatus(hadoop.Path(client, "file_name=*/part-*")):
                path = part.getPath()
                name = path.toString().split("/")[-2].removeprefix("file_name=")
                files.rename(path, hadoop.Path(f"{root}/{client.getName()}/{name}"), options)
    store.delete(made, True)
