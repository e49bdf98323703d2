"""Report tables on shared storage, partitioned by tenant.

Every refresh writes the new rows of its tenants into a run folder of its own.
A small manifest names the run that holds each tenant's current rows.  Manifests
are numbered and the last one counts: adding the next, by a single rename, is what
makes a refresh visible, all of it or nothing.  Of two refreshes at the same time
one finds the number taken and adds its tenants to the other's manifest.  A tenant
without rows is simply not named.  Readers take the named folders only and prune to
the tenants they ask for.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_manifest-{}.json"

# Lines per file of staged lines.
LINES_PER_FILE = 20_000

# Money columns that older tables carry without the ``$`` suffix.
MONEY_NAMES = ["CostoActual", "CostoUnit", "Costo", "CostoCompra"]


def balanced(df: DataFrame, partition_cols) -> DataFrame:
    """Rows grouped by output partition before a partitioned write, so each
    tenant's rows land in few files instead of one file per task and tenant.
    The rebalance is adaptive: a tenant holding a large share of the rows is
    split over several tasks, and small tenants share one."""
    return df.hint("rebalance", *partition_cols)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write staged lines partitioned by report, in files of at most
    ``LINES_PER_FILE`` lines.  One task at least reads a file, and text packs so well
    that files cut by size alone would leave a report's cleaning to one task."""
    balanced(lines, ["report"]).write.option("maxRecordsPerFile", LINES_PER_FILE).mode("overwrite").partitionBy("report").parquet(path)


def _store(spark: SparkSession, path: str):
    """Hadoop path and its file system, for the manifest and folder names only."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    at, store = _store(spark, path)
    return store.exists(at)


def _manifests(spark: SparkSession, path: str) -> list[int]:
    at, store = _store(spark, f"{path}/{MANIFEST.format('*')}")
    return sorted(int(f.getPath().getName().split("-")[1].split(".")[0]) for f in store.globStatus(at) or [])


def read_manifest(spark: SparkSession, path: str, number: int | None = None) -> dict | None:
    """``schema``, ``data`` (folder of the runs, seen from the table's) and ``tenants``
    (partition folder to run) of a table, or None."""
    number = number or max(_manifests(spark, path), default=0)
    if not number:
        return None
    at, store = _store(spark, f"{path}/{MANIFEST.format(f'{number:09d}')}")
    stream = store.open(at)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_manifest(spark: SparkSession, path: str, number: int, manifest: dict) -> bool:
    """Add manifest ``number`` by one rename; False if another writer has added it."""
    draft, store = _store(spark, f"{path}/_{uuid.uuid4().hex}.json")
    out = store.create(draft, True)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    final, _ = _store(spark, f"{path}/{MANIFEST.format(f'{number:09d}')}")
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(final.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, final, options)
    except Py4JJavaError as error:
        store.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def update_manifest(spark: SparkSession, path: str, change) -> None:
    """Add the manifest that ``change`` makes of the current one, which it gets anew
    whenever another writer was first."""
    while True:
        number = max(_manifests(spark, path), default=0)
        if write_manifest(spark, path, number + 1, change(read_manifest(spark, path, number))):
            return


def _folder(partition_cols, values) -> str:
    return "/".join(f"{c}={v}" for c, v in zip(partition_cols, values))


def write_run(df: DataFrame, path: str, partition_cols=("Client", "Branch")) -> str:
    """Write rows into a new run folder of the table at ``path``; gives its name.
    Nobody reads them before a manifest names them."""
    run = f"run={uuid.uuid4().hex}"
    balanced(df, partition_cols).write.partitionBy(*partition_cols).parquet(f"{path}/{run}")
    return run


def _written(spark: SparkSession, run: str, partition_cols) -> list[str]:
    """Partition folders of the tenants with rows in a run folder."""
    at, store = _store(spark, f"{run}/" + "/".join("*=*" for _ in partition_cols))
    return ["/".join(status.getPath().toString().split("/")[-len(partition_cols):]) for status in store.globStatus(at) or []]


def name_tenants(spark: SparkSession, path: str, schema: StructType, run: str, refreshed=(), partition_cols=("Client", "Branch"),
                 data: str = ".") -> None:
    """Make the rows in ``run`` the current ones of every tenant in it and of every
    tenant in ``refreshed``, who may have none; others keep theirs.  ``data`` leads
    from ``path`` to the folder that holds the run, if that is another table's."""
    written = _written(spark, f"{_follow(path, data)}/{run}", partition_cols)
    gone = {_folder(partition_cols, values) for values in refreshed}

    def change(manifest):
        kept = {t: r for t, r in (manifest or {"tenants": {}})["tenants"].items() if t not in gone}
        return {"schema": schema.jsonValue(), "data": data, "tenants": kept | dict.fromkeys(written, run)}

    update_manifest(spark, path, change)


def _follow(path: str, way: str) -> str:
    for step in way.split("/"):
        path = path.rsplit("/", 1)[0] if step == ".." else path if step == "." else f"{path}/{step}"
    return path


def replace_tenants(df: DataFrame, path: str, refreshed=(), partition_cols=("Client", "Branch")) -> None:
    """Make ``df`` the rows of every tenant in it and of every tenant in
    ``refreshed`` (partition values), who may have none; others keep theirs.

    One write, whatever the number of tenants.  Stopped before the manifest is
    added, it leaves the table as it was.  Rows of earlier runs, and earlier
    manifests, stay on disk until the storage's clean-up takes them.
    """
    name_tenants(df.sparkSession, path, df.schema, write_run(df, path, partition_cols), refreshed, partition_cols)


def rewrite_tenants(rows: DataFrame, path: str, old: dict, partition_cols=("Client", "Branch")) -> None:
    """Put ``rows`` in place of those that ``old``, a manifest with the tenants to
    change only, names.  A tenant that another writer has refreshed since keeps that
    writer's rows."""
    spark, data = rows.sparkSession, _follow(path, old["data"])
    # A run's tenants may lie in a folder within it.
    within = next(iter(old["tenants"].values())).split("/")[1:]
    run = "/".join([f"run={uuid.uuid4().hex}", *within])
    balanced(rows, partition_cols).write.partitionBy(*partition_cols).parquet(f"{data}/{run}")
    written = _written(spark, f"{data}/{run}", partition_cols)

    def change(manifest):
        same = {t for t, before in old["tenants"].items() if manifest["tenants"].get(t) == before}
        kept = {t: r for t, r in manifest["tenants"].items() if t not in same}
        return manifest | {"tenants": kept | {t: run for t in written if t in same}}

    update_manifest(spark, path, change)


def read_named(spark: SparkSession, path: str, manifest: dict, schema: StructType) -> DataFrame:
    """Rows that a manifest of the table at ``path`` names, with the columns of ``schema``."""
    if not manifest["tenants"]:
        return spark.createDataFrame([], schema)
    data = _follow(path, manifest["data"])
    rows = spark.read.schema(schema).option("basePath", data).parquet(*[f"{data}/{run}/{tenant}" for tenant, run in manifest["tenants"].items()])
    return rows.select(*[F.col(f"`{name}`") for name in schema.names])


def read_tenants(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Current rows of a table.  A table that was never written is empty, with the
    given schema."""
    manifest = read_manifest(spark, path)
    schema = StructType.fromJson(manifest["schema"]) if manifest else schema
    if schema is None:
        raise FileNotFoundError(f"no table at {path}")
    return read_named(spark, path, manifest or {"tenants": {}}, schema)


def refresh_tenants(new_rows: DataFrame, path: str, refreshed: DataFrame,
                    partition_cols=("Client", "Branch")) -> None:
    """Full refresh: for each tenant in ``refreshed`` the table afterwards holds
    exactly its rows in ``new_rows`` (possibly none); other tenants keep theirs.
    Tenants are a short list, as in the manifest; rows never reach the driver."""
    tenants = [tuple(r) for r in refreshed.select(*partition_cols).distinct().collect()]
    replace_tenants(new_rows, path, tenants, partition_cols)


def money_rename(df: DataFrame, names=MONEY_NAMES) -> DataFrame:
    """Give money columns their ``$`` suffix where the bare name is present and
    the suffixed one is not; absent names are ignored (exact, case-sensitive)."""
    cols = set(df.columns)
    mapping = {n: f"{n}$" for n in names if n in cols and f"{n}$" not in cols}
    return df.withColumnsRenamed(mapping) if mapping else df


def parquet_sink(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet dataset with ``df``."""
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset as stored."""
    return spark.read.parquet(path)


def branch_lookup(table: DataFrame, client: int, branch: int, columns,
                  client_col: str = "client", branch_col: str = "branch") -> DataFrame:
    """Chosen columns of one tenant's rows; the filter reaches the scan."""
    return table.where((F.col(client_col) == client) & (F.col(branch_col) == branch)).select(*columns)


def partitioned_view(df: DataFrame, path: str, client: int, branch: int, view: str,
                     partition_cols=("client", "branch")) -> DataFrame:
    """Write ``df`` partitioned by tenant, read back one tenant's partition and
    query it through a temporary view (partition values restored)."""
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    part = spark.read.parquet(path).where(
        (F.col(partition_cols[0]) == client) & (F.col(partition_cols[1]) == branch)
    )
    part.createOrReplaceTempView(view)
    return spark.sql(f"SELECT {', '.join(f'`{c}`' for c in df.columns)} FROM `{view}`")


def namespace(client: int, prefix: str = "client_") -> str:
    return f"{prefix}{client}"


def publish_tenant(df: DataFrame, client: int, root: str, report: str,
                   prefix: str = "client_", client_col: str = "client", branch_col: str = "branch") -> list[str]:
    """Publish one client's rows of a report into that client's own namespace.

    The namespace (a catalog database located under ``root``) is created if
    absent.  Afterwards it holds one table ``<report><branch code>`` for each
    branch with rows, and none for other branches.  Returns the table names.

    The rows are written once, whatever the number of branches, and each table is
    defined over its branch's folder.  Folders of earlier runs stay until they are
    cleaned up or the client is purged.
    """
    spark = df.sparkSession
    db = namespace(client, prefix)
    location = os.path.join(root, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    # Files lack the column they are divided by, so that is a copy.
    folder = f"{branch_col}_folder"
    run = f"{location}/{report}-{uuid.uuid4().hex}"
    mine = df.where(F.col(client_col) == client).withColumn(folder, F.col(branch_col))
    balanced(mine, [folder]).write.partitionBy(folder).parquet(run)
    branches = sorted(int(name.split("=")[1]) for name in _written(spark, run, [folder]))
    names = [f"{report}{b:02d}" for b in branches]
    for name in {*_published_tables(spark, db, report), *names}:
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    for b, name in zip(branches, names):
        spark.catalog.createTable(f"{db}.{name}", f"{run}/{folder}={b}", "parquet", df.schema)
    return [f"{db}.{name}" for name in names]


def _published_tables(spark: SparkSession, db: str, report: str) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables(db) if not t.isTemporary and t.name.startswith(report))


def read_namespace(spark: SparkSession, client: int, report: str, prefix: str = "client_") -> DataFrame | None:
    """Union of a client's published tables of one report, or None."""
    db = namespace(client, prefix)
    if not spark.catalog.databaseExists(db):
        return None
    tables = _published_tables(spark, db, report)
    if not tables:
        return None
    out = None
    for t in tables:
        part = spark.table(f"{db}.{t}")
        out = part if out is None else out.unionByName(part)
    return out


def purge_tenant(spark: SparkSession, client: int, table_path: str | None = None,
                 prefix: str = "client_", client_col: str = "client") -> None:
    """Remove one client's data, if present: its namespace is dropped with its
    tables, and the shared table no longer names its rows.  Other clients are
    untouched; purging twice equals purging once."""
    db = namespace(client, prefix)
    spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")
    if table_path and read_manifest(spark, table_path):
        update_manifest(spark, table_path, lambda manifest: manifest | {"tenants": {
            t: run for t, run in manifest["tenants"].items() if f"{client_col}={client}" not in t.split("/")}})
