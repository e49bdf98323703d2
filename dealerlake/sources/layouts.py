"""Report layouts: the CSV files that give each report's input field order and
its output column names and SQL types.

A layout CSV holds two independent lists side by side: the input names (column
2, read by position) and the output names with their types (columns 4-6).  The
counter columns may be blank and are never used for ordering.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DateType, DecimalType, IntegerType, StringType

_CELLS = "c0 STRING, c1 STRING, c2 STRING, c3 STRING, c4 STRING, c5 STRING"

# Declared types that the typed tables store differently from the layout.
TYPE_OVERRIDES = {("refinv", "Precio4$"): "decimal(18,4)"}


def _layout_cells(layout_files: DataFrame) -> DataFrame:
    """One row per non-header CSV line: report, version, line index, cells."""
    parts = F.regexp_extract("file_name", r"^(.*?)([0-9]{2})\.[cC][sS][vV]$", 1)
    version = F.regexp_extract("file_name", r"^(.*?)([0-9]{2})\.[cC][sS][vV]$", 2)
    lines = layout_files.select(
        F.lower(parts).alias("report"),
        version.alias("version"),
        F.posexplode(F.split("content", r"\r?\n")).alias("line_idx", "text"),
    ).where((F.col("line_idx") > 0) & (F.trim("text") != ""))
    cells = F.from_csv(F.col("text"), _CELLS, {"nullValue": "\u0000", "emptyValue": ""})
    return lines.select("report", "version", "line_idx", cells.alias("c")).select(
        "report", "version", "line_idx", "c.*"
    )


def _blank(c):
    return F.coalesce(F.trim(c), F.lit("")) == ""


def _strip_ticks(c):
    return F.regexp_replace(F.trim(c), r"^`+|`+$", "")


def layout_catalog(layout_files: DataFrame, with_placeholder: bool = False) -> DataFrame:
    """Ordered input and output lists of every layout.

    Columns: report, version, side (``input``/``output``), position (0-based
    among the non-blank cells of that list), name (backticks removed, ``$``
    kept), sql_type (outputs only); optionally the bind placeholder cell.
    """
    cells = _layout_cells(layout_files)
    inputs = cells.where(~_blank(F.col("c1"))).select(
        "report", "version", F.lit("input").alias("side"), "line_idx",
        _strip_ticks(F.col("c1")).alias("name"), F.lit(None).cast("string").alias("sql_type"),
        F.lit(None).cast("string").alias("placeholder"),
    )
    outputs = cells.where(~_blank(F.col("c3"))).select(
        "report", "version", F.lit("output").alias("side"), "line_idx",
        _strip_ticks(F.col("c3")).alias("name"), F.trim("c5").alias("sql_type"),
        F.col("c4").alias("placeholder"),
    )
    w = Window.partitionBy("report", "version", "side").orderBy("line_idx")
    out = inputs.unionByName(outputs).withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    cols = ["report", "version", "side", "position", "name", "sql_type"]
    return out.select(*cols, "placeholder") if with_placeholder else out.select(*cols)


def layout_column_list(layout_files: DataFrame) -> DataFrame:
    """Comma-joined output names and bind placeholders per layout, by position."""
    outs = layout_catalog(layout_files, with_placeholder=True).where(F.col("side") == "output")
    ordered = F.array_sort(F.collect_list(F.struct("position", "name", "placeholder")))
    return (
        outs.groupBy("report", "version")
        .agg(ordered.alias("_o"), F.count("*").cast("int").alias("n"))
        .select(
            "report", "version",
            F.array_join(F.transform("_o", lambda x: x["name"]), ",").alias("columns"),
            F.array_join(F.transform("_o", lambda x: F.coalesce(x["placeholder"], F.lit(""))), ",").alias("placeholders"),
            "n",
        )
    )


_DECIMAL = re.compile(r"^decimal\((\d+),(\d+)\)$")
_WIDTH = re.compile(r"^(?:var)?char\((\d+)\)$")


def spark_type_name(sql_type: str) -> str:
    """Spark type (as a DDL name) for a declared SQL type."""
    t = sql_type.strip().lower()
    if t.startswith("smallint") or t.startswith("int"):
        return "int"
    if t.startswith("tinyint"):
        return "tinyint"
    m = _DECIMAL.match(t.replace(" ", ""))
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    if _WIDTH.match(t):
        return "string"
    if t == "date":
        return "date"
    raise ValueError(f"unknown SQL type {sql_type!r}")


def spark_type(sql_type: str) -> DataType:
    name = spark_type_name(sql_type)
    if name == "int":
        return IntegerType()
    if name == "tinyint":
        return ByteType()
    if name == "string":
        return StringType()
    if name == "date":
        return DateType()
    p, s = _DECIMAL.match(name).groups()
    return DecimalType(int(p), int(s))


def declared_width(sql_type: str) -> int | None:
    m = _WIDTH.match(sql_type.strip().lower())
    return int(m.group(1)) if m else None


def report_table_columns(layout_files: DataFrame) -> DataFrame:
    """Typed schema of each report table: report, position, name, spark_type,
    width (for text types), nullable (always true: tables have no keys)."""
    outs = layout_catalog(layout_files).where(F.col("side") == "output")
    t = F.lower(F.regexp_replace("sql_type", r"\s+", ""))
    override = F.lit(None).cast("string")
    for (rep, col), typ in TYPE_OVERRIDES.items():
        override = F.when((F.col("report") == rep) & (F.col("name") == col), F.lit(typ)).otherwise(override)
    mapped = (
        F.when(t.startswith("smallint") | t.startswith("int"), F.lit("int"))
        .when(t.startswith("tinyint"), F.lit("tinyint"))
        .when(t.startswith("decimal"), t)
        .when(t.rlike(r"^(var)?char\("), F.lit("string"))
        .when(t == "date", F.lit("date"))
    )
    width = F.when(t.rlike(r"^(var)?char\(") & override.isNull(),
                   F.regexp_extract(t, r"\((\d+)\)", 1).cast("int"))
    return outs.select(
        "report", "position", "name",
        F.coalesce(override, mapped).alias("spark_type"),
        width.alias("width"),
        F.lit(True).alias("nullable"),
    )


@dataclass(frozen=True)
class Layout:
    """Input and output lists of one report, as plain Python for planning.

    ``inputs`` and ``outputs`` are those of the highest version; ``versions``
    pairs every version with its input list.
    """

    report: str
    version: str
    inputs: tuple[str, ...]
    outputs: tuple[tuple[str, str], ...]  # (name, declared sql type)
    versions: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def output_type(self, name: str) -> str:
        return TYPE_OVERRIDES.get((self.report, name), dict(self.outputs)[name])


_LAYOUT_CACHE: dict[tuple, dict[str, "Layout"]] = {}


def load_layouts(layout_files: DataFrame) -> dict[str, Layout]:
    """Read every layout once into planning objects.

    The files are configuration (a few small ones a report), so they are brought
    to the driver to shape the report plans; feed data never is.  Files with the
    same content are parsed once a run.
    """
    files = tuple(sorted(tuple(r) for r in layout_files.select("file_name", "content").collect()))
    if files not in _LAYOUT_CACHE:
        _LAYOUT_CACHE[files] = _collect_layouts(layout_files)
    return _LAYOUT_CACHE[files]


def _collect_layouts(layout_files: DataFrame) -> dict[str, Layout]:
    rows = layout_catalog(layout_files).collect()
    by_report: dict[str, dict[str, dict[str, list]]] = {}
    for r in sorted(rows, key=lambda r: r.position):
        sides = by_report.setdefault(r.report, {}).setdefault(r.version, {"input": [], "output": []})
        sides[r.side].append(r)
    layouts = {}
    for report, versions in by_report.items():
        inputs = {version: tuple(r.name for r in versions[version]["input"]) for version in sorted(versions)}
        highest = max(versions)
        layouts[report] = Layout(report, highest, inputs[highest],
                                 tuple((r.name, r.sql_type) for r in versions[highest]["output"]), tuple(inputs.items()))
    return layouts


def read_version(layouts: dict[str, Layout], report: Column, version: Column) -> Column:
    """Layout version to read a report's feed by: the given one, or the highest
    if it is NULL or the report has no such layout."""
    choice = F.lit(None).cast("string")
    for name, layout in layouts.items():
        known = F.when(version.isin([v for v, _ in layout.versions]), version).otherwise(F.lit(layout.version))
        choice = F.when(report == name, known).otherwise(choice)
    return choice
