"""Type and width conformance of cleaned report rows.

The typed tables declare widths and numeric ranges that the cleaned values do
not always respect.  Instead of letting a database reject a whole batch, each
row is checked column by column; rows that fit go to the typed table and the
rest are kept aside with one reason per failing column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions import values as V
from dealerlake.sources.layouts import Layout, declared_width, spark_type_name

# Column of staged rows that lists the columns whose number was too large to parse.
TOO_LARGE = "too_large"

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def fits_type(c: Column, source_type: str, sql_type: str) -> Column:
    """True when a non-NULL value can be stored under ``sql_type``."""
    target = spark_type_name(sql_type)
    unsigned = "unsigned" in sql_type.lower()
    if target == "string":
        return F.lit(True)
    if source_type == "string":
        if target.startswith("decimal"):
            p, s = target[8:-1].split(",")
            return V.to_decimal(c, int(p), int(s)).isNotNull()
        if target == "date":
            return V.parse_date(c, "dd/MM/yyyy").isNotNull() | F.try_to_date(c).isNotNull()
        as_num = F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast(target))
    else:
        as_num = c.try_cast(target)
    ok = as_num.isNotNull()
    if unsigned:
        ok = ok & (as_num >= 0) & (as_num <= 65535)
    return ok


def reject_reasons(staged: DataFrame, layout: Layout) -> Column:
    """Array of ``<column>:width`` / ``<column>:type`` in output order."""
    types = dict(staged.dtypes)
    checks = []
    for name, _ in layout.outputs:
        declared = layout.output_type(name)
        c = F.col(f"`{name}`")
        width = declared_width(declared)
        if width is not None:
            bad = c.isNotNull() & (F.length(c.cast("string")) > width)
            checks.append(F.when(bad, F.lit(f"{name}:width")))
        else:
            bad = c.isNotNull() & ~fits_type(c, types[name], declared)
            if TOO_LARGE in types and spark_type_name(declared) != "date":
                bad = bad | (F.find_in_set(F.lit(name), F.col(TOO_LARGE)) > 0)
            checks.append(F.when(bad, F.lit(f"{name}:type")))
    # concat_ws skips the NULLs of passing checks; unlike array_compact (a
    # lambda filter without code generation) it keeps the projection inside
    # whole-stage code generation.  Reason codes never contain a comma.
    joined = F.concat_ws(",", *checks)
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def conform_types(staged: DataFrame, layout: Layout) -> DataFrame:
    """``staged`` plus ``reasons`` (array<string>) and ``good`` (boolean)."""
    return staged.withColumn("reasons", reject_reasons(staged, layout)).withColumn(
        "good", F.size("reasons") == 0
    )


def good_rows(conformed: DataFrame) -> DataFrame:
    """Rows of ``conformed`` that fit every declared type and width.

    A plain filter on ``good`` would be pushed below the cleaning projection
    and evaluate every cleaner a second time inside the filter.  A generator
    that yields one row for a good row and none otherwise keeps the check on
    top of the projection, so each cleaner runs once per row.
    """
    keep = F.explode(F.when(F.col("good"), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return conformed.select("*", keep.alias("_keep")).drop("_keep")


def truncate_to_width(staged: DataFrame, layout: Layout) -> DataFrame:
    """Text values cut to their declared width, for loads that keep over-wide
    rows instead of rejecting them."""
    cols = []
    for name, _ in layout.outputs:
        width = declared_width(layout.output_type(name))
        c = F.col(f"`{name}`")
        cols.append((F.substring(c, 1, width) if width is not None else c).alias(name))
    keep = [c for c in staged.columns if c not in {n for n, _ in layout.outputs}]
    return staged.select(*keep, *cols)
