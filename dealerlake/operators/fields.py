"""Row-level operators shared by every report: split, stamp, project, filter.

All of them are narrow transformations (no shuffle) that Catalyst fuses into a
single whole-stage-codegen stage with the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, names) -> dict[str, Column]:
    """Positional fields of a pipe-separated line, by input name.

    Every pipe separates (no quoting); an empty field is ``''``, a field past
    the end of a short line is NULL, and extra fields are ignored.
    """
    parts = F.split(line, r"\|", -1)
    return {name: F.get(parts, i) for i, name in enumerate(names)}


def split_versions(line: Column, names, version: Column, versions) -> dict[str, Column]:
    """As ``split_fields``, for lines of several layout versions: ``versions``
    pairs each version with its own list of names.  A field that a line's
    version lacks is NULL."""
    parts = F.split(line, r"\|", -1)

    def place(name):
        at = F.lit(None).cast("int")
        for number, inputs in versions:
            if name in inputs:
                at = F.when(version == number, F.lit(inputs.index(name))).otherwise(at)
        return at

    return {name: F.get(parts, place(name)) for name in names}


def as_of_column(as_of) -> Column:
    """The load date as a literal date column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def header_filter(key: Column, token) -> Column:
    """True for data rows: the cleaned key is not the header token, '' or NULL."""
    token = token if isinstance(token, Column) else F.lit(token)
    return key.isNotNull() & (key != token) & (key != "")
