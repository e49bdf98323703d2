"""Small helpers shared by the operators: intermediate tables and free names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.session import shared_root

# A side of a join with up to this number of rows is sent to every task; more are
# joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def new_folder(spark, name: str) -> str:
    """Path of a folder no other run uses, below ``spark.checkpoint.dir``."""
    return f"{shared_root(spark)}/dealerlake-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, so what follows neither repeats the work nor loses it
    with an executor.  The tables stay until the folder is cleaned.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(df: DataFrame) -> DataFrame:
    """``df``, marked to be sent to every task if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def free_prefix(df: DataFrame, prefix: str) -> str:
    """``prefix``, lengthened until no column of ``df`` starts with it (case
    ignored), so that columns made under it clash with none."""
    while any(c.lower().startswith(prefix.lower()) for c in df.columns):
        prefix = f"_{prefix}"
    return prefix
