"""Session helpers: where jobs keep intermediate tables, and checked joins.

Nothing here configures the session: operators work in any session, with ANSI
mode on or off.  Intermediate tables go under the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
private temporary folder (as in tests and single-machine runs).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when its counted size is at most this many
# rows; beyond it the join shuffles both sides on the key.
BROADCAST_MAX_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """Folder for intermediate and output tables, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a private temporary
    folder is created and registered as the checkpoint folder.  On a cluster
    the setting is required, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="dealerlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """Deterministic folder for one job over one input, so that a rerun after a
    stop rewrites the same tables instead of leaving a second copy."""
    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "dealerlake", f"{job}-{digest}")


def new_folder(spark: SparkSession, job: str) -> str:
    """Folder that no other run uses, for tables that must hold one run's rows only."""
    return os.path.join(shared_root(spark), "dealerlake", f"{job}-{uuid.uuid4().hex}")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is cached and counted first; it is broadcast only when it
    holds at most ``max_rows`` rows, else both sides shuffle on the key.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
