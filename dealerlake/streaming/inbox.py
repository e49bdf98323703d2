"""Continuous intake: stage packages as they land in an inbox folder.

A file stream over the inbox yields new ZIP packages; each micro-batch is
staged exactly like the batch intake, into a folder of its own named by the
batch id.  A micro-batch that is retried after a failure overwrites its own
folder, so the staged lines stay exactly-once; the stream's progress lives in
the checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealerlake.plans.load import intake_packages


# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def inbox_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Streaming DataFrame of packages: package (file name), received_at
    (file modification time) and content."""
    files = (spark.readStream.format("binaryFile")
             .schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", "*.[zZ][iI][pP]")
             .load(inbox))
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("package"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def stream_intake(spark: SparkSession, inbox: str, staging: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start staging packages from ``inbox`` into ``<staging>/batch=<id>/``.

    With ``available_now`` the stream processes what is in the inbox and
    stops; otherwise it keeps watching the folder.
    """
    def stage(batch: DataFrame, batch_id: int) -> None:
        intake_packages(batch, os.path.join(staging, f"batch={batch_id}"))

    writer = inbox_stream(spark, inbox).writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
