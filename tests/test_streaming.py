"""Continuous intake equals batch intake for the same packages."""

import os
from collections import Counter

from dealerlake.plans.load import intake_packages
from dealerlake.session import read_table
from dealerlake.streaming.inbox import stream_intake


def test_stream_matches_batch(spark, small_dir, tmp_path):
    archives = read_table(spark, small_dir, "feed_archives")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for row in archives.collect():
        (inbox / row.package).write_bytes(bytes(row.content))
    query = stream_intake(spark, str(inbox), str(tmp_path / "staged"), str(tmp_path / "checkpoint"))
    query.awaitTermination(300)
    streamed = spark.read.parquet(str(tmp_path / "staged" / "batch=*" / "lines"))
    cols = ["package", "client", "branch", "member", "report", "canonical_name", "encoding", "line_no", "line"]
    batch = intake_packages(archives, str(tmp_path / "batch")).select(*cols)
    assert Counter(tuple(r) for r in streamed.select(*cols).collect()) == Counter(tuple(r) for r in batch.collect())
    quarantined = spark.read.parquet(str(tmp_path / "staged" / "batch=*" / "quarantine"))
    assert {r.package for r in quarantined.collect()} == {
        r.package for r in spark.read.parquet(str(tmp_path / "batch" / "quarantine")).collect()}
    assert os.listdir(tmp_path / "checkpoint")
