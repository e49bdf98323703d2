"""Groups of linked ids: connected components by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.tables import stored


def _stars(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link the neighbours of every id to the least id around it: the larger ones
    only, or the smaller ones and the id itself."""
    if all_neighbours:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    near = links.join(least, "a")
    if all_neighbours:
        near = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return near.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b), component being the least
    id reachable.  Each round is written, so a lost executor repeats one round;
    the number of rounds grows with the logarithm of the longest chain."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
        links = stored(_stars(_stars(links, True), False), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
