"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

A document goes to the next virtual node clockwise from its place on the ring,
and on to the following one while that node's shard is full.  The ring is
divided into cells: counts by cell, a table of fixed size, settle how many
documents of each cell every shard takes, and each document finds its place by
its rank in the cell.  With no slack all shards end up full: their counts are
at most one apart.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.tables import stored

CELLS = 4096
VIRTUAL_NODES = 64


def ring(shards: int, nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes, clockwise.  A shard's nodes do not
    depend on how many other shards there are."""
    place = lambda shard, node: int.from_bytes(blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")
    placed = sorted((place(shard, node), shard) for shard in range(shards) for node in range(nodes))
    return [(position * cells >> 64, shard) for position, shard in placed]


def fill(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """How the documents of each cell are dealt, from counts by cell: rows (cell,
    begin, end, shard, slot), ranks begin..end going to ``shard`` from ``slot`` on.
    A shard takes its even share, and ``slack`` times as much again."""
    total, nodes = sum(counts.values()), ring(shards)
    room = [int((total // shards + (shard < total % shards)) * (1 + slack)) for shard in range(shards)]
    taken, rows, at = [0] * shards, [], 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        begin, node = 0, at
        while begin < counts[cell]:
            shard = nodes[node % len(nodes)][1]
            end = min(counts[cell], begin + room[shard] - taken[shard])
            if end > begin:
                rows.append((cell, begin, end, shard, taken[shard]))
                taken[shard] += end - begin
            begin, node = end, node + 1
    return rows


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """One row per document of (doc_id, text): doc_id, size (UTF-8 bytes and one),
    text_crc32, shard and slot, which counts from 0 without a gap in each shard.

    Each text is read once and only narrow rows are shuffled.  A null text is
    empty; repeated and null ids are documents like others.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    # Written once, so that the counts hold for the very rows that are dealt.
    placed = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                cell.alias("cell")), "places")
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    plan = docs.sparkSession.createDataFrame(fill(counts, shards, slack), "cell int, begin int, end int, shard int, first_slot long")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "text_crc32", "size")) - 1
    ranked = placed.withColumn("rank", rank)
    dealt = ranked.join(F.broadcast(plan), (ranked.cell == plan.cell) & (F.col("rank") >= plan.begin) & (F.col("rank") < plan.end))
    return dealt.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("begin")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Documents dealt to shards whose counts are at most one apart."""
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
