"""Benchmark decontamination by winnowed fingerprints.

Of every window of consecutive five-word hashes only the least is kept, so any
stretch of ten words shared by a document and a benchmark item gives both the
same fingerprint.  Documents are met with the fingerprints where they lie: the
benchmark, a stated query set, is sent to the tasks in blocks of bounded size,
and only where a fingerprint agrees are the surrounding words compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.tables import stored
from dealerlake.llm.words import LETTERS_DIGITS, Words, split_words, text_slices, window_hashes

# Shared words that make a hit; items with fewer words match as a whole.
SPAN = 10
# Words in a fingerprint.  A span holds SPAN - GRAM + 1 of them.
GRAM = 5
# Bytes of benchmark text sent to the tasks at a time.
BLOCK_BYTES = 8_000_000

HITS = "struct<n_words: bigint, hits: array<int>, items: array<string>>"


def fingerprints(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the winnowed fingerprints of every text: the
    least ``gram``-word hash (the first, in a tie) of each ``span`` of words."""
    grams, width = window_hashes(words.hashes, gram), span - gram + 1
    starts = spans(words, span)
    if not len(starts):
        return starts, grams[:0]
    best = starts.copy()
    for step in range(1, width):
        other = starts + step
        best = np.where(grams[other] < grams[best], other, best)
    best = np.unique(best)
    return best, grams[best]


def spans(words: Words, size: int) -> np.ndarray:
    """First words of all runs of ``size`` words within one text."""
    document = words.documents()
    if len(document) < size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(document[:len(document) - size + 1] == document[size - 1:])


@dataclass
class Index:
    """Benchmark spans of one length: their fingerprints, and for each distinct
    span (by hash) the items that hold it, from first[i] to first[i + 1]."""

    span: int
    gram: int
    prints: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    items: np.ndarray


def build_indexes(texts: pa.Array) -> list[Index]:
    """An index of the items with ``SPAN`` words or more, and one for each length
    of shorter items, which count only as a whole."""
    words = split_words(texts, LETTERS_DIGITS, lower=True)
    length = np.minimum(np.diff(words.first), SPAN)
    indexes = []
    for span in np.unique(length[length > 0]).tolist():
        gram = min(GRAM, span)
        chosen = split_words(pa.array(t if n == span else None for t, n in zip(texts.to_pylist(), length)), LETTERS_DIGITS, lower=True)
        starts = spans(chosen, span)
        pairs = np.unique(np.stack((window_hashes(chosen.hashes, span)[starts], chosen.documents()[starts].astype(np.uint64))), axis=1)
        hashes, first = np.unique(pairs[0], return_index=True)
        indexes.append(Index(span, gram, np.unique(fingerprints(chosen, span, gram)[1]), hashes,
                             np.append(first, pairs.shape[1]), pairs[1].astype(np.int64)))
    return indexes


def match(words: Words, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """First word and number in the index of every benchmark span in the texts."""
    at, values = fingerprints(words, index.span, index.gram)
    at = at[np.isin(values, index.prints)]
    # Extend: every span that holds the fingerprint may be the shared one.
    reach = index.span - index.gram + 1
    starts = np.unique((at[:, None] - np.arange(reach)).ravel())
    document = words.documents()
    starts = starts[(starts >= 0) & (starts + index.span <= len(document))]
    starts = starts[document[starts] == document[starts + index.span - 1]]
    if not len(starts):
        return starts, starts
    hashes = window_hashes(words.hashes, index.span)[starts]
    place = np.minimum(np.searchsorted(index.hashes, hashes), len(index.hashes) - 1)
    same = index.hashes[place] == hashes
    return starts[same], place[same]


def find_hits(texts: pa.Array, indexes: list[Index], ids: pa.Array) -> pa.Array:
    """For every text its number of words, the positions of words inside benchmark
    spans, and the ids of the items these spans come from."""
    words = split_words(texts, LETTERS_DIGITS, lower=True)
    document = words.documents()
    hit, found = np.zeros(len(document) + 1, np.int64), [np.zeros((2, 0), np.int64)]
    for index in indexes:
        starts, place = match(words, index)
        np.add.at(hit, starts, 1)
        np.add.at(hit, starts + index.span, -1)
        held = np.unique(np.stack((document[starts], place)), axis=1) if len(starts) else np.zeros((2, 0), np.int64)
        count = index.first[held[1] + 1] - index.first[held[1]]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        found.append(np.stack((np.repeat(held[0], count), index.items[np.repeat(index.first[held[1]], count) + offset])))
    position = np.flatnonzero(np.cumsum(hit[:-1]))
    found = np.unique(np.concatenate(found, axis=1), axis=1)
    rows = np.arange(len(texts) + 1)
    lists = lambda owner, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, rows), pa.int32()), values)
    return pa.StructArray.from_arrays([
        pa.array(np.diff(words.first), pa.int64()),
        lists(document[position], pa.array(position - words.first[document[position]], pa.int32())),
        lists(found[0], ids.take(pa.array(found[1]))),
    ], ["n_words", "hits", "items"])


def block_count(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    return 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Items (item_id as text, text) in blocks of about ``block_bytes``; a block is
    what the driver and a task hold at a time, however large the benchmark."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    count = block_count(benchmark, block_bytes)
    for block in range(count):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()


def hits_column(text: Column, items: pa.Table) -> Column:
    """Struct column of ``find_hits`` for one block of benchmark items."""
    ids = items["item_id"].combine_chunks()
    texts = items["text"].combine_chunks()
    ids, texts = (x if isinstance(x, pa.Array) else pa.concat_arrays(x.chunks) for x in (ids, texts))
    indexes = build_indexes(texts)

    @F.arrow_udf(HITS)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [find_hits(part, indexes, ids) for part in text_slices(batch)]
            yield pa.concat_arrays(parts) if parts else find_hits(batch, indexes, ids)

    return hits(text)


def contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of (doc_id, text): doc_id, n_words, hits (positions of
    the words inside benchmark spans) and items (distinct ids of the items they come
    from).

    A null text has no words; an item without words matches nothing; repeated rows
    of documents stay, those of items count once.  Beyond one block the documents
    are written once with a row number, by which the blocks' findings meet.
    """
    if block_count(benchmark, block_bytes) == 1:
        items, = benchmark_blocks(benchmark, block_bytes)
        found = docs.select("doc_id", hits_column(F.col("text"), items).alias("found"))
        return found.select("doc_id", "found.n_words", "found.hits", F.array_distinct("found.items").alias("items"))
    docs = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "documents")
    blocks = [docs.select("row", "doc_id", hits_column(F.col("text"), items).alias("found")) for items in benchmark_blocks(benchmark, block_bytes)]
    return reduce(DataFrame.unionAll, blocks).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("found.n_words").alias("n_words"),
        *[F.array_distinct(F.flatten(F.collect_list(f"found.{c}"))).alias(c) for c in ("hits", "items")]).drop("row")


def document_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: numbers of words, hit words and matching items, and
    SHA-256 of the sorted, comma-joined item ids."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no span with the benchmark, columns unchanged."""
    for items in benchmark_blocks(benchmark):
        docs = docs.where(F.size(hits_column(F.col("text"), items)["hits"]) == 0)
    return docs
