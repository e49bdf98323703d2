"""Removal of passages that an earlier document, or the same one, already has.

A window is twenty consecutive words.  Its anchor, the least eight-word hash
inside, is the same wherever the window occurs, so a count of anchors never
falls short of the count of windows.  Each partition counts its anchors in a
count-min sketch; the merged sketch tells which windows may occur again, and
only those are grouped exactly.

The sketch grows with the corpus up to ``MAX_CELLS``, which bounds what a task
holds.  Beyond that it lets more windows through to the exact step, never fewer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.words import Words, mix, split_words, text_slices, window_hashes

WINDOW = 20
GRAM = 8

# Rows of the sketch, and the bounds on the cells of a row.  A cell counts to two.
DEPTH = 2
MIN_CELLS, MAX_CELLS = 1 << 20, 1 << 29
SLICE_CELLS = 1 << 19
# Text bytes for each anchor, about; and cells for each anchor.
ANCHOR_BYTES, ANCHOR_CELLS = 40, 8

SKETCH = "slice int, once binary, twice binary"


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the position of each one's anchor (the first, in a
    tie) and the hashes by position."""
    document = words.documents()
    count = max(0, len(document) - WINDOW + 1)
    starts = np.flatnonzero(document[:count] == document[len(document) - count:])
    grams = window_hashes(words.hashes, GRAM)
    if not len(starts):
        return starts, starts, grams
    # Least of 2, 4 and 8 neighbours, then of two such runs that overlap.
    best = np.arange(len(grams))
    less = lambda a, b: np.where(grams[b] < grams[a], b, a)
    for step in (1, 2, 4):
        best = np.append(less(best[:-step], best[step:]), best[-step:])
    return starts, less(best[starts], best[starts + WINDOW - GRAM - 7]), grams


def cells_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Cell of each hash in every row of the sketch, numbered through."""
    return np.stack([(mix(hashes + np.uint64(row + 1)) % np.uint64(cells)).astype(np.int64) + row * cells for row in range(DEPTH)])


def count_anchors(cells: int):
    """Task function: the sketch of one partition, in slices; bits tell the cells
    met once or more, and those met twice or more."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(DEPTH * cells // 8, np.uint8), np.zeros(DEPTH * cells // 8, np.uint8)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                _, best, grams = anchors(split_words(texts))
                for row in cells_of(grams[np.unique(best)], cells):
                    row.sort()
                    again = row[1:][row[1:] == row[:-1]]
                    row = np.unique(row)
                    bit = np.uint8(1) << (row & 7).astype(np.uint8)
                    seen = row[(once[row >> 3] & bit) > 0]
                    np.bitwise_or.at(once, row >> 3, bit)
                    again = np.concatenate((again, seen))
                    np.bitwise_or.at(twice, again >> 3, np.uint8(1) << (again & 7).astype(np.uint8))
        size = SLICE_CELLS // 8
        for number in range(DEPTH * cells // SLICE_CELLS):
            part = [x[number * size:(number + 1) * size] for x in (once, twice)]
            if part[0].any():
                yield _slice(number, *part)

    return sketch


def _slice(number: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    pack = lambda bits: pa.array([pa.compress(bits.tobytes(), "zstd", asbytes=True)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pack(once), pack(twice)], ["slice", "once", "twice"])


def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum slices, sorted by number, one at a time."""
    unpack = lambda value: np.frombuffer(pa.decompress(value.as_buffer(), SLICE_CELLS // 8, "zstd"), np.uint8)
    number, once, twice = None, None, None
    for batch in batches:
        for k, a, b in zip(batch.column("slice").to_pylist(), batch.column("once"), batch.column("twice")):
            a, b = unpack(a), unpack(b)
            if k == number:
                once, twice = once | a, twice | b | (once & a)
                continue
            if number is not None:
                yield _slice(number, once, twice)
            number, once, twice = k, a, b
    if number is not None:
        yield _slice(number, once, twice)


def repeated_cells(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Cells in a row of the merged sketch, and a bit for each cell of all rows
    that was met at least twice: at most DEPTH * MAX_CELLS bits."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(MAX_CELLS, max(MIN_CELLS, 1 << math.ceil(math.log2(1 + size * ANCHOR_CELLS / ANCHOR_BYTES))))
    parts = docs.select("text").mapInArrow(count_anchors(cells), SKETCH)
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge_slices, SKETCH)
    bits = np.zeros(DEPTH * cells // 8, np.uint8)
    for row in merged.select("slice", "twice").toLocalIterator():
        at = row["slice"] * SLICE_CELLS // 8
        bits[at:at + SLICE_CELLS // 8] = np.frombuffer(pa.decompress(row["twice"], SLICE_CELLS // 8, "zstd", asbytes=True), np.uint8)
    return cells, bits


def maybe_repeated(words: Words, cells: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that the sketch estimates at two or more."""
    starts, best, grams = anchors(words)
    places, where = np.unique(best, return_inverse=True)
    often = np.ones(len(places), bool)
    for row in cells_of(grams[places], cells):
        often &= (bits[row >> 3] >> (row & 7).astype(np.uint8) & 1) > 0
    starts = starts[often[where]]
    return starts, window_hashes(words.hashes, WINDOW)[starts]


def candidate_windows(cells: int, bits: np.ndarray):
    """Task function: (window, owner) once for each document and window."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, at = np.asarray(batch.column("owner")), 0
            for texts in text_slices(batch.column("text")):
                words = split_words(texts)
                starts, hashes = maybe_repeated(words, cells, bits)
                found = np.unique(np.stack((words.documents()[starts].astype(np.uint64), hashes)), axis=1) if len(starts) else np.zeros((2, 0), np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(found[1].view(np.int64)), pa.array(owners[at + found[0].astype(np.int64)])],
                                                 ["window", "owner"])
                at += len(texts)

    return windows


def remove_repeats(cells: int, bits: np.ndarray):
    """Task function: texts without the words of repeated windows, given for each
    document the windows that occur in it first (``own``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                words = split_words(texts)
                document = words.documents()
                starts, hashes = maybe_repeated(words, cells, bits)
                own = batch.column("own").slice(at, len(texts))
                owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.asarray(own.value_lengths().fill_null(0)).astype(np.int64))
                own = np.asarray(own.flatten()).view(np.uint64) ^ mix(owner + np.uint64(1))
                keys = hashes ^ mix(document[starts].astype(np.uint64) + np.uint64(1))
                first = np.zeros(len(keys), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                later = starts[~(first & np.isin(keys, own))]
                cover = np.zeros(len(document) + 1, np.int64)
                cover[later] += 1
                cover[later + WINDOW] -= 1
                kept = np.cumsum(cover[:-1]) == 0
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(texts)), pa.array(np.diff(words.first)),
                    pa.array(np.bincount(document[~kept], minlength=len(texts))), join_words(words, kept)],
                    ["doc_id", "n_words", "n_removed", "text"])
                at += len(texts)

    return cut


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    document, begin, end = words.documents()[kept], words.begin[kept], words.end[kept]
    # A word takes the character after it along, as a space, unless it is the last.
    last = np.append(document[1:] != document[:-1], True)[:len(document)]
    edges = np.zeros(len(words.data) + 2, np.int8)
    edges[begin] += 1
    edges[end + ~last] -= 1
    data = words.data.copy()
    data[end[~last]] = 0x20
    lengths = np.bincount(document, end - begin + ~last, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    joined = data[np.cumsum(edges[:-2], dtype=np.int8) > 0]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).cast(pa.string())


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document of (doc_id, text): doc_id, n_words, n_removed and the
    text left, its words joined by one space.

    A word goes when any window around it also starts earlier: in a document
    with a smaller doc_id, or before in its own.  Rows that share a doc_id do not
    take from each other; a null doc_id comes last; a null text has no words.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    cells, bits = repeated_cells(docs)
    windows = docs.select("owner", "text").mapInArrow(candidate_windows(cells, bits), "window long, owner long")
    first = windows.groupBy("window").agg(F.min("owner").alias("owner"))
    own = first.groupBy("owner").agg(F.collect_list("window").alias("own"))
    joined = docs.join(own, "owner", "left").select("doc_id", "text", "own")
    return joined.mapInArrow(remove_repeats(cells, bits), "doc_id long, n_words long, n_removed long, text string")


def passage_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its words, those removed, and the SHA-256 of the text left."""
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
