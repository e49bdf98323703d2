"""Word hashes of whole Arrow batches, computed on the text bytes with numpy.

A batch's texts lie in one byte buffer, so words of all its documents are found
and hashed together, without a Python object per word.  Hashes depend on the
bytes of a word alone: every task, process and machine gets the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at a time: bounds the temporary arrays however long a text is.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2^64


@dataclass
class Words:
    """Words of a batch in text order: ``hashes``, byte ranges ``begin``/``end``
    in ``data``, and ``first``: document d has the words first[d]..first[d+1]."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def documents(self) -> np.ndarray:
        """Number of the document that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_class(text_bytes: bytes, invert: bool = False) -> np.ndarray:
    """Lookup table over byte values: True for the given bytes (or all others)."""
    table = np.zeros(256, bool)
    table[list(text_bytes)] = True
    return ~table if invert else table


# A word is a run of anything but space, tab, line feed, vertical tab, form feed
# and carriage return.
NOT_SPACE = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d", invert=True)
# A word is a run of ASCII letters, digits and non-ASCII characters.
LETTERS_DIGITS = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and the n + 1 offsets that divide
    them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(offsets) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False, seed: int = 0) -> Words:
    """Find and hash the words of every text; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_buffer(texts)
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER + np.uint64(seed))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    powers = inverses = np.ones(1, np.uint64)
    begin, end, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = _cut(data, offsets, word_bytes, at, at + CHUNK_BYTES)
        part = data[at:stop]
        if len(powers) < len(part):
            powers, inverses = (_powers(step, len(part)) for step in (_STEP, pow(_STEP, -1, 1 << 64)))
        inside = word_bytes[part]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop)] - at
        before = np.concatenate(([False], inside[:-1]))
        before[edges] = False
        after = np.concatenate((inside[1:], [False]))
        after[edges - 1] = False
        first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        total = np.cumsum(values[part] * powers[:len(part)])
        lead = np.where(first > 0, total[first - 1], np.uint64(0))
        hashes.append((total[last] - lead) * inverses[first])
        begin.append(first + at)
        end.append(last + 1 + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begin, end, hashes = join(begin, np.int64), join(end, np.int64), join(hashes, np.uint64)
    return Words(data, begin, end, mix(hashes + (end - begin).astype(np.uint64) * _MULTIPLIER),
                 np.searchsorted(begin, offsets))


def _powers(step: int, count: int) -> np.ndarray:
    factors = np.full(count, step, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _cut(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, at: int, goal: int) -> int:
    """Where a chunk from ``at`` may end without dividing a word: the last such
    place up to ``goal``, or the first one after it."""
    if goal >= len(data):
        return len(data)
    edge = offsets[np.searchsorted(offsets, goal, "right") - 1]
    for width in (256, goal - at):
        gaps = np.flatnonzero(~word_bytes[data[goal - width:goal]])
        best = max(edge, goal - width + gaps[-1] + 1 if len(gaps) else 0)
        if best > max(at, goal - width):
            return int(best)
    edge = int(offsets[np.searchsorted(offsets, goal, "right")])
    for left in range(goal, edge, CHUNK_BYTES):
        gaps = np.flatnonzero(~word_bytes[data[left:min(edge, left + CHUNK_BYTES)]])
        if len(gaps):
            return int(left + gaps[0] + 1)
    return edge


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes (n - width + 1 of
    them), built by joining runs of half the width."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    if width == 1:
        return mix(hashes + np.uint64(1))
    half = window_hashes(hashes, width // 2)
    count = len(hashes) - width + 1
    joined = half[:count] * _MULTIPLIER + (half[width // 2:][:count] ^ np.uint64(width))
    if width % 2:
        joined = joined * _MULTIPLIER + hashes[width - 1:]
    return mix(joined)


def text_slices(texts: pa.Array, size: int = 4 << 20) -> list[pa.Array]:
    """The batch in runs of whole texts of about ``size`` bytes, which bounds what
    is held for them at a time."""
    _, offsets = text_buffer(texts)
    slices, at = [], 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        slices.append(texts[at:stop])
        at = stop
    return slices
