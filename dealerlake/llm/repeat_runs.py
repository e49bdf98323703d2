"""Periodic runs in texts: stretches of words that repeat with a period, as loops
of a text generator or copied list items leave them.

Texts are compressed by a grammar (Re-Pair): the commonest pairs of neighbours
become one symbol until no pair occurs twice, and what is left is joined pair by
pair.  A run crosses the seam of the smallest symbol that holds it.  So only the
runs over each symbol's own seam are looked for, once however often the symbol
occurs, and then stand wherever it does; parts of longer runs merge into these.

A run's words all lie in repeated six-word windows.  Words outside of them are
put aside first, most of them in plain prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.substrings import join_words
from dealerlake.llm.words import mix, split_words, text_slices, window_hashes

# A run has at least this many words, and holds its period at least twice.
MIN_LENGTH = 12
# Every run repeats a window of this many words one period later.
GRAM = MIN_LENGTH // 2
# Places compared at a time.
CHUNK = 1 << 18

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


def ragged(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: the number of the run, and the place in it, of
    every element."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - (np.cumsum(count) - count)[owner]


def repetitive(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that may be in a run, and the stretch each is in: they
    lie in windows that occur again in their stretch, and no stretch is too short."""
    grams = window_hashes(hashes, GRAM)
    at, stretch = np.arange(len(hashes)), document.astype(np.int64)
    while len(at) >= MIN_LENGTH:
        starts = np.flatnonzero(stretch[:len(at) - GRAM + 1] == stretch[GRAM - 1:])
        _, which, count = np.unique(grams[at[starts]] ^ mix(stretch[starts].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
        starts = starts[count[which] > 1]
        cover = np.zeros(len(at) + 1, np.int64)
        cover[starts] += 1
        cover[starts + GRAM] -= 1
        kept = np.cumsum(cover[:-1]) > 0
        new = np.ones(len(at), bool)
        new[1:] = ~kept[:-1] | (stretch[1:] != stretch[:-1])
        stretch = np.cumsum(new & kept)
        kept &= np.bincount(stretch[kept], minlength=stretch[-1] + 1)[stretch] >= MIN_LENGTH
        if kept.all():
            return at, stretch
        at, stretch = at[kept], stretch[kept]
    return at[:0], stretch[:0]


def grammar(words: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Re-Pair over all stretches at once, in rounds.  Returns a column (symbol,
    start, seam, end) for every place where a symbol of ``MIN_LENGTH`` words or more
    stands."""
    symbol, start = words, np.arange(len(words))
    end, symbols = start + 1, int(words.max(initial=-1)) + 1
    placed, common = [np.zeros((4, 0), np.int64)], True
    while True:
        near = np.flatnonzero(stretch[1:] == stretch[:-1])
        if not len(near):
            return np.concatenate(placed, axis=1)
        if common:
            pairs, first, which, count = np.unique(symbol[near] * symbols + symbol[near + 1], return_index=True, return_inverse=True, return_counts=True)
            # The commonest pair goes first; of equally common ones the shortest,
            # which keeps the grammar flat.
            length = (end[near + 1] - start[near])[first]
            order = np.lexsort((mix(pairs.astype(np.uint64)), -length, count))
            rank = np.empty(len(pairs), np.int64)
            rank[order] = np.arange(len(pairs))
            rank[count < 2] = -1
            common = bool((count > 1).any())
        if common:
            # A pair is joined where it goes before both neighbours, in ``aaaa`` every other one.
            ranks = np.full(len(symbol) + 1, -2)
            ranks[near + 1] = rank[which]
            new = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
            last = np.append(new[1:], len(ranks)) - 1
            best = (ranks[new] >= 0) & (ranks[new - 1] < ranks[new]) & (np.append(ranks, -2)[last + 1] < ranks[new])
            run, place = ragged((last - new + 1)[best])
            chosen = (new[best][run] + place)[place % 2 == 0] - 1
            _, name = np.unique(ranks[chosen + 1], return_inverse=True)
        else:
            # No pair occurs twice: neighbours are joined two by two.
            first = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
            _, place = ragged(np.diff(np.append(first, len(stretch))))
            chosen = near[place[near] % 2 == 0]
            name = np.arange(len(chosen))
        column = np.stack((name + symbols, start[chosen], start[chosen + 1], end[chosen + 1]))
        placed.append(column[:, column[3] - column[1] >= MIN_LENGTH])
        symbol, end = symbol.copy(), end.copy()
        symbol[chosen], end[chosen] = name + symbols, end[chosen + 1]
        symbols += int(name.max()) + 1
        symbol, start, end, stretch = (np.delete(x, chosen + 1) for x in (symbol, start, end, stretch))


class Texts:
    """Tells how far two places of a word sequence agree, by prefix hashes modulo two
    primes."""

    PRIMES = (2_147_483_629, 2_147_483_587)

    def __init__(self, words: np.ndarray):
        self.words, self.sums, self.powers = words, [], []
        for prime in self.PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * (int(powers[-1]) * 1_000_003 % prime) % prime))
            values = (mix(words.astype(np.uint64) + np.uint64(prime)) % np.uint64(prime)).astype(np.int64)
            self.sums.append(np.concatenate(([0], np.cumsum(values * powers[:len(words)] % prime) % prime)))
            self.powers.append(powers)

    def same(self, a: np.ndarray, gap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` on equal those ``gap`` later."""
        equal = np.ones(len(a), bool)
        for prime, sums, powers in zip(self.PRIMES, self.sums, self.powers):
            equal &= ((sums[a + size] - sums[a]) % prime * powers[gap] - (sums[a + gap + size] - sums[a + gap])) % prime == 0
        return equal

    def extent(self, a: np.ndarray, gap: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``a`` on (or before ``a``) equal those ``gap`` later, up
        to ``most``."""
        size = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            open_ = np.flatnonzero(size + step <= most)
            begin = a[open_] + size[open_] if forward else a[open_] - size[open_] - step
            size[open_[self.same(begin, gap[open_], np.full(len(open_), step))]] += step
        return size


def seam_runs(words: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Columns (number of the symbol, start, end, period) of the runs over the seam of
    each symbol, given by a column (symbol, start, seam, end), as far as it reaches."""
    _, begin, seam, end = symbols
    size, texts, grams = len(words), Texts(words), window_hashes(words.astype(np.uint64), GRAM)
    # One period before or after the last word left of the seam stands the same word.
    order = np.argsort(words, kind="stable")
    keys, word = words[order] * size + order, words[seam - 1] * size
    low, high = np.searchsorted(keys, word + begin), np.searchsorted(keys, word + end)
    total = np.concatenate(([0], np.cumsum(high - low)))
    found = [np.zeros((4, 0), np.int64)]
    for at in range(0, int(total[-1]), CHUNK):
        place = np.arange(at, min(at + CHUNK, total[-1]))
        which = np.searchsorted(total, place, "right") - 1
        other = order[low[which] + place - total[which]]
        left, period = np.minimum(other, seam[which] - 1), np.abs(other - seam[which] + 1)
        fits = (period > 0) & (2 * period <= (end - begin)[which])
        which, left, period = which[fits], left[fits], period[fits]
        # Some window around the word comes again as well.
        near = np.zeros(len(which), bool)
        for back in range(GRAM):
            a = left - back
            inside = np.flatnonzero((a >= begin[which]) & (a + period + GRAM <= end[which]))
            near[inside] |= grams[a[inside]] == grams[(a + period)[inside]]
        which, left, period = which[near], left[near], period[near]
        first = left - texts.extent(left, period, left - begin[which], False)
        last = left + period + texts.extent(left, period, end[which] - left - period, True)
        long = last - first >= np.maximum(MIN_LENGTH, 2 * period)
        found.append(np.stack((which, first, last, period))[:, long])
    return np.concatenate(found, axis=1)


def find_runs(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Columns (start, end, period) of all runs, by start, then period."""
    at, stretch = repetitive(hashes, document)
    if not len(at):
        return np.zeros((3, 0), np.int64)
    _, words = np.unique(hashes[at], return_inverse=True)
    placed = grammar(words, stretch)
    placed = placed[:, np.argsort(placed[0], kind="stable")]
    _, first, count = np.unique(placed[0], return_index=True, return_counts=True)
    which, start, end, period = seam_runs(words, placed[:, first])
    # Of the periods of one stretch the smallest counts.
    order = np.lexsort((period, end, start, which))
    which, start, end, period = (x[order] for x in (which, start, end, period))
    new = np.ones(len(which), bool)
    new[1:] = (which[1:] != which[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    which, start, end, period = (x[new] for x in (which, start, end, period))
    # Each run stands wherever its symbol does.
    run, place = ragged(count[which])
    shift = placed[1, first[which][run] + place] - placed[1, first[which]][run]
    start, end, period = start[run] + shift, end[run] + shift, period[run]
    # A part of a longer run with the same period is no run of its own.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.ones(len(reach), bool)
    whole[1:] = reach[1:] > reach[:-1]
    start, end, period = at[start[whole]], at[end[whole] - 1] + 1, period[whole]
    order = np.lexsort((period, start))
    return np.stack((start[order], end[order], period[order]))


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (doc_id, text): the runs of each text, and the text with one period of each."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            words = split_words(texts)
            document = words.documents()
            start, end, period = find_runs(words.hashes, document)
            cover = np.zeros(len(document) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, end, -1)
            owner = document[start]
            fields = [pa.array(x, pa.int64()) for x in (start - words.first[owner], end - start, period)]
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                                            pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), runs, join_words(words, np.cumsum(cover[:-1]) == 0)],
                                             ["doc_id", "runs", "text"])
            at += len(texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document of (doc_id, text): doc_id, runs (start and length in
    words, and the smallest period; by start, then period) and the text without the
    words that a run repeats, joined by one space.

    A null text has no words; repeated rows fare alike.
    """
    return docs.select("doc_id", "text").mapInArrow(collapse, RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest of them (the first, in a
    tie), and SHA-256 of the list of runs and of the text left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    sha: Column = lambda c: F.sha2(c.cast("binary"), 256)
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"), sha(listed).alias("runs_sha256"),
                                       sha(F.col("text")).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("run.start")).alias("start"), "run.length", (-F.col("run.period")).alias("period"),
                        F.call_function("div", F.col("run.length") * 1000, -F.col("run.period")).alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
