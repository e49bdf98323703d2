"""Training sequences of several context sizes, packed without padding.

A document is routed to the shortest window that holds it.  Windows are filled
from the longest document down: the gap that a long one leaves takes whole
documents of shorter tiers, the best fit first, and only what is left at last is
filled by cutting one document.  Sequences of one window size are then dealt to
training steps so that every step has about the same attention work.

Each task packs the documents it reads.  Nothing is shuffled, and a task holds
the tokens of about ``POOL_TOKENS`` at a time.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.words import split_words, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
# Closes every document.
END_ID = 2

# Context sizes, all powers of two.
WINDOWS = (512, 1024, 2048, 4096)
# Tokens packed at a time.
POOL_TOKENS = 1 << 20
# Longest windows in a training step; of shorter ones as many more.
STEP_WINDOWS = 8

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "window int, step long")


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class TokenTable:
    """Token ids of the words met so far, found by word hash.

    The tokenizer lowers case, drops white space and starts anew between a letter
    a-z and any other ASCII character but an apostrophe, so texts may be cut there.
    A piece of letters a-z alone goes straight to the vocabulary model, which is
    several times faster than the whole tokenizer and gives the same."""

    CUT = re.compile(r"(?<=[A-Za-z])(?=[!-&(-@\[-`{-~])|(?<=[!-&(-@\[-`{-~])(?=[A-Za-z])")
    MOST_WORDS = 1_000_000

    def __init__(self, content: str):
        # One task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        # Their strings in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        """Start anew: word hashes, sorted, with the place and number of their ids."""
        self.hashes, self.start, self.size, self.ids = (np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.uint32))

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece; one of letters a-z, or one that is never cut."""
        found, model = [None] * len(pieces), self.tokenizer.model
        others = []
        for i, piece in enumerate(pieces):
            if piece.isascii() and piece.isalpha():
                found[i] = [token.id for token in model.tokenize(piece.lower())]
            else:
                others.append(i)
        for i, whole in zip(others, self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
            found[i] = whole.ids
        return found

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        cut = [(word,) if word.isalpha() else self.CUT.split(word) for word in words]
        number = {piece: i for i, piece in enumerate({piece for pieces in cut for piece in pieces})}
        encoded = self.encode(list(number))
        encoded = [encoded[number[pieces[0]]] if len(pieces) == 1 else [i for piece in pieces for i in encoded[number[piece]]]
                   for pieces in cut]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, size.sum()))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.start, self.size = (np.insert(old, at, new) for old, new in (
            (self.hashes, hashes), (self.start, start), (self.size, size)))

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of every text, closed by ``END_ID``."""
        if len(self.hashes) > self.MOST_WORDS:
            self.forget()
        words = split_words(texts, lower=True)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        begin, end = words.begin[first[new]].tolist(), words.end[first[new]].tolist()
        data = words.data.tobytes()
        self.learn(distinct[new], [data[a:b].decode() for a, b in zip(begin, end)])
        place = np.searchsorted(self.hashes, distinct)[which]
        count = self.size[place]
        last = np.cumsum(count)
        ids = self.ids[np.repeat(self.start[place] - last + count, count) + np.arange(count.sum())]
        edges = np.concatenate(([0], last))[words.first].tolist()
        return [np.append(ids[a:b], np.uint32(END_ID)) for a, b in zip(edges, edges[1:])]


def pack(lengths: list[int], last: bool = True) -> tuple[list[tuple[int, list[tuple[int, int, int]]]], list[tuple[int, int]]]:
    """Pack documents of the given lengths.  Returns full sequences (window, pieces),
    a piece being (document, start, length), and the (document, start) not packed.

    With ``last`` all are packed: what fills no window of ``WINDOWS`` goes into
    shorter ones, still powers of two.
    """
    longest, sequences = WINDOWS[-1], []
    for document, length in enumerate(lengths):
        sequences += [(longest, [(document, start, longest)]) for start in range(0, length - longest + 1, longest)]
    # (length, document, start) of what is left of each, by length.
    waiting = sorted((n % longest, d, n - n % longest) for d, n in enumerate(lengths) if n % longest)
    total = sum(item[0] for item in waiting)
    while total:
        window = next(w for w in WINDOWS if w >= waiting[-1][0])
        if total < window:
            if not last:
                break
            window = 1 << total.bit_length() - 1
        pieces, gap = [], window
        while gap:
            # The first document is the longest, the others fit best; one that is
            # too long for the gap is cut.
            fit = bisect_right(waiting, (gap, len(lengths), 0)) - 1 if pieces else len(waiting) - 1
            length, document, start = waiting.pop(fit)
            taken = min(length, gap)
            pieces.append((document, start, taken))
            if taken < length:
                insort(waiting, (length - taken, document, start + taken))
            gap -= taken
        total -= window
        sequences.append((window, pieces))
    return sequences, [(document, start) for _, document, start in waiting]


def deal_steps(sequences: list[tuple[int, list[tuple[int, int, int]]]]) -> list[int]:
    """Step of every sequence.  A step has windows of one size, and as many tokens as
    others; the sequences are dealt to and fro by their attention work, the sum of
    the squared lengths of their pieces."""
    steps, first = [0] * len(sequences), 0
    for window in sorted({w for w, _ in sequences}):
        mine = [i for i, (w, _) in enumerate(sequences) if w == window]
        mine.sort(key=lambda i: -sum(length ** 2 for _, _, length in sequences[i][1]))
        count = -(-len(mine) * window // (STEP_WINDOWS * WINDOWS[-1]))
        for rank, i in enumerate(mine):
            turn, place = divmod(rank, count)
            steps[i] = first + (count - 1 - place if turn % 2 else place)
        first += count
    return steps


def pack_batches(content: str):
    """Task function: the packed pieces of (doc_id, text)."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenTable(content)
        # Numbers of sequences and steps begin anew in each task's own range.
        sequence = step = TaskContext.get().partitionId() << 33
        # Of each document waiting: doc_id, its tokens, and those already packed.
        pool, held = [], 0

        def emit(last):
            nonlocal pool, sequence, step
            sequences, rest = pack([len(ids) - done for _, ids, done in pool], last)
            steps = deal_steps(sequences)
            rows = []
            for number, (window, pieces) in enumerate(sequences):
                offset = 0
                for document, start, length in pieces:
                    doc_id, ids, done = pool[document]
                    begin = done + start
                    rows.append((doc_id, begin, length, ids[begin:begin + length].astype("<u4").tobytes(), len(ids),
                                 sequence + number, offset, window, step + steps[number]))
                    offset += length
            sequence, step = sequence + len(sequences), step + max(steps, default=-1) + 1
            pool = [(pool[d][0], pool[d][1], pool[d][2] + start) for d, start in rest]
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [field.split()[0] for field in PIECES.split(", ")])

        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                for ids in table.texts(texts):
                    pool.append((batch.column("doc_id")[at].as_py(), ids, 0))
                    held, at = held + len(ids), at + 1
                    if held >= POOL_TOKENS:
                        yield emit(False)
                        held = sum(len(ids) - done for _, ids, done in pool)
        yield emit(True)

    return packed


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document of (doc_id, text): doc_id, start (its tokens
    before the piece), length, ids (packed as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset in the sequence, window (the
    sequence's length) and step.

    ``tokenizer`` is the content of a tokenizer file.  A null or empty text has
    the closing token alone; repeated rows are documents of their own.
    """
    content = tokenizer_json() if tokenizer is None else tokenizer
    return docs.select("doc_id", "text").mapInArrow(pack_batches(content), PIECES)


def piece_digests(docs: DataFrame) -> DataFrame:
    """The packed pieces with the CRC-32 of their tokens in place of these."""
    return pack_documents(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                       "sequence_id", "offset", "window", "step")
