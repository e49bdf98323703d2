"""Counts of greedy word pieces, in time linear in the text.

A word's pieces are the longest vocabulary entries from left to right.  The
vocabulary is a trie; where it ends, a failure link leads to the node for what
is left over, and the number of pieces closed on the way is stored with it, so
no character is read twice and no piece is ever built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.words import split_words, text_slices

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"

COUNTS = "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"


@dataclass
class Automaton:
    """``edges`` leads from (node, character) to a node, ``fail`` from a node to
    the one for its leftover (-1: none), closing ``closed`` pieces.  Words begin
    at node 0; what follows a piece begins at node ``inner``."""

    edges: dict[tuple[int, str], int]
    fail: list[int]
    closed: list[int]
    inner: int
    start: str

    def count(self, word: str) -> int:
        """Number of pieces of ``word``, or 0 if the vocabulary cannot spell it."""
        node, total = 0, 0
        for character in self.start + word:
            while (following := self.edges.get((node, character))) is None:
                if self.fail[node] < 0:
                    return 0
                total += self.closed[node]
                node = self.fail[node]
            node = following
        while node != self.inner:
            if self.fail[node] < 0:
                return 0
            total += self.closed[node]
            node = self.fail[node]
        return total


def build_automaton(vocabulary: Iterable[str], inner_prefix: str = "##", word_start: str = "") -> Automaton:
    """Automaton of a vocabulary whose entries inside words bear ``inner_prefix``,
    or whose entries at their start bear ``word_start``."""
    inner = 1 if inner_prefix else 0
    edges, pieces, nodes = {}, set(), inner + 1
    levels = [[(node, None, None) for node in range(nodes)]]
    for piece in vocabulary:
        node = 0
        if inner_prefix and piece.startswith(inner_prefix):
            node, piece = inner, piece[len(inner_prefix):]
        for depth, character in enumerate(piece, 1):
            if (node, character) not in edges:
                edges[node, character] = nodes
                if depth == len(levels):
                    levels.append([])
                levels[depth].append((nodes, node, character))
                nodes += 1
            node = edges[node, character]
        if piece:
            pieces.add(node)
    fail, closed = [-1] * nodes, [0] * nodes
    # Links lead to shorter strings, so a level needs only those before it.
    for node, parent, character in (entry for level in levels[1:] for entry in level):
        if node in pieces:
            fail[node], closed[node] = inner, 1
            continue
        at, count = fail[parent], closed[parent]
        while at >= 0 and (at, character) not in edges:
            count += closed[at]
            at = fail[at]
        if at >= 0:
            fail[node], closed[node] = edges[at, character], count
    return Automaton(edges, fail, closed, inner, word_start)


def model_automaton(folder: str | None = None) -> Automaton:
    """Automaton of the ordinary pieces of the model file in ``folder``, by default
    the one that the environment variable TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ordinary = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return build_automaton((model.id_to_piece(i) for i in ordinary), "", WORD_START)


def count_pieces(text: Column, automaton: Automaton) -> Column:
    """Struct column: words, their pieces, and words that cannot be spelled, which
    count as one piece each.  A null text has no words."""
    @F.arrow_udf(COUNTS)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [np.zeros((3, 0), np.int64)]
            for texts in text_slices(batch):
                words = split_words(texts)
                # Every distinct word is read once.
                _, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
                data = words.data.tobytes()
                pieces = np.fromiter((automaton.count(data[a:b].decode()) for a, b in zip(words.begin[first], words.end[first])), np.int64, len(first))[where]
                total = lambda numbers: np.bincount(words.documents(), numbers, len(texts)).astype(np.int64)
                columns.append(np.stack((np.diff(words.first), total(np.maximum(pieces, 1)), total(pieces == 0))))
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(columns, axis=1)], ["n_words", "n_tokens", "n_unknown"])

    return counts(text)


def piece_counts(docs: DataFrame, automaton: Automaton | None = None) -> DataFrame:
    """One row per document of (doc_id, text): doc_id, n_words, n_tokens, n_unknown."""
    return docs.select("doc_id", count_pieces(F.col("text"), automaton or model_automaton()).alias("counts")).select("doc_id", "counts.*")
