"""Byte-level BPE tokens of whole texts, and the texts back from their tokens.

Tokens are packed as little-endian unsigned 32-bit integers, the form in which
token files are stored.  The vocabulary is a local rank file (a base64 token
and its rank a line), read once and sent along with the job.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts longer than this many characters are encoded in parts.
PART_CHARS = 1 << 16


def rank_file(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern always cuts: no match holds a
    space or line feed after another kind of character, and none looks back.
    A stretch without such a place stays whole."""
    at = 0
    while len(text) - at > size:
        edge = re.compile(r"\S(?=[ \n])").search(text, at + size - 1)
        if not edge:
            break
        yield text[at:edge.end()]
        at = edge.end()
    yield text[at:]


def encode(text: Column, ranks: bytes | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """Binary column of the packed tokens of ``text``.  Strings that look like
    special tokens are ordinary text; a null text has no tokens."""
    ranks = rank_file() if ranks is None else ranks

    @F.arrow_udf("binary")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoding(ranks, pattern)
        for texts in batches:
            yield pa.array((b"".join(np.array(bpe.encode_ordinary(part), "<u4").tobytes() for part in parts(t.as_py() or ""))
                            for t in texts), pa.binary())

    return tokens(text)


def decode(tokens: Column, ranks: bytes | None = None) -> Column:
    """Binary column of the bytes that packed ``tokens`` stand for."""
    ranks = rank_file() if ranks is None else ranks

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoding(ranks)
        for packed in batches:
            yield pa.array((bpe.decode_bytes(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed), pa.binary())

    return texts(tokens)


def tokenize(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """doc_id, tokens (packed) and n_tokens of every document."""
    encoded = docs.select("doc_id", encode(F.col("text"), ranks).alias("tokens"))
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


def token_digests(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """One row per document: number of tokens, and SHA-256 of the packed tokens
    and of the bytes decoded from them."""
    tokens = tokenize(docs, ranks)
    return tokens.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                         F.sha2(decode(F.col("tokens"), ranks), 256).alias("decoded_sha256"))
