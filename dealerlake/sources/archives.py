"""ZIP packages from the inbox: member listing and decoding to lines.

Packages arrive as rows of (package, received_at, content).  Unpacking and
decoding run on executors with ``mapInPandas``: each task opens the archives
of its own rows with ``zipfile`` and yields bounded Arrow batches, so neither
the driver nor a single task ever holds more than one archive's output batch.
Spark has no ZIP reader and no cp1252 decoder that tolerates bad bytes, which
is why this is the one place where Python touches feed bytes.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Rows and content bytes per yielded batch, bounding Python memory per task.
BATCH_ROWS = 20_000
BATCH_BYTES = 32 << 20

MEMBER_SCHEMA = "package string, received_at timestamp, member string, size bigint, content binary"
UNREADABLE_SCHEMA = "package string, received_at timestamp, reason string"
LINE_SCHEMA = (
    "package string, received_at timestamp, member string, encoding string, "
    "line_no int, line string, reason string"
)

UTF8_BOM = b"\xef\xbb\xbf"

# Executors may not have this package installed: ship the batch functions of
# this module with each job instead of referring to them by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_bytes(data: bytes) -> tuple[str, str]:
    """Detect the encoding of a feed file and decode it.

    A UTF-8 byte order mark wins (and is dropped); else valid UTF-8; else
    cp1252 when every byte maps; else latin-1, which always decodes.
    """
    if data.startswith(UTF8_BOM):
        return "utf-8-sig", data[len(UTF8_BOM):].decode("utf-8", errors="replace")
    for enc in ("utf-8", "cp1252"):
        try:
            return enc, data.decode(enc)
        except UnicodeDecodeError:
            continue
    return "latin-1", data.decode("latin-1")


def _lines_of(text: str) -> list[str]:
    """Split at LF, dropping a CR right before each LF; a final empty piece
    after the last line break is not a line."""
    out = []
    start = 0
    n = len(text)
    while start < n:
        end = text.find("\n", start)
        if end < 0:
            out.append(text[start:])
            break
        piece = text[start:end]
        if piece.endswith("\r"):
            piece = piece[:-1]
        out.append(piece)
        start = end + 1
    return out


def _read_archive(content: bytes):
    """(member iterator, None) for a readable archive, else ([], reason).

    Every entry's checksum is verified first (``testzip``), so a package is
    either wholly readable or wholly quarantined; members are then decompressed
    one at a time, never all at once.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
        if bad is not None:
            return [], f"checksum failed for {bad}"
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError, ValueError) as exc:
        return [], f"{type(exc).__name__}: {exc}"

    def members():
        for info in zf.infolist():
            if not info.is_dir():
                yield info.filename, zf.read(info)

    return members(), None


def _frames(rows: Iterator[tuple[int, tuple]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Gather (size, row) pairs into frames, each closed once it holds
    ``BATCH_ROWS`` rows or ``BATCH_BYTES`` bytes."""
    held, total = [], 0
    for size, row in rows:
        held.append(row)
        total += size
        if len(held) >= BATCH_ROWS or total >= BATCH_BYTES:
            yield pd.DataFrame(held, columns=columns)
            held, total = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _scan_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for package, received_at, content in zip(batch["package"], batch["received_at"], batch["content"]):
                for name, data in _read_archive(bytes(content))[0]:
                    yield len(data), (package, received_at, name, len(data), data)

    yield from _frames(rows(), list(_cols(MEMBER_SCHEMA)))


def _find_unreadable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for package, received_at, content in zip(batch["package"], batch["received_at"], batch["content"]):
                reason = _read_archive(bytes(content))[1]
                if reason is not None:
                    yield len(reason), (package, received_at, reason)

    yield from _frames(rows(), list(_cols(UNREADABLE_SCHEMA)))


def _decode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for package, received_at, content in zip(batch["package"], batch["received_at"], batch["content"]):
                members, reason = _read_archive(bytes(content))
                if reason is not None:
                    yield len(reason), (package, received_at, None, None, None, None, reason)
                for name, data in members:
                    if not name.lower().endswith(".txt"):
                        continue
                    encoding, text = decode_bytes(data)
                    lines = _lines_of(text)
                    if not lines:
                        yield 0, (package, received_at, name, encoding, 0, None, None)
                    for i, line in enumerate(lines, start=1):
                        yield len(line), (package, received_at, name, encoding, i, line, None)

    yield from _frames(rows(), list(_cols(LINE_SCHEMA)))


def _cols(schema: str):
    return (part.strip().split(" ")[0] for part in schema.split(","))


def archive_scan(archives: DataFrame) -> DataFrame:
    """Members of readable packages: package, received_at, member, size, content."""
    return archives.select("package", "received_at", "content").mapInPandas(_scan_members, MEMBER_SCHEMA)


def unreadable_packages(archives: DataFrame) -> DataFrame:
    """Packages that cannot be read as a ZIP archive, with why."""
    return archives.select("package", "received_at", "content").mapInPandas(_find_unreadable, UNREADABLE_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Decoded lines of every ``.txt`` member of every package, in one pass per
    archive, plus one row per unreadable package (``reason`` set).  A member without
    lines has one row, with line_no 0 and a NULL line."""
    return archives.select("package", "received_at", "content").mapInPandas(_decode_archives, LINE_SCHEMA)


def _decode_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for package, member, content in zip(batch["package"], batch["member"], batch["content"]):
                encoding, text = decode_bytes(bytes(content))
                for i, line in enumerate(_lines_of(text), start=1):
                    yield len(line), (package, member, encoding, i, line)

    yield from _frames(rows(), ["package", "member", "encoding", "line_no", "line"])


def transcode_feeds(members: DataFrame) -> DataFrame:
    """Decode member bytes to lines: package, member, encoding, line_no, line."""
    return members.select("package", "member", "content").mapInPandas(
        _decode_members, "package string, member string, encoding string, line_no int, line string"
    )
