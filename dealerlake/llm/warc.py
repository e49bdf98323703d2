"""Web archives (WARC) of pages, and their gzip form.

Spark's text writer compresses a file as one gzip stream, in which no record can
be reached without reading all before it.  The normaliser inflates such a stream
once, writes every record as a gzip member of its own and lists the members'
offsets in a sidecar index, from which readers fetch any record directly.

Archives are read and written as streams: a task holds one buffer and one index,
however large the archive.  Storage is whatever pyarrow's file systems reach.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dealerlake.llm.tables import new_folder, stored

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Equal payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 1000
BROADCAST_ROWS = 1_000_000
BUFFER_BYTES = 1 << 20

BATCH_ROWS = 10_000
RECORDS = pa.schema([("page_id", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.string())])


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it, or of a plain path."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def with_roles(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, digest, bytes, refers_to): refers_to is set for a page
    whose payload a page with a larger page_id has too.  A null html is empty."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("bytes"))
    repeated = (pages.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("last"), F.count("*").alias("copies")).where("copies > 1").select("digest", "last"))
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    return pages.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("last") != F.col("page_id"), F.col("last"))).drop("last")


def record_text() -> Column:
    """A page's record but for the last line break, which the writer adds."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), "html"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = [
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", page("page_id")),
        ("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("X-Payload-Length", F.col("bytes").cast("string")),
        ("WARC-Refers-To", F.when(revisit, page("refers_to"))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in header]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), body, F.lit("\r\n"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one archive per partition below ``folder``, each one gzip stream."""
    with_roles(pages).select(record_text()).write.option("compression", "gzip").option("lineSep", "\r\n").text(folder)


def split_records(stream, size: int = BUFFER_BYTES) -> Iterator[tuple[bytes, Iterator[bytes]]]:
    """Header and body chunks of every record in a gzip stream of any number of
    members, inflated once.  The chunks of a record must be read before the next."""
    buffer, inflate, begun = bytearray(), zlib.decompressobj(31), False

    def more() -> bool:
        nonlocal inflate, begun
        data = inflate.unconsumed_tail or inflate.unused_data or stream.read(size)
        if not data:
            if inflate.eof or not begun:
                return False
            buffer.extend(rest := inflate.flush())
            if not rest:
                raise EOFError("archive is cut off")
            return True
        begun = True
        if inflate.eof:
            inflate = zlib.decompressobj(31)
        buffer.extend(inflate.decompress(data, size))
        return True

    def body(left: int) -> Iterator[bytes]:
        while left:
            if not buffer and not more():
                raise EOFError("archive ends within a record")
            if chunk := bytes(buffer[:left]):
                del buffer[:left]
                left -= len(chunk)
                yield chunk

    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not more():
                if buffer.strip():
                    raise EOFError("archive ends within a header")
                return
        header = bytes(buffer[:end + 4])
        del buffer[:end + 4]
        # The body and the two line breaks that close a record.
        yield header, body(int(fields(header)["content-length"]) + 4)


def fields(header: bytes) -> dict[str, str]:
    """Header fields of a record, names in lower case."""
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def normalise(source: str, target: str) -> int:
    """Rewrite the archive at ``source`` with a gzip member per record, and its
    index beside it (``.idx``: offset, length, type and id, tab-separated).  Both
    appear whole, the index last, so a repeated attempt does no harm."""
    store, path = open_store(source)
    out, final = open_store(target)
    attempt, at, count = f"{final}.{uuid.uuid4().hex}.tmp", 0, 0
    with store.open_input_stream(path, compression=None) as stream, out.open_output_stream(attempt, compression=None) as archive, \
            out.open_output_stream(f"{attempt}.idx", compression=None) as index:
        for header, chunks in split_records(stream):
            deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
            length = archive.write(deflate.compress(header))
            for chunk in chunks:
                length += archive.write(deflate.compress(chunk))
            length += archive.write(deflate.flush())
            known = fields(header)
            index.write(f"{at}\t{length}\t{known['warc-type']}\t{known['warc-record-id']}\n".encode())
            at, count = at + length, count + 1
    out.move(attempt, final)
    out.move(f"{attempt}.idx", f"{final}.idx")
    return count


def normalise_archives(spark, source: str, target: str) -> DataFrame:
    """Normalise every ``.gz`` archive below ``source`` into ``target``, an archive
    a task; returns (archive, records)."""
    # Only names are listed here: the contents column is never read.
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    open_store(target)[0].create_dir(open_store(target)[1], recursive=True)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                archive = f"{target}/{path.rpartition('/')[2]}"
                yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [normalise(path, archive)]})

    return names.repartition(max(1, names.count()), "path").mapInArrow(rewrite, "archive string, records long")


def fetch(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of every record of a normalised archive, each
    read by its offset in the index."""
    store, path = open_store(archive)
    with store.open_input_stream(f"{path}.idx", compression=None) as index, store.open_input_file(path) as file:
        for line in io.TextIOWrapper(index, "utf-8"):
            offset, length = map(int, line.split("\t")[:2])
            file.seek(offset)
            for header, chunks in split_records(io.BytesIO(file.read(length))):
                yield fields(header), b"".join(chunks)[:-4].partition(b"\r\n\r\n")[2]


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives (archive): page_id, record_type,
    payload_digest and payload_bytes (measured where the payload is stored, as
    the header states them for a revisit) and refers_to."""
    page = lambda name: (name or "").removeprefix("<urn:page:").removesuffix(">") or None

    def row(known: dict[str, str], payload: bytes) -> tuple:
        stored_here = known["warc-type"] == "response"
        return (page(known["warc-record-id"]), known["warc-type"],
                hashlib.sha1(payload).hexdigest() if stored_here else known["warc-payload-digest"].removeprefix("sha1:"),
                len(payload) if stored_here else int(known["x-payload-length"]), page(known.get("warc-refers-to")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                for rows in batched((row(*record) for record in fetch(archive)), BATCH_ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), RECORDS.types)], RECORDS.names)

    return archives.select("archive").mapInArrow(read, from_arrow_schema(RECORDS))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages of (page_id, url, html), normalise the archives and read
    them back: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "archives")
    write_archives(pages, f"{folder}/streams")
    archives = stored(normalise_archives(spark, f"{folder}/streams", f"{folder}/records"), "archives")
    number = lambda c: F.col(c).cast(pages.schema["page_id"].dataType).alias(c)
    return read_records(archives).select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
