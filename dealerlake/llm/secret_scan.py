"""Secrets in documents, told apart by who else has them.

Every text is searched once for credentials in known forms and for other
strings that look like keys.  How many owners and repositories hold a value,
counted over the whole corpus, separates a credential of one owner, which may
be live, from an example that everybody copies.  The known forms are reported
either way; a key-like string only while it belongs to few owners.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.tables import free_prefix, stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A long unbroken string with letters and several digits.
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")

KINDS = ["assign", "access", "hex", "key"]
MIN_VALUE = 6
MIN_KEY_DIGITS = 3

# A value that more owners or repositories than these hold is an example.
MAX_OWNERS = 2
MAX_REPOSITORIES = 4

FOUND = "array<struct<begin: int, kind: int, end: int, value: bigint>>"


def find_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """Spans (begin, number of the kind, end, value hash) by begin, then kind, in
    code points.  Key-like strings inside another span are left out."""
    found = [(m.start(), 0, m.end(), m.group(2)) for m in ASSIGN.finditer(text) if len(m.group(2)) >= MIN_VALUE]
    found += [(m.start(), kind, m.end(), m.group()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    found.sort()
    keys = [(m.start(), 3, m.end(), m.group()) for m in KEY.finditer(text)
            if sum(c.isdigit() for c in m.group()) >= MIN_KEY_DIGITS and any(c.isalpha() for c in m.group())]
    at, reach, free = 0, 0, []
    for key in keys:
        while at < len(found) and found[at][0] < key[2]:
            reach = max(reach, found[at][2])
            at += 1
        if reach <= key[0]:
            free.append(key)
    digest = lambda value: int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)
    return [(begin, kind, end, digest(value)) for begin, kind, end, value in sorted(chain(found, free))]


def secrets_column(text: Column) -> Column:
    """Array column of the spans that ``find_secrets`` finds."""
    @F.arrow_udf(FOUND)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
        for texts in batches:
            yield pa.array(([dict(zip(("begin", "kind", "end", "value"), span)) for span in find_secrets(t.as_py() or "")]
                            for t in texts), kind)

    return spans(text)


def shared_values(found: DataFrame) -> DataFrame:
    """Value hashes that too many owners or repositories hold, from rows with
    owner, repository and spans: one row each.

    Repeats of a value within a repository collapse before they are counted, so
    one value may make up any part of the corpus.  An unknown (null) owner or
    repository counts as one of its own.
    """
    held = found.select("owner", "repository", F.explode("spans.value").alias("value")).distinct()
    owners = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    counts = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    return counts.where((F.col("owners") > MAX_OWNERS) | (F.col("repositories") > MAX_REPOSITORIES))


def judge(found: DataFrame) -> DataFrame:
    """(row, judged) for every row with spans, from row, owner, repository and
    spans: the spans with ``live``, which tells an owner's own value from a
    widely copied one."""
    # Rows are put together again by number from their spans alone; the join on
    # the value meets each shared value once.
    spans = found.select("row", F.explode("spans").alias("span"))
    shared = shared_values(found).select("value", F.lit(False).alias("live"))
    return (spans.join(shared, spans.span.value == shared.value, "left")
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                "span.begin", "span.kind", "span.end", "span.value", F.coalesce("live", F.lit(True)).alias("live")))).alias("judged")))


def scan_secrets(docs: DataFrame, owner: str = "owner", repository: str = "repository") -> DataFrame:
    """doc_id and ``spans`` (begin, kind, end, value, live; see ``judge``) of every
    document.

    A null text has no spans.  Each row is kept as it is, repeated or not.
    """
    found = docs.select("doc_id", F.col(f"`{owner}`").alias("owner"), F.col(f"`{repository}`").alias("repository"),
                        secrets_column(F.col("text")).alias("spans"))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    none = F.array().cast("array<struct<begin: int, kind: int, end: int, value: bigint, live: boolean>>")
    return found.join(judge(found), "row", "left").select("doc_id", F.coalesce("judged", none).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as kind:begin:end, comma-joined."""
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s.kind), s.begin, s.end)), ",")


def document_secrets(docs: DataFrame) -> DataFrame:
    """One row per document of (doc_id, text, source, lang): numbers of spans of
    each known form with the SHA-256 of their list, all reported spans, and how
    many belong to one owner.  A source is an owner, its texts in a language a
    repository."""
    scanned = scan_secrets(docs.select("doc_id", "text", F.col("source").alias("owner"),
                                       F.struct("source", "lang").alias("repository")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return scanned.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s.kind < 3)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.filter("spans", lambda s: (s.kind < 3) | s.live)).alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))


def mask(text: str, spans: list[tuple[int, int]], sign: str = "[secret]") -> str:
    """``text`` with each span, or run of overlapping ones, replaced."""
    pieces, at = [], 0
    for begin, end in spans:
        if begin >= at:
            pieces += [text[at:begin], sign]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def mask_secrets(docs: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The documents with every known credential, and every key-like string that
    few owners hold, replaced in ``text``; all other columns stay, but for
    ``n_chars``, which follows a text that changes.

    Few texts hold anything to judge: only these are shuffled, to meet the
    verdicts on their spans.
    """
    name, columns = free_prefix(docs, "secret_"), docs.columns
    row, spans = F.col(f"{name}row"), F.col(f"{name}spans")
    found = docs.withColumns({f"{name}spans": secrets_column(F.col("text")), f"{name}row": F.monotonically_increasing_id()})
    found = stored(found, "secrets")
    suspect = found.where(F.size(spans) > 0)
    judged = judge(suspect.select(row.alias("row"), F.col(f"`{owner}`").alias("owner"),
                                  F.struct(*[f"`{c}`" for c in repository]).alias("repository"), spans.alias("spans")))
    judged = judged.select(F.col("row").alias(f"{name}judged_row"), F.transform(
        F.filter("judged", lambda s: (s.kind < 3) | s.live), lambda s: F.struct(s.begin, s.end)).alias(f"{name}masked"))

    @F.arrow_udf("string")
    def masked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array((mask(t, [tuple(s.values()) for s in f]) for t, f in zip(texts.to_pylist(), found.to_pylist())), pa.string())

    changed = suspect.join(judged, row == F.col(f"{name}judged_row")).withColumn("text", masked(F.col("text"), F.col(f"{name}masked")))
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    same = [F.col(f"`{c}`") for c in columns]
    return found.where(F.size(spans) == 0).select(*same).unionAll(changed.select(*same))
