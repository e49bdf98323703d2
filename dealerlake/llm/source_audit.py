"""How far the sources of a language differ in their words.

Every source's use of a language's vocabulary is a smoothed distribution in
whole billionths, so all figures are exact.  Two sources are compared term by
term over the whole vocabulary: their sorted (term id, count) arrays meet, a
galloping intersection finds the terms both have, and those that one or neither
has follow from the counts.  The terms a source uses more than its language
does tell what sets it apart.

Arrays are divided into blocks of the vocabulary, so no task holds a whole
source, and counts are summed before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.llm.tables import small_table, stored
from dealerlake.llm.words import byte_class, split_words, text_slices

# A term is a run of ASCII letters and non-ASCII characters.
LETTERS = byte_class(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

# A language's vocabulary are the terms in at least so many of its documents.
MIN_DOCUMENTS = 30
# Added to every count, so that a term unseen in a source is not impossible there.
SMOOTHING = 5
# Most telling terms listed of a source.
TOP_TERMS = 50
# Terms in a block of the vocabulary, about.
BLOCK_TERMS = 1 << 12

COUNTS = "lang string, source string, term string, documents long, count long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (lang, source, text): for each language, source and term in some
    megabytes of text, the documents and places that have it."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            groups = pa.StructArray.from_arrays([batch.column(c).slice(at, len(texts)) for c in ("lang", "source")], ["lang", "source"])
            at += len(texts)
            known: dict[tuple, int] = {}
            group = np.array([known.setdefault((g["lang"], g["source"]), len(known)) for g in groups.to_pylist()], np.int64)
            words = split_words(texts, LETTERS, lower=True)
            _, first, term = np.unique(words.hashes, return_index=True, return_inverse=True)
            size = max(1, len(first))
            document = words.documents()
            places, count = np.unique(group[document] * size + term, return_counts=True)
            held = np.unique(document * size + term)
            _, documents = np.unique(group[held // size] * size + held % size, return_counts=True)
            names = list(known)
            terms = word_strings(words, first).take(pa.array(places % size))
            yield pa.RecordBatch.from_arrays([
                *[pa.array([name[k] for name in names], pa.string()).take(pa.array(places // size)) for k in (0, 1)],
                terms, pa.array(documents), pa.array(count)], ["lang", "source", "term", "documents", "count"])


def word_strings(words, chosen: np.ndarray) -> pa.Array:
    """The chosen words in lower case (A-Z only)."""
    begin, size = words.begin[chosen], words.end[chosen] - words.begin[chosen]
    last = np.cumsum(size)
    data = _LOWER[words.data[np.repeat(begin - last + size, size) + np.arange(size.sum())]]
    offsets = np.concatenate(([0], last)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def shares(counts: np.ndarray, size: int) -> np.ndarray:
    """1 + floor(10^9 x (count + smoothing) / size), by long division to base 1000:
    nothing is rounded, and nothing overflows below 9 x 10^15."""
    rest, quotient = counts + SMOOTHING, np.ones(len(counts), np.int64)
    for unit in (1_000_000, 1_000, 1):
        digit, rest = np.divmod(rest * 1000, size)
        quotient += digit * unit
    return quotient


def share(count: Column, size: Column) -> Column:
    """``shares`` as a column."""
    rest, quotient = count + SMOOTHING, F.lit(1).cast("long")
    for unit in (1_000_000, 1_000, 1):
        quotient = quotient + F.call_function("div", rest * 1000, size) * unit
        rest = (rest * 1000) % size
    return quotient


def intersect(few: np.ndarray, many: np.ndarray, run: int = 256) -> np.ndarray:
    """Places in ``many`` of the members of ``few``, or -1; both are sorted.  For each
    run of ``few`` the search gallops on from where the last one ended."""
    places, low = np.full(len(few), -1), 0
    for at in range(0, len(few), run):
        part, step = few[at:at + run], 1
        low += np.searchsorted(many[low:low + 1], part[0])
        while low + step < len(many) and many[low + step] <= part[-1]:
            step *= 2
        window = many[low:low + step + 1]
        found = np.searchsorted(window, part)
        inside = found < len(window)
        inside[inside] = window[found[inside]] == part[inside]
        places[at:at + run][inside] = low + found[inside]
        low += int(found[-1])
    return places


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs of sources in a block (ids and counts of each, and the sizes that
    divide them): the differences summed over the terms that either has, and the
    number of these terms."""
    for batch in batches:
        values, terms = [], []
        one, other = ([(ids.values.to_numpy(), counts.values.to_numpy()) for ids, counts in zip(batch.column(f"ids_{s}"), batch.column(f"counts_{s}"))]
                      for s in "ab")
        for (ids_a, a), (ids_b, b), size_a, size_b in zip(one, other, *(batch.column(f"size_{s}").to_pylist() for s in "ab")):
            if len(ids_a) > len(ids_b):
                ids_a, ids_b, a, b, size_a, size_b = ids_b, ids_a, b, a, size_b, size_a
            p, q = shares(a, size_a), shares(b, size_b)
            unseen_a, unseen_b = (int(shares(np.zeros(1, np.int64), size)[0]) for size in (size_a, size_b))
            place = intersect(ids_a, ids_b)
            both = place >= 0
            alone = np.ones(len(q), bool)
            alone[place[both]] = False
            values.append(int(np.abs(p[both] - q[place[both]]).sum() + np.abs(p[~both] - unseen_b).sum() + np.abs(q[alone] - unseen_a).sum()))
            terms.append(len(ids_a) + int(alone.sum()))
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("lang", "a", "b")], pa.array(values, pa.int64()), pa.array(terms, pa.int64())],
                                         ["lang", "a", "b", "value", "terms"])


def source_distances(groups: DataFrame, counts: DataFrame, blocks: int) -> DataFrame:
    """(lang, source, item, value) for both orders of any two sources of a language.

    ``groups`` has lang, source, size (of the source's distribution) and terms (of
    the language); ``counts`` lang, source, block, id and count."""
    pairs = F.sort_array(F.collect_list(F.struct("id", "count")))
    arrays = counts.groupBy("lang", "source", "block").agg(pairs.alias("held"))
    spread = groups.select("lang", "source", "size", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    arrays = spread.join(arrays, ["lang", "source", "block"], "left")
    none = F.array().cast("array<bigint>")
    arrays = stored(arrays.select("lang", "block", "source", "size", F.coalesce("held.id", none).alias("ids"),
                                  F.coalesce("held.count", none).alias("counts")), "arrays")
    side = lambda s: arrays.select("lang", "block", *[F.col(c).alias(n) for c, n in (
        ("source", s), ("size", f"size_{s}"), ("ids", f"ids_{s}"), ("counts", f"counts_{s}"))])
    met = side("a").join(side("b"), ["lang", "block"]).where("a < b and size_a > 0")
    sums = met.mapInArrow(compare, "lang string, a string, b string, value long, terms long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("met"))
    # Every pair has a row, even in a language without a vocabulary.
    size = lambda s: groups.select("lang", F.col("source").alias(s), F.col("size").alias(f"size_{s}"), *["terms"] * (s == "a"))
    sums = size("a").join(size("b"), "lang").where("a < b").join(sums, ["lang", "a", "b"], "left")
    unseen = lambda s: share(F.lit(0).cast("long"), F.greatest(f"size_{s}", F.lit(1)))
    rest = (F.col("terms") - F.coalesce("met", F.lit(0))) * F.abs(unseen("a") - unseen("b"))
    sums = sums.select("lang", "a", "b", (F.coalesce("value", F.lit(0)) + rest).alias("value"))
    return sums.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                 F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p"), "value").select(
        "lang", "p.source", "p.item", "value")


def audit_sources(docs: DataFrame) -> DataFrame:
    """One row per finding on the documents (text, lang, source): lang, source, part,
    item, value in billionths and rank, from 1 in each source and part.

    Part ``pair`` has every other source of the language with the sum of all
    differences; part ``term`` the terms that the source uses most beyond its
    language's share.  Null fields count as empty.  Repeated rows are documents of
    their own.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = docs.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    counts = stored(counts, "counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("total"))
    terms = stored(terms.where(F.col("documents") >= MIN_DOCUMENTS).select(
        "lang", "term", "total", F.monotonically_increasing_id().alias("id")), "terms")
    blocks = 1 + terms.count() // BLOCK_TERMS
    held = counts.select("lang", "source", "term", "count").join(small_table(terms), ["lang", "term"])
    held = stored(held.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), "held")

    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_count"))
    groups = docs.select("lang", "source").distinct().join(languages, "lang", "left")
    groups = groups.join(held.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
    known = lambda c: F.coalesce(c, F.lit(0))
    groups = stored(groups.select("lang", "source", known("terms").alias("terms"), (known("n") + SMOOTHING * known("terms")).alias("size"),
                                  (known("lang_count") + SMOOTHING * known("terms")).alias("lang_size")), "groups")

    beyond = held.join(small_table(groups), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        (share(F.col("count"), F.col("size")) - share(F.col("total"), F.col("lang_size"))).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    order = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return order(source_distances(groups, held, blocks), "pair").unionAll(order(beyond, "term").where(F.col("rank") <= TOP_TERMS))
