"""Near-duplicate documents by MinHash with tensored banding.

A table key joins one key of a first, small collection of minhashes with one of
a second: ``COLLECTION`` squared tables for 2 x ``COLLECTION`` keys' worth of
hashing.  Texts meet in the tables; every pair that may be alike is confirmed on
the full sets of five-word shingles before it counts, and confirmed links are
joined into groups.

Texts with equal sets are one from the start, so exact copies cost nothing
later.  In a small bucket all pairs are confirmed.  In a large one, as texts with
a common template make, all texts first meet the one that is likely their
original.  A bucket that this does not make one group is divided by further
minhashes until its parts are small.  Each row brings a whole path of keys, so one
sort lays the parts of every depth side by side.  No pair is confirmed twice, and
texts already in one group need not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.groups import components
from dealerlake.llm.tables import free_prefix, small_table, stored
from dealerlake.llm.words import mix, split_words, text_slices, window_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Keys in each of the two collections, and minhashes in a key.
COLLECTION = 8
ROWS = 2

# A bucket, or a part of one, is small with up to this many sets.
BUCKET = 16
# Keys of ROWS new minhashes for the division of large buckets, and how many of
# them one path takes.
PATH_KEYS = 32
PATH = 8
# A pair at the limit shares about twenty buckets, and may be parted in each.  A
# bucket is divided along more paths the more sets lie outside its largest group.
SETS_A_PATH = 60
# Parts of about this many sets may be handled by one task.
TASK_SETS = 2048

SIGNATURE = "row long, doc_id long, text_key long, n_shingles long, set_id long, first array<long>, second array<long>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and the n + 1
    offsets that divide them.  Fewer words than a shingle's are one shingle."""
    words = split_words(texts, lower=True)
    count = np.diff(words.first)
    document = words.documents()
    shingles = window_hashes(words.hashes, SHINGLE_WORDS)
    inside = document[:len(shingles)] == document[len(document) - len(shingles):]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = [mix(window_hashes(words.hashes[words.first[d]:words.first[d + 1]], count[d])) for d in short]
    values = np.concatenate([shingles[inside], *whole])
    owner = np.concatenate([document[:len(shingles)][inside], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def minhashes(values: np.ndarray, offsets: np.ndarray, count: int, first: int = 0) -> np.ndarray:
    """Minhashes number ``first`` and on of each non-empty set, a row each."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    if not len(starts):
        return np.zeros((count, 0), np.uint64)
    factors = mix(np.arange(first + 1, first + count + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(values * factor, starts) for factor in factors])


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For row, doc_id, text_key and text: size and hash of the shingle set, and the
    keys of both collections (zeros for an empty set)."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            values, offsets = shingle_sets(texts)
            sizes = np.diff(offsets)
            starts = offsets[:-1][sizes > 0]

            def column(numbers):
                out = np.zeros(len(sizes), np.uint64)
                out[sizes > 0] = numbers
                return out.view(np.int64)

            hashes = minhashes(values, offsets, 2 * COLLECTION * ROWS)
            keys = [column(mix(sum(hashes[k * ROWS + r] * np.uint64(2 * r + 3) for r in range(ROWS)) + np.uint64(k)))
                    for k in range(2 * COLLECTION)]
            collection = lambda some: pa.FixedSizeListArray.from_arrays(
                pa.array(np.stack(some, axis=1).ravel()), COLLECTION).cast(pa.list_(pa.int64()))
            set_id = column(mix(np.add.reduceat(mix(values), starts)) if len(starts) else 0)
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c).slice(at, len(texts)) for c in ("row", "doc_id", "text_key")], pa.array(sizes), pa.array(set_id),
                collection(keys[:COLLECTION]), collection(keys[COLLECTION:]),
            ], ["row", "doc_id", "text_key", "n_shingles", "set_id", "first", "second"])
            at += len(texts)


def table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and table: the key joined from a pair of keys."""
    table = np.arange(1, COLLECTION ** 2 + 1, dtype=np.uint64).reshape(COLLECTION, COLLECTION)
    for batch in batches:
        first, second = (np.asarray(batch.column(c).flatten()).view(np.uint64).reshape(-1, COLLECTION) for c in ("first", "second"))
        key = mix(mix(first[:, :, None] + table) + second[:, None, :])
        yield pa.RecordBatch.from_arrays([
            pa.array(key.ravel().view(np.int64)), pa.array(np.repeat(np.asarray(batch.column("set_id")), COLLECTION ** 2)),
        ], ["key", "set_id"])


def bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs a < b within each bucket of up to ``BUCKET`` sets, from rows
    (key, set_id) sorted by key."""
    key, sets = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        # The last rows of a batch may share a bucket with the next one's first.
        old = len(key)
        key, sets = (np.append(x, np.asarray(batch.column(c))) for x, c in ((key, "key"), (sets, "set_id")))
        found = [np.zeros((2, 0), np.int64)]
        for step in range(1, BUCKET):
            at = np.flatnonzero(key[step:] == key[:-step])
            at = at[at + step >= old]
            found.append(np.sort(np.stack((sets[at], sets[at + step])), axis=0))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        key, sets = key[-BUCKET:], sets[-BUCKET:]


def head() -> Column:
    """The set that stands for those it is grouped with."""
    return F.max(F.struct("score", "set_id")).getField("set_id").alias("head")


def ordered(one, other) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def candidates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From (set_id, first, second): distinct pairs a < b of set ids that may be
    alike, and the rows (key, set_id, score) of large buckets, of whose pairs only
    those with one set of the bucket are among the first.

    The score tells how many sets a set meets in large buckets.  Of near copies of
    one text it is highest for that text, which is alike to all of them."""
    keys = sets.select("set_id", "first", "second").mapInArrow(table_keys, "key long, set_id long")
    large = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET), "large")
    large = small_table(large)
    crowded = stored(keys.join(large, "key"), "crowded")
    scores = stored(crowded.groupBy("set_id").agg(F.sum("n").alias("score")), "scores")
    crowded = stored(crowded.select("key", "set_id").join(small_table(scores), "set_id"), "crowded")
    heads = small_table(stored(crowded.groupBy("key").agg(head()), "heads"))
    stars = crowded.join(heads, "key").where("set_id != head").select(*ordered("set_id", "head"))
    small = keys.join(large, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    return small.mapInArrow(bucket_pairs, "a long, b long").unionAll(stars).distinct(), crowded


def division_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (set_id, text), the keys that divide buckets, from minhashes not used
    before."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            values, offsets = shingle_sets(texts)
            hashes = minhashes(values, offsets, PATH_KEYS * ROWS, 2 * COLLECTION * ROWS).reshape(PATH_KEYS, ROWS, -1)
            made = mix(sum(hashes[:, r] * np.uint64(2 * r + 3) for r in range(ROWS)))
            parts = pa.FixedSizeListArray.from_arrays(pa.array(made.T.ravel().view(np.int64)), PATH_KEYS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("set_id").slice(at, len(texts)), parts], ["set_id", "parts"])
            at += len(texts)


BRANCH = "branch long, set_id long, component long, path array<long>"


def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (key, set_id, component, n, paths, parts): a row for each path.  All
    sets of a bucket take the same keys for a path.  The path's first keys, the
    more the larger the bucket, name the branch that a task handles."""
    for batch in batches:
        key, sets, component, n, paths = (np.asarray(batch.column(c)) for c in ("key", "set_id", "component", "n", "paths"))
        parts = np.asarray(batch.column("parts").flatten()).view(np.uint64).reshape(-1, PATH_KEYS)
        row = np.repeat(np.arange(len(key)), paths)
        copy = np.arange(len(row)) - np.repeat(np.cumsum(paths) - paths, paths)
        seed = mix(key[row].view(np.uint64) + copy.astype(np.uint64))
        chosen = np.argsort(mix(seed[:, None] + np.arange(PATH_KEYS, dtype=np.uint64)), axis=1)[:, :PATH]
        path, branch = parts[row[:, None], chosen], seed
        ahead = np.ceil(np.log2(np.maximum(n[row] / TASK_SETS, 1)))
        for level in range(PATH):
            branch = np.where(level < ahead, mix(branch + path[:, level]), branch)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(path.ravel().view(np.int64)), PATH).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(branch.view(np.int64)), pa.array(sets[row]), pa.array(component[row]), lists],
                                         ["branch", "set_id", "component", "path"])


def part_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs a < b of different groups within each part, from rows sorted by branch
    and path.  A part is the largest that is small, or one that no key divides."""
    rows = None
    for batch in [*batches, None]:
        if batch is not None:
            new = np.column_stack([np.asarray(batch.column(c)) for c in ("set_id", "component", "branch")]
                                  + [np.asarray(batch.column("path").flatten()).reshape(-1, PATH)])
            rows = new if rows is None else np.concatenate((rows, new))
        if rows is None or not len(rows):
            continue
        # The last branch may go on in the next batch.
        done = len(rows) if batch is None else int(np.argmax(rows[:, 2] == rows[-1, 2]))
        now, rows = rows[:done], rows[done:]
        first, last, open_ = np.zeros(done, np.int64), np.full(done, done), np.ones(done, bool)
        edge = np.arange(done + 1) % max(done, 1) == 0
        for level in range(2, 3 + PATH):
            edge[1:done] |= now[1:, level] != now[:-1, level]
            edges = np.flatnonzero(edge)
            part = np.searchsorted(edges, np.arange(done), "right") - 1
            first[open_], last[open_] = edges[part[open_]], edges[part[open_] + 1]
            open_ &= last - first > BUCKET
        found, at = [np.zeros((2, 0), np.int64)], np.arange(done)
        for step in range(1, int((last - at).max(initial=1))):
            at = at[at + step < last[at]]
            pair = at[now[at, 1] != now[at + step, 1]]
            found.append(np.sort(np.stack((now[pair, 0], now[pair + step, 0])), axis=0))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (a, b, text_a, text_b), the pairs whose full sets are alike."""
    for batch in batches:
        alike, at = [], 0
        for left in text_slices(batch.column("text_a"), 1 << 20):
            (x, i), (y, j) = (shingle_sets(t) for t in (left, batch.column("text_b").slice(at, len(left))))
            for d in range(len(left)):
                one, other = x[i[d]:i[d + 1]], y[j[d]:j[d + 1]]
                common = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(100 * common >= MIN_SIMILARITY_PERCENT * (len(one) + len(other) - common))
            at += len(left)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that are alike, by their ``texts``."""
    with_text = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_text = with_text.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_text.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def linked_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, component) of all sets linked to another one.  ``sets`` names for every
    set one document that has it; ``docs`` holds the texts."""
    pairs, crowded = candidates(sets)
    pairs = stored(pairs, "pairs")
    # Only texts that are in a pair leave the scan; each of a large bucket is in one.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id")
    paired = stored(paired.select("set_id", F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "paired")
    small = small_table(paired)
    texts = docs.join(small, (docs.text_key == small.key) & docs.doc_id.eqNullSafe(small.id))
    texts = stored(texts.select("set_id", "text").dropDuplicates(["set_id"]), "texts")
    groups = stored(components(confirmed(pairs, texts)), "groups")
    if crowded.isEmpty():
        return groups
    more = stored(divided_pairs(crowded, groups, texts).join(pairs, ["a", "b"], "left_anti"), "pairs")
    known = groups.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    return stored(components(known.unionAll(confirmed(more, texts))), "groups")


def divided_pairs(crowded: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct pairs a < b to confirm in the large buckets (key, set_id) that hold
    sets of several groups."""
    rows = crowded.join(small_table(groups.withColumnRenamed("id", "set_id")), "set_id", "left")
    rows = stored(rows.select("key", "set_id", F.coalesce("component", "set_id").alias("component")), "members")
    sizes = rows.groupBy("key", "component").count().groupBy("key").agg(F.sum("count").alias("n"), F.max("count").alias("main"))
    paths = F.ceil(2 * F.pow((F.col("n") - F.col("main")) / SETS_A_PATH, F.lit(2 / 3))).alias("paths")
    rows = stored(rows.join(small_table(stored(sizes.where("n > main").select("key", "n", paths), "sizes")), "key"), "open")
    divided = small_table(rows.select("set_id").distinct())
    parts = stored(texts.join(divided, "set_id").mapInArrow(division_keys, "set_id long, parts array<long>"), "parts")
    spread = rows.join(parts, "set_id").select("key", "set_id", "component", "n", "paths", "parts").mapInArrow(branches, BRANCH)
    return spread.repartition("branch").sortWithinPartitions("branch", "path").mapInArrow(part_pairs, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document of (row, doc_id, text): row, doc_id, text_key,
    n_shingles, group (the same number for all documents linked, null without
    shingles), component_id (the least doc_id among all documents linked to it, directly or
    not) and kept, true for that document.

    A text without words, or null, has no shingles and is alone.  Rows that repeat
    a doc_id and text fare alike.  A row without a doc_id takes that of its group
    and is not kept; where no document of a group has one, all are.
    """
    docs = docs.select("row", "doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = stored(docs.mapInArrow(signatures, SIGNATURE), "signatures")
    filled = signed.where("n_shingles > 0")
    one = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("one")
    owners = filled.groupBy("set_id").agg(one).select("set_id", "one.doc_id", "one.text_key")
    # The document that stands for a set brings its keys.
    sets = owners.alias("o").join(filled.alias("f"), (F.col("o.set_id") == F.col("f.set_id")) & (F.col("o.text_key") == F.col("f.text_key"))
                                  & F.col("o.doc_id").eqNullSafe(F.col("f.doc_id"))).select("f.*").dropDuplicates(["set_id"])
    sets = stored(sets, "sets")
    grouped = linked_sets(docs, sets).withColumnRenamed("id", "set_id").join(sets.select("set_id", "doc_id"), "set_id")
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(least, "component").select("set_id", "component", "component_id")
    # Every set has its group's document, most often its own.
    labels = sets.select("set_id", F.col("doc_id").alias("own")).join(grouped, "set_id", "left")
    labels = labels.select("set_id", F.coalesce("component", "set_id").alias("group"), F.coalesce("component_id", "own").alias("component_id"))
    result = signed.select("row", "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    result = result.join(labels, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("row", "doc_id", "text_key", "n_shingles", "group", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(docs: DataFrame) -> DataFrame:
    """One row per document: size of its shingle set, its group and whether it is
    the document kept of the group."""
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every group, its columns unchanged: one with the least doc_id.  Of
    texts without words only rows that repeat a doc_id and text go, and rows without
    a doc_id stay.

    Rows are told apart by doc_id and text hash, so no text is written or shuffled
    but those of rows that repeat both."""
    found = stored(near_duplicates(docs.select(F.lit(0).cast("long").alias("row"), "doc_id", "text")), "grouped")
    rows = found.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    best = rows.where("group is not null").groupBy("group").agg(first).select("group", F.lit(True).alias("best"), "first.doc_id", "first.text_key")
    rows = rows.alias("r").join(best.alias("b"), F.expr("r.group = b.group and r.doc_id <=> b.doc_id and r.text_key = b.text_key"), "left")
    rows = rows.select("r.group", "r.doc_id", "r.text_key", "n", "best")
    name = free_prefix(docs, "near_")
    listed = lambda which: small_table(stored(rows.where(which).select(F.col("doc_id").alias(f"{name}id"), F.col("text_key").alias(f"{name}key")), "listed"))
    same = F.col("doc_id").eqNullSafe(F.col(f"{name}id")) & (F.xxhash64("text") == F.col(f"{name}key"))
    repeated = listed("n > 1 and (best or group is null and doc_id is not null)")
    gone = listed("group is not null and best is null or n > 1 and (best or doc_id is not null)")
    return docs.join(gone, same, "left_anti").unionAll(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
