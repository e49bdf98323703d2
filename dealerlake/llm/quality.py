"""Quality rules for documents: counts of words, symbols and repetition, and how
far a document's characters and common words diverge from its language.

A language's reference is measured on the corpus itself: the mean histogram of
its documents.  A document is judged by the Jensen-Shannon distance (0 alike,
1 disjoint) between its histogram and the reference.  Everything is built-in
column functions on the document's own row, so no text is ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.tables import free_prefix, stored

# Frequent function words that running text of each language holds.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"],
    "fr": ["de", "la", "en", "le", "et", "les", "des", "un", "du", "une"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DISTANCE = 0.12
SCATTER = 1.0

ALL_COMMON_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})

_SPACE_CHARACTERS = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"


def _common_words(lang: Column) -> Column:
    """The list for a document's language, or all lists for another language."""
    words = lambda some: F.array(*[F.lit(w) for w in some])
    choice = words(ALL_COMMON_WORDS)
    for language, listed in COMMON_WORDS.items():
        choice = F.when(lang == language, words(listed)).otherwise(choice)
    return choice


def with_measures(docs: DataFrame, text: str, lang: str, name: str, repetition: bool = True) -> DataFrame:
    """Add columns with the measures of column ``text``, each named ``name``
    and one of:

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    characters and common (histograms as shares: of letters in lower case,
    space, letters in upper case, digits and other letters, and signs; of each
    common word of the document's language, and all other words) and, with ``repetition``,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words inside three-word windows that occur again).
    A null text has no words.
    """
    before = docs.columns
    part = lambda field: F.col(f"`{name}{field}`")

    def step(df, keep=(), **made):
        """One projection, so that what it makes is computed once however often
        the next one uses it."""
        return df.select(*[F.col(f"`{c}`") for c in before], *[part(k) for k in keep],
                         *[column.alias(f"{name}{k}") for k, column in made.items()])

    # Each class of characters is taken out in turn, the commonest first, so
    # the later steps see short strings.
    docs = step(docs, text=F.coalesce(F.col(f"`{text}`"), F.lit("")))
    docs = step(docs, ["text"], no_lower=F.regexp_replace(part("text"), r"\p{Ll}+", ""),
                split=F.split(F.btrim(part("text"), F.lit(_SPACE_CHARACTERS)), _SPACES))
    docs = step(docs, ["text", "no_lower"], no_space=F.regexp_replace(part("no_lower"), _SPACES, ""),
                words=F.when(part("split")[0] != "", part("split")).otherwise(F.array().cast("array<string>")))
    docs = step(docs, ["text", "no_lower", "no_space", "words"], no_upper=F.regexp_replace(part("no_space"), r"\p{Lu}+", ""),
                listed=F.filter(part("words"), lambda w: w.isin(ALL_COMMON_WORDS)))
    n_listed = F.size(part("listed"))
    docs = step(docs, ["words", "text"], n_words=F.size(part("words")).cast("long"), chars=F.length(part("text")),
                counts=F.transform(_common_words(F.col(f"`{lang}`")), lambda w: n_listed - F.size(F.array_remove(part("listed"), w))),
                no_lower=F.length(part("no_lower")), no_space=F.length(part("no_space")), no_upper=F.length(part("no_upper")),
                other=F.length(F.regexp_replace(part("no_upper"), r"[\p{L}\p{M}\p{N}]+", "")),
                n_symbols=F.length(F.regexp_replace(part("no_upper"), r"[^#*$%&|<>]+", "")).cast("long"))
    share = lambda n, of: n / F.greatest(of, F.lit(1))
    taken = [part(c) for c in ("chars", "no_lower", "no_space", "no_upper", "other")]
    n_other = F.aggregate(part("counts"), part("n_words"), lambda left, n: left - n)
    made = {
        "word_chars": (part("chars") - part("no_lower") + part("no_space")).cast("long"),
        "characters": F.array(*[share(a - b, part("chars")) for a, b in zip(taken, taken[1:])], share(part("other"), part("chars"))),
        "common": F.transform(F.concat(part("counts"), F.array(n_other)), lambda n: share(n, part("n_words"))),
    }
    if not repetition:
        return step(docs, ["n_words", "n_symbols"], **made)

    docs = step(docs, ["n_words", "n_symbols"], **made, hashes=F.transform(part("words"), lambda w: F.xxhash64(w)),
                lines=F.filter(F.split(part("text"), "\n"), lambda line: F.btrim(line, F.lit(_SPACE_CHARACTERS)) != ""))
    made = ["n_words", "n_symbols", *made]
    following = lambda i: F.get(part("hashes"), i)
    docs = step(docs, made, windows=F.slice(F.transform(part("hashes"), lambda h, i: F.xxhash64(h, following(i + 1), following(i + 2))),
                                            F.lit(1), F.greatest(part("n_words") - 2, F.lit(0)).cast("int")),
                n_dup_lines=(F.size(part("lines")) - F.size(F.array_distinct(part("lines")))).cast("long"))
    made.append("n_dup_lines")
    # Only a text with equal windows needs their places; sorted, they are neighbours.
    docs = step(docs, made, windows=F.when(
        F.size(F.array_distinct(part("windows"))) < F.size(part("windows")),
        F.sort_array(F.transform(part("windows"), lambda w, i: F.struct(w.alias("window"), i.alias("at"))))))
    near = lambda i: F.get(part("windows"), i).window
    again = F.filter(part("windows"), lambda w, i: F.coalesce(w.window == near(i - 1), F.lit(False))
                     | F.coalesce(w.window == near(i + 1), F.lit(False)))
    docs = step(docs, made, at=F.sort_array(F.transform(again, lambda w: w.at)))
    # A window covers three words, or as many as lie before the next one.
    gaps = F.transform(part("at"), lambda p, i: F.least(F.lit(3), F.coalesce(F.get(part("at"), i + 1) - p, F.lit(3))))
    return step(docs, made,
                n_repeat_words=F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))


def mean_histograms(measured: DataFrame, lang: str, name: str) -> dict[str | None, list[list[float]]]:
    """Reference histograms: means over all measured documents of each language
    in ``COMMON_WORDS``, and over those of all other languages under None.  At
    most one row a language reaches the driver, whatever the corpus holds.
    Documents under ``MIN_WORDS`` words are too short to tell."""
    language = F.when(F.col(f"`{lang}`").isin(list(COMMON_WORDS)), F.col(f"`{lang}`"))
    sizes = {"characters": 5, "common": len(ALL_COMMON_WORDS) + 1}
    share = lambda k, i: F.when(F.col(f"{name}n_words") >= MIN_WORDS, F.get(F.col(f"{name}{k}"), F.lit(i)))
    rows = measured.groupBy(language.alias("language")).agg(*[
        F.avg(share(k, i)).alias(f"{k}{i}") for k, size in sizes.items() for i in range(size)]).collect()
    found = {r["language"]: [[r[f"{k}{i}"] for i in range(size) if r[f"{k}{i}"] is not None] for k, size in sizes.items()]
             for r in rows}
    return {language: reference for language, reference in found.items() if all(reference)}


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares."""
    term = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))
    total = F.aggregate(F.zip_with(p, q, lambda x, y: term(x, y) + term(y, x)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def with_verdict(measured: DataFrame, lang: str, name: str, references: dict) -> DataFrame:
    """Add the columns distance, base_failed (under ``MIN_WORDS`` words, or mostly
    repeated ones) and kept, each named ``name`` and that word.

    The distance is the mean over both histograms.  Shares of few words scatter,
    so shorter texts may stray further.
    """
    part = lambda field: F.col(f"`{name}{field}`")

    def distance(field, which):
        choice = F.lit(None).cast("array<double>")
        for language, reference in references.items():
            same = F.col(f"`{lang}`") == language if language else ~F.coalesce(F.col(f"`{lang}`").isin(list(COMMON_WORDS)), F.lit(False))
            choice = F.when(same, F.array(*[F.lit(x) for x in reference[which]])).otherwise(choice)
        return F.coalesce(divergence(part(field), choice), F.lit(0.0))

    measured = measured.withColumn(f"{name}distance", (distance("characters", 0) + distance("common", 1)) / 2)
    measured = measured.withColumn(f"{name}base_failed", (part("n_words") < MIN_WORDS) | (
        100 * part("n_repeat_words") > MAX_REPEATED_PERCENT * part("n_words")))
    limit = MAX_DISTANCE + SCATTER / F.sqrt(F.greatest(part("n_words"), F.lit(1)))
    return measured.withColumn(f"{name}kept", ~part("base_failed") & (part("distance") <= limit))


def document_quality(docs: DataFrame) -> DataFrame:
    """One row per document of (doc_id, text, lang): doc_id, its measures and
    verdict.  Null and empty texts fail; equal texts of a language fare alike."""
    measured = with_measures(docs.select("doc_id", "text", "lang"), "text", "lang", "q_").drop("text")
    measured = stored(measured, "quality")
    judged = with_verdict(measured, "lang", "q_", mean_histograms(measured, "lang", "q_"))
    return judged.select("doc_id", *[F.col(f"q_{c}").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")])


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    name, columns = free_prefix(docs, "quality_"), docs.columns
    references = mean_histograms(with_measures(docs.select("text", "lang"), "text", "lang", name, repetition=False), "lang", name)
    # A filter moves below the projections it can be rewritten for, which would
    # repeat all measures inside it; it cannot pass the row number.
    measured = with_measures(docs, "text", "lang", name).withColumn(f"{name}row", F.monotonically_increasing_id())
    judged = with_verdict(measured, "lang", name, references)
    return judged.where(F.col(f"`{name}kept`") & (F.col(f"`{name}row`") >= 0)).select(*[F.col(f"`{c}`") for c in columns])
