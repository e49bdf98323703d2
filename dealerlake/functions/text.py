"""Text cleaners for feed fields, as native Spark column expressions.

Every cleaner takes and returns a ``Column`` so that it runs inside whole-stage
codegen next to the scan; no row-at-a-time Python is involved.  Only
``clean_text_nfkd`` needs Unicode compatibility decomposition, which Spark does
not offer, and it uses one vectorised pandas UDF for that single step.

Step order matters and follows the cleaners' definitions exactly: trimming
happens before mojibake repair in ``clean_code``/``clean_text``/``clean_email``,
so a garbled pair at the very end of a value can lose its second character.
Runs of inner spaces are never collapsed.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Edge set trimmed from both ends of a field: tab, space, ASCII punctuation
# except < > \ |, U+00A1..U+00BF except the soft hyphen U+00AD, the letters and
# signs Æ Ç Ð × Ø ß æ ç ð ÷ þ Œ ƒ, and the opening quotes U+2018 and U+201C.
_ASCII_PUNCT = "".join(
    ch for ch in map(chr, range(0x21, 0x7F)) if not ch.isalnum() and ch not in "<>\\|"
)
_LATIN1_SIGNS = "".join(chr(cp) for cp in range(0xA1, 0xC0) if cp != 0xAD)
EDGE_CHARS = "\t " + _ASCII_PUNCT + _LATIN1_SIGNS + "ÆÇÐ×Øßæçð÷þŒƒ" + "‘“"

# Mojibake repair: UTF-8 text read as cp1252, as ordered (search, replacement)
# pairs.  The basic list is used for codes, the extended list for free text.
MOJIBAKE_BASIC = [
    ("Ã‘", "N"),
    ("Ã‰", "E"),
    ("Ã“", "O"),
    ("Ãº", "U"),
    ("Ã­", "I"),
    ("Ã±", "N"),
]
MOJIBAKE_EXTENDED = MOJIBAKE_BASIC + [("‰", "A"), ("¢", "O"), ("Ã³", "O")]

# Letters whose ASCII spelling is not given by canonical decomposition.
FOLD_SPECIAL = {
    "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss",
    "Ø": "O", "ø": "o", "Ð": "D", "ð": "d", "Đ": "D", "đ": "d",
    "Þ": "TH", "þ": "th", "Ł": "L", "ł": "l", "ı": "i",
}

# Letters removed by the phone cleaner after upper-casing.
PHONE_LETTERS = "ABCDEFGHIJKLMNÑOPQRSTUVWXYZ"

# Separators searched by the phone cleaner, by priority (case-sensitive).
PHONE_SEPARATORS = [",", ";", "/", "Y", "EXT"]


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Return (from_chars, to_chars, multi_char_pairs) for ASCII folding.

    The one-to-one part is generated by a rule over the whole Unicode range: a
    non-ASCII character whose canonical decomposition is an ASCII letter followed
    only by combining marks folds to that letter.  The special letters above are
    added on top; those with a multi-letter spelling become ``replace`` pairs.
    """
    src, dst = [], []
    for cp in range(0x80, 0x30000):
        ch = chr(cp)
        if ch in FOLD_SPECIAL:
            continue
        nfd = unicodedata.normalize("NFD", ch)
        base = nfd[0]
        if not (base.isascii() and base.isalpha()):
            continue
        if all(unicodedata.category(m).startswith("M") for m in nfd[1:]):
            src.append(ch)
            dst.append(base)
    multi = []
    for ch, rep in FOLD_SPECIAL.items():
        if len(rep) == 1:
            src.append(ch)
            dst.append(rep)
        else:
            multi.append((ch, rep))
    return "".join(src), "".join(dst), tuple(multi)


def sql_literal(text: str) -> str:
    """A SQL string literal for ``text`` that reads the same whatever the
    session's string-escaping setting: quotes and backslashes are spliced in
    with ``chr``."""
    parts = [p for p in re.split(r"(['\\])", text) if p]
    if not parts:
        return "''"
    sql = [f"chr({ord(p)})" if p in ("'", "\\") else f"'{p}'" for p in parts]
    return sql[0] if len(sql) == 1 else f"concat({', '.join(sql)})"


def _replace_sql(x: str, pairs) -> str:
    for search, rep in pairs:
        x = f"replace({x}, {sql_literal(search)}, {sql_literal(rep)})"
    return x


def _trim_sql(x: str, extra: str = "", keep: str = "") -> str:
    chars = "".join(ch for ch in EDGE_CHARS + extra if ch not in keep)
    return f"btrim({x}, {sql_literal(chars)})"


def _fold_sql(x: str) -> str:
    src, dst, multi = fold_table()
    return f"translate({_replace_sql(x, multi)}, {sql_literal(src)}, {sql_literal(dst)})"


def _separators_sql(x: str) -> str:
    return f"translate({x}, '/-_', '   ')"


def _drop_dots_sql(x: str) -> str:
    return f"translate({x}, '.,', '')"


def _plain_or(plain: str, full: str) -> str:
    """``plain`` where the parameter ``s`` is ASCII, which has as many bytes as
    characters, else ``full``.  Most values are, and have nothing to repair or fold."""
    return f"CASE WHEN octet_length(s) = char_length(s) THEN {plain} ELSE {full} END"


def _trim_plain_sql(x: str, extra: str = "", keep: str = "") -> str:
    chars = "".join(ch for ch in EDGE_CHARS + extra if ch.isascii() and ch not in keep)
    return f"btrim({x}, {sql_literal(chars)})"


def _clean_code_sql(extra: str = "") -> str:
    full = _fold_sql(_replace_sql(_trim_sql("upper(s)", extra), MOJIBAKE_BASIC))
    return _plain_or(_trim_plain_sql("upper(s)", extra), full)


def _plain_text_sql(x: str) -> str:
    """Separators to spaces, dots and commas removed, in one go."""
    return f"translate({x}, '/-_.,', '   ')"


def _phone_sql(x: str) -> str:
    picks = " ".join(
        f"WHEN instr({x}, {sql_literal(sep)}) > 0 THEN substr({x}, instr({x}, {sql_literal(sep)}) + {len(sep)})"
        for sep in PHONE_SEPARATORS
    )
    picked = f"CASE {picks} ELSE {x} END"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) < 2 THEN '' "
            f"ELSE translate(upper({picked}), {sql_literal(PHONE_LETTERS)}, '') END")


def _postal_sql() -> str:
    code = _clean_code_sql()
    return f"CASE WHEN length({code}) < 2 THEN '' ELSE substr({code}, 1, 5) END"


# Cleaner bodies as SQL over the parameter ``s``.  They are registered once
# per session as temporary SQL functions, which Spark inlines into native
# expressions: building a column costs one call instead of dozens.
_BODIES = {
    "repair_mojibake": _replace_sql("s", MOJIBAKE_BASIC),
    "repair_mojibake_extended": _replace_sql("s", MOJIBAKE_EXTENDED),
    "fold_ascii": _fold_sql("s"),
    "clean_code": _clean_code_sql(),
    "clean_code_angle": _clean_code_sql("<>"),
    "clean_text": _plain_or(_plain_text_sql(_trim_plain_sql("upper(s)")), _fold_sql(_drop_dots_sql(_separators_sql(
        _replace_sql(_trim_sql("upper(coalesce(s, ''))"), MOJIBAKE_EXTENDED))))),
    "clean_text_ascii_first": _plain_or(_plain_text_sql(_trim_plain_sql("upper(s)", "<>")), _drop_dots_sql(_separators_sql(
        _trim_sql(_fold_sql("upper(coalesce(s, ''))"), "<>")))),
    "clean_email": _plain_or(_separators_sql(_trim_plain_sql("upper(s)", keep="@")), _fold_sql(_separators_sql(
        _replace_sql(_trim_sql("upper(s)", keep="@"), MOJIBAKE_EXTENDED)))),
    "clean_phone": _phone_sql("s"),
    "clean_postal_code": _postal_sql(),
    # A value as a SQL literal for dumps: NULL, else single-quoted with
    # backslash and quote escaped by a backslash.
    "sql_literal": (
        "CASE WHEN s IS NULL THEN 'NULL' ELSE concat(chr(39), "
        "replace(replace(s, chr(92), concat(chr(92), chr(92))), chr(39), concat(chr(92), chr(39))), chr(39)) END"
    ),
}

FUNCTION_PREFIX = "dealerlake_"
_registered: set[str] = set()


def register_functions(spark: SparkSession) -> None:
    """Register the cleaners as temporary SQL functions in ``spark`` (once per
    session).  They can then also be used from SQL, e.g.
    ``SELECT dealerlake_clean_text(name) FROM t``."""
    key = spark._jsparkSession.sessionUUID()
    if key in _registered:
        return
    for name, body in _BODIES.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_PREFIX}{name}(s STRING) "
            f"RETURNS STRING RETURN {body}"
        )
    _registered.add(key)


def _apply(name: str, c: Column) -> Column:
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    register_functions(spark)
    return F.call_function(f"{FUNCTION_PREFIX}{name}", c)


def trim_edges(c: Column, extra: str = "", keep: str = "") -> Column:
    """Strip edge-set characters (plus ``extra``, minus ``keep``) from both ends."""
    chars = "".join(ch for ch in EDGE_CHARS + extra if ch not in keep)
    return F.btrim(c, F.lit(chars))


def repair_mojibake(c: Column, extended: bool = False) -> Column:
    """Replace UTF-8-read-as-cp1252 sequences by plain letters, in rule order."""
    return _apply("repair_mojibake_extended" if extended else "repair_mojibake", c)


def fold_ascii(c: Column) -> Column:
    """Transliterate accented Latin letters and ligatures to ASCII; keep the rest."""
    return _apply("fold_ascii", c)


def clean_code(c: Column) -> Column:
    """Upper case, edge trim, basic mojibake repair, ASCII fold; NULL stays NULL."""
    return _apply("clean_code", c)


def clean_code_angle(c: Column) -> Column:
    """As ``clean_code``, with ``<`` and ``>`` also trimmed at the edges."""
    return _apply("clean_code_angle", c)


def clean_text(c: Column) -> Column:
    """Free text: NULL to '', upper, trim, full mojibake repair, separators to
    spaces, dots and commas removed, ASCII fold.  Never NULL."""
    return _apply("clean_text", c)


def clean_text_ascii_first(c: Column) -> Column:
    """Free text folded to ASCII first, then trimmed (with angle brackets);
    mojibake is never repaired.  Never NULL."""
    return _apply("clean_text_ascii_first", c)


def clean_email(c: Column) -> Column:
    """E-mail: upper, trim keeping '@', full mojibake repair, separators to
    spaces, ASCII fold.  Inner dots and commas stay; NULL stays NULL."""
    return _apply("clean_email", c)


def clean_phone(c: Column) -> Column:
    """Keep what follows the first separator present (by priority), then drop
    letters.  Under two characters gives ''; NULL stays NULL."""
    return _apply("clean_phone", c)


def clean_postal_code(c: Column) -> Column:
    """Clean as a code, keep the first five characters; under two gives ''."""
    return _apply("clean_postal_code", c)


def quoted_literal(c: Column) -> Column:
    """The value as SQL literal text: ``NULL`` or single-quoted and escaped."""
    return _apply("sql_literal", c.cast("string"))


def truncate_field(c: Column, n: int) -> Column:
    """First ``n`` characters of the raw value, before any cleaning."""
    return F.substring(c, 1, n)


# Executors may not have this package installed: ship the pandas UDF below by
# value with each job instead of referring to it by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def _nfkd(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKD")


def clean_text_nfkd(c: Column) -> Column:
    """Free text by NFKD decomposition: trims with angle brackets, repairs two
    cp1252 signs, separators to spaces, drops dots, commas and combining marks
    (category Mn).  Letters without a decomposition, such as Ø, stay."""
    t = _nfkd(F.upper(F.coalesce(c, F.lit(""))))
    t = trim_edges(t, extra="<>")
    for search, rep in [("‰", "A"), ("¢", "O")]:
        t = F.replace(t, F.lit(search), F.lit(rep))
    t = F.translate(F.translate(t, "/-_", "   "), ".,", "")
    return F.regexp_replace(t, r"\p{Mn}", "")
