"""Date and number parsing for feed fields, as native Spark expressions.

Feeds carry dates and amounts as text.  Every parser here is total: text that
does not match the expected shape gives NULL instead of raising, whether or not
the session runs with ANSI mode, because each cast is guarded by a shape check
and done with ``try_cast`` / ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions.text import clean_text

# Shape of a plain decimal number: optional sign, digits, optional point with
# digits, surrounded by optional white space.  Rejects thousands separators,
# exponents and words such as N/D.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# Shape of an integer with an optional fraction that is dropped.
INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"

# Date patterns used by the report layouts, with the exact text shape each one
# accepts (two-digit day and month, two- or four-digit year, nothing else).
DATE_SHAPES = {
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "dd/MM/yy": r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$",
}


def parse_date(c: Column, fmt: str) -> Column:
    """Strict date parse: the whole value must have the pattern's shape and be a
    real calendar date, else NULL.  ``yy`` reads years 2000-2099."""
    shape = DATE_SHAPES[fmt]
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def is_too_large(raw: Column, parsed: Column) -> Column:
    """True where ``raw`` is a plain number and yet has no parsed value: it has more
    digits than the parser's type.  No type here holds fewer than nine."""
    return parsed.isNull() & (F.length(raw) > 9) & is_number(raw)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Parse a plain number to decimal(p, s), rounding half away from zero.
    Blank, junk, thousands separators and overflow give NULL."""
    return F.when(is_number(c), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def zero_fill_decimal(c: Column, precision: int, scale: int) -> Column:
    """A missing field (NULL) counts as 0; otherwise as ``to_decimal``."""
    return F.when(c.isNull(), F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(
        to_decimal(c, precision, scale)
    )


def to_int(c: Column) -> Column:
    """Integer part of a plain number (fraction dropped toward zero); junk,
    thousands separators and values outside the int range give NULL."""
    whole = F.regexp_extract(c, INT_PATTERN, 1)
    return F.when(c.rlike(INT_PATTERN), whole.try_cast("int"))


def blank_price_to_zero(c: Column, precision: int = 18, scale: int = 4, clean_first: bool = False) -> Column:
    """NULL, empty or only spaces give 0; otherwise as ``to_decimal``.

    ``clean_first=True`` passes the value through the free-text cleaner before
    parsing, as older loads did; that drops the decimal point, so ``12.50``
    reads as 1250.
    """
    if clean_first:
        c = clean_text(c)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(
        to_decimal(c, precision, scale)
    )


def stock_age_days(bought: Column, as_of: Column, default: int | None) -> Column:
    """Days in stock at ``as_of`` (negative when bought later).  A NULL purchase
    date gives ``default`` (0 for new vehicles, NULL for used ones)."""
    days = F.datediff(as_of, bought)
    if default is None:
        return days
    return F.coalesce(days, F.lit(default))


def cycle_days(invoiced: Column, opened: Column) -> Column:
    """Invoice date minus opening date in days; NULL if either is NULL."""
    return F.datediff(invoiced, opened)
