"""Value vectors for the text cleaners, plus laws (idempotence) checked on
invented values with accents, mojibake, punctuation and NULLs."""

import pytest
from pyspark.sql import functions as F

from dealerlake.functions import text as T


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


CASES = [
    (T.clean_code, " #fa-12/b. ", "FA-12/B"),
    (T.clean_code, "<ab>", "<AB>"),
    (T.clean_code, None, None),
    (T.clean_code_angle, "<ab>", "AB"),
    (T.clean_text, "  José Muñoz, S.A. ", "JOSE MUNOZ SA"),
    (T.clean_text, "a - b", "A   B"),
    (T.clean_text, "MUÃ‘OZ", "MUNOZ"),
    (T.clean_text, "PERÃº", "PERA"),
    (T.clean_text, "çaça", "ACA"),
    (T.clean_text, "-12.50", "1250"),
    (T.clean_text, None, ""),
    (T.clean_text_ascii_first, "çaça", "CACA"),
    (T.clean_text_nfkd, "<Søren-Núñez>", "SØREN NUNEZ"),
    (T.clean_email, "ana_p@mi-auto.example.", "ANA P@MI AUTO.EXAMPLE"),
    (T.clean_email, "@ana", "@ANA"),
    (T.clean_phone, "111/222,333", "333"),
    (T.clean_phone, "111,222,333", "222,333"),
    (T.clean_phone, "5550100 EXT 22", " 22"),
    (T.clean_phone, "111 y 222", "111  222"),
    (T.clean_phone, "5", ""),
    (T.clean_phone, None, None),
    (T.clean_postal_code, " 64000-12", "64000"),
    (T.clean_postal_code, "0", ""),
    (T.clean_postal_code, "CP 64000", "CP 64"),
    (T.fold_ascii, "Æther ßtraße Łódź", "AEther sstrasse Lodz"),
    (lambda c: T.repair_mojibake(c), "MUÃ‘OZ Ã©", "MUNOZ Ã©"),
    (lambda c: T.repair_mojibake(c, extended=True), "â€‰ Ã³", "â€A O"),
    (T.trim_edges, "¡¿Hola!? ", "Hola"),
    (T.trim_edges, "\u00a0x\u00a0", "\u00a0x\u00a0"),  # no-break space is kept
    (lambda c: T.truncate_field(c, 3), "  abcdef", "  a"),
]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_vectors(spark, fn, value, expected):
    assert run(spark, fn, [value]) == [expected]


def test_quotes_and_backslashes_survive(spark):
    # Quote and backslash sit in and next to the edge set; made-up values.
    assert run(spark, T.clean_code, ["'o\\'neil'"]) == ["O\\'NEIL"]


@pytest.mark.parametrize("fn", [T.trim_edges, T.fold_ascii])
def test_idempotent(spark, fn):
    values = ["  ¡Ñandú!  ", "Øre-Þór", "«x»", "", None, "MUÃ‘OZ."]
    once = run(spark, fn, values)
    assert run(spark, fn, once) == once


def test_price_options(spark):
    from dealerlake.functions import values as V

    df = spark.createDataFrame([("12.50",), ("",), (None,)], "v string")
    plain = [r[0] for r in df.select(V.blank_price_to_zero(F.col("v"))).collect()]
    cleaned = [r[0] for r in df.select(V.blank_price_to_zero(F.col("v"), clean_first=True)).collect()]
    assert [str(x) for x in plain] == ["12.5000", "0.0000", "0.0000"]
    assert [str(x) for x in cleaned] == ["1250.0000", "0.0000", "0.0000"]


def test_plain_values_are_cleaned_like_others(spark):
    """A value in ASCII takes a shorter way.  With a folded letter in it, it takes the
    long one, and the rest must come out the same."""
    marks = [chr(c) for c in range(1, 128) if chr(c) not in "xX"]
    values = [f"{a}x{b}{a}y{b}" for a in marks for b in ("", "-", ".", "@", "<", " ")]
    df = spark.createDataFrame([(v, v.replace("x", "xé")) for v in values], "plain string, other string")
    for clean in (T.clean_code, T.clean_code_angle, T.clean_text, T.clean_text_ascii_first, T.clean_email):
        rows = df.select(clean(df.plain).alias("plain"), clean(df.other).alias("other")).collect()
        assert [r.plain for r in rows] == [r.other.replace("XE", "X", 1) for r in rows]
