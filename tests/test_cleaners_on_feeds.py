"""Every distinct value of several feed fields, cleaned by the Spark
expressions, equals the plain-Python statement of the same rule."""

import os

import pytest
from pyspark.sql import functions as F

from dealerlake.functions import text as T
from dealerlake.functions import values as V
from dealerlake.session import read_table
from tests import plain_rules as R

FIELDS = [(1, 13, 18, 31, 32, 2, 5, 4, 8, 34)]

CLEANERS = [
    (T.trim_edges, R.trim),
    (lambda c: T.repair_mojibake(c), R.repair),
    (lambda c: T.repair_mojibake(c, extended=True), lambda s: R.repair(s, True)),
    (T.fold_ascii, R.fold),
    (T.clean_code, R.clean_code),
    (T.clean_code_angle, lambda s: R.clean_code(s, "<>")),
    (T.clean_text, R.clean_text),
    (T.clean_text_ascii_first, R.clean_text_ascii_first),
    (T.clean_text_nfkd, R.clean_text_nfkd),
    (T.clean_email, R.clean_email),
    (T.clean_phone, R.clean_phone),
    (T.clean_postal_code, R.clean_postal_code),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_values(request, spark, data_root):
    lines = read_table(spark, os.path.join(data_root, request.param), "feed_lines")
    parts = F.split("line", r"\|", -1)
    vals = lines.select(F.explode(F.array(*[F.get(parts, i) for i in range(1, 44)])).alias("v")).distinct()
    rows = [r.v for r in vals.collect()]
    return spark.createDataFrame([(v,) for v in rows], "v string"), rows


@pytest.mark.parametrize("spark_fn,plain_fn", CLEANERS)
def test_cleaner_matches_rule(raw_values, spark_fn, plain_fn):
    df, _ = raw_values
    got = {r.v: r.c for r in df.select("v", spark_fn(F.col("v")).alias("c")).collect()}
    bad = [(v, got[v], plain_fn(v)) for v in got if got[v] != plain_fn(v)]
    assert not bad, bad[:10]


@pytest.mark.parametrize("scale", [2, 4, 10])
def test_to_decimal_matches_rule(raw_values, scale):
    df, _ = raw_values
    got = {r.v: r.c for r in df.select("v", V.to_decimal(F.col("v"), 35, scale).alias("c")).collect()}
    bad = [(v, got[v]) for v in got if got[v] != R.to_decimal(v, scale)]
    assert not bad, bad[:10]


@pytest.mark.parametrize("fmt", ["dd/MM/yyyy", "MM/dd/yyyy", "dd/MM/yy"])
def test_parse_date_matches_rule(raw_values, fmt):
    df, _ = raw_values
    got = {r.v: r.c for r in df.select("v", V.parse_date(F.col("v"), fmt).alias("c")).collect()}
    bad = [(v, got[v]) for v in got if got[v] != R.parse_date(v, fmt)]
    assert not bad, bad[:10]
