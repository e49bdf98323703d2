"""Tenant identity of package names and JDBC column types."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from dealerlake.session import read_table
from dealerlake.sinks.jdbc import column_types
from dealerlake.sources.layouts import load_layouts
from dealerlake.sources.packages import package_identity

NAME = st.text(st.sampled_from(list("0123456789abZ_.-")), min_size=0, max_size=14)


def plain_identity(name):
    if len(name) < 8:
        return (None, None, None, None, False)
    cc, bc = name[:4], name[4:6]
    client = int(cc) if cc.isdigit() and len(cc) == 4 and cc != "0000" else None
    branch = int(bc) if bc.isdigit() and len(bc) == 2 else None
    return (cc, client, bc, branch, client is not None and branch is not None)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(NAME, min_size=1, max_size=60, unique=True))
def test_identity_matches_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "package string")
    got = {r.package: (r.client_code, r.client, r.branch_code, r.branch, r.valid)
           for r in package_identity(df).collect()}
    assert got == {n: plain_identity(n) for n in names}


def test_example_name(spark):
    df = spark.createDataFrame([("004702_20250301_1.zip",)], "package string")
    row = package_identity(df).where(F.col("valid")).first()
    assert (row.client_code, row.client, row.branch_code, row.branch) == ("0047", 47, "02", 2)


def test_jdbc_column_types_parse(spark, small_dir):
    for report, layout in load_layouts(read_table(spark, small_dir, "layout_files")).items():
        schema = _parse_datatype_string(column_types(layout))
        assert [f.name for f in schema.fields] == [n for n, _ in layout.outputs], report
