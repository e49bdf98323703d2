"""Jobs compared with plain SQL statements of their results, run by DuckDB
over the same input tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from dealerlake import queries as q

TABLES = ["feed_lines", "feed_archives", "layout_files", "refmos_published"]

PAIRS = {
    "package_identity": (q.package_identity, q.PACKAGE_IDENTITY_SQL),
    "route_members": (q.route_members, q.ROUTE_MEMBERS_SQL),
    "report_alias": (q.report_alias, q.REPORT_ALIAS_SQL),
    "latest_package": (q.latest_package, q.LATEST_PACKAGE_SQL),
    "line_scan": (q.line_scan_rows, q.LINE_SCAN_SQL),
    "skip_preamble": (q.skip_preamble_rows, q.SKIP_PREAMBLE_SQL),
    "stamp_tenant": (q.stamp_tenant, q.STAMP_TENANT_SQL),
    "exclude_branches": (q.exclude_branches, q.EXCLUDE_BRANCHES_SQL),
    "branch_lookup": (q.branch_lookup, q.BRANCH_LOOKUP_SQL),
    "parquet_scan": (q.parquet_scan, q.PARQUET_SCAN_SQL),
    "publish_tenant": (q.publish_tenant, q.PUBLISH_TENANT_SQL),
    "stamp_snapshot_date": (q.stamp_snapshot_date, q.STAMP_SNAPSHOT_DATE_SQL),
    "layout_column_list": (q.layout_column_list, q.LAYOUT_COLUMN_LIST_SQL),
}


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    job, sql = PAIRS[name]
    df = job(spark, d)
    got = bag(df.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    want = bag(cur.fetchall())
    assert cols == df.columns
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])
