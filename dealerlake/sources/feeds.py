"""Landed feed lines: member routing, line scan and preamble skipping.

The lines table is the large input.  Routing and tenant identity are decided
once per member on the member list (a partial aggregate of the lines), and the
routed members are joined back to the lines with a size-checked broadcast, so
the lines themselves are never shuffled for routing.  Landed copies of a line
(same package, member and line number) are collapsed with one hash shuffle on
that key, which has no hot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.session import join_small
from dealerlake.sources.packages import route_members, tenant_columns

LINE_KEY = ["package", "member", "line_no"]


def member_list(lines: DataFrame) -> DataFrame:
    """Distinct (package, member) pairs with the package's arrival time and
    tenant columns.  Map-side partial aggregation keeps the shuffle tiny."""
    members = lines.groupBy("package", "member").agg(F.max("received_at").alias("received_at"))
    cols = tenant_columns(F.col("package"))
    return members.select("package", "member", "received_at", *[c.alias(n) for n, c in cols.items()])


def routed_members(lines: DataFrame) -> DataFrame:
    """Member list routed to reports (token, report, alias, layout flag)."""
    return route_members(member_list(lines))


def loadable_members(routed: DataFrame) -> DataFrame:
    """Members of valid tenants routed to a report with a layout."""
    return routed.where(F.col("valid") & F.col("has_layout")).select(
        "package", "member", "client", "branch", "branch_code", "report"
    )


def attach_members(lines: DataFrame, members: DataFrame, dedup: bool = True) -> DataFrame:
    """Keep lines of the given members, tagged with tenant and report.

    ``members`` has one row per (package, member); it is broadcast when its
    counted size allows.  With ``dedup`` the landed copies of a line count once.
    """
    tagged = join_small(
        lines.select("package", "member", "line_no", "line"), members, ["package", "member"]
    )
    if dedup:
        # Copies are identical in every column, so a distinct over the whole
        # row collapses them with a hash aggregate (no per-column buffers).
        tagged = tagged.distinct()
    return tagged


def line_scan(lines: DataFrame, routed: DataFrame | None = None, dedup: bool = True) -> DataFrame:
    """One row per physical line of every member routed to a report with a
    layout, for valid tenants: package, member, line_no, client, branch,
    report, line (unchanged, carriage returns and empty lines included)."""
    routed = routed if routed is not None else routed_members(lines)
    tagged = attach_members(lines, loadable_members(routed), dedup=dedup)
    return tagged.select("package", "member", "line_no", "client", "branch", "report", "line")


def skip_preamble(lines: DataFrame, n: int = 2) -> DataFrame:
    """Drop the first ``n`` physical lines of each member, blank or not."""
    return lines.where(F.col("line_no") > n)
