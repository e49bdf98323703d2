"""Packages and their members: tenant identity, routing, aliasing, newest feed.

A package is a ZIP whose name starts with a four-character client code and a
two-character branch code.  Each member file is routed to a report by the
first report token its name contains.  Everything here is a column expression
or a small aggregate over the member list, which is far smaller than the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Report tokens in the order they are searched for in a member's name.
TOKENS = [
    "CARTER", "DATPER", "FACEN", "FACES", "FACNOE", "INVNUE", "INVUSA", "MACC", "MACP",
    "PROVED", "REFINV", "REFCOM", "REFOEP", "REFSER", "REFVTA", "REFMOS", "SEROEP", "SERTEC",
    "SERVTA", "VTANUE", "VTAUSA", "CRMNUE", "NUEADC",
]

# Reports that have a layout and are loaded into typed tables.
LAYOUT_REPORTS = [
    "invnue", "invusa", "vtanue", "vtausa", "refcom", "refinv",
    "refmos", "refoep", "refser", "seroep", "sertec", "servta",
]

# A counter-sales feed sent under another name stands in for the real one.
REPORT_ALIASES = {"refvta": "refmos"}


def tenant_columns(package: Column) -> dict[str, Column]:
    """Client and branch carried by a package name.

    Names of 8 or more characters carry a tenant: characters 1-4 are the client
    code (leading zeros dropped, all digits, not all zeros) and 5-6 the branch
    code (two digits).  Shorter names carry nothing.
    """
    long_enough = F.length(package) >= 8
    client_code = F.when(long_enough, F.substring(package, 1, 4))
    branch_code = F.when(long_enough, F.substring(package, 5, 2))
    client = F.when(client_code.rlike("^[0-9]{4}$") & (client_code != "0000"), client_code.try_cast("int"))
    branch = F.when(branch_code.rlike("^[0-9]{2}$"), branch_code.try_cast("int"))
    valid = long_enough & client.isNotNull() & branch.isNotNull()
    return {
        "client_code": client_code,
        "client": client,
        "branch_code": branch_code,
        "branch": branch,
        "valid": F.coalesce(valid, F.lit(False)),
    }


def package_identity(packages: DataFrame) -> DataFrame:
    """One row per distinct package name with its tenant and validity."""
    cols = tenant_columns(F.col("package"))
    return packages.select("package").distinct().select(
        "package", *[c.alias(n) for n, c in cols.items()]
    )


def member_token(member: Column) -> Column:
    """First report token in list order contained in the upper-cased member
    name, for ``.txt`` members only; NULL otherwise."""
    upper = F.upper(member)
    token = F.coalesce(*[F.when(upper.contains(t), F.lit(t)) for t in TOKENS])
    return F.when(F.lower(member).endswith(".txt"), token)


def has_layout(report: Column) -> Column:
    return F.coalesce(report.isin(LAYOUT_REPORTS), F.lit(False))


def route_members(members: DataFrame, apply_alias: bool = True) -> DataFrame:
    """Route distinct (package, member) pairs to reports.

    Adds token, report (lower-case token, REFVTA read as refmos when the package
    has no refmos member of its own), aliased, has_layout and canonical_name
    (token + branch code + ``.txt``).  Members matching no token are dropped.
    The alias test looks at the other members of the same package, so it is a
    window over the member list, never over lines.
    """
    routed = members.withColumn("token", member_token(F.col("member"))).where(F.col("token").isNotNull())
    own = F.lower(F.col("token"))
    if apply_alias:
        pkg = Window.partitionBy("package")
        has_own = F.max((own == "refmos").cast("int")).over(pkg) > 0
        alias_hit = own.isin(list(REPORT_ALIASES)) & ~has_own
        report = own
        for src, dst in REPORT_ALIASES.items():
            report = F.when(alias_hit & (own == src), F.lit(dst)).otherwise(report)
        routed = routed.withColumn("aliased", alias_hit).withColumn("report", report)
    else:
        routed = routed.withColumn("aliased", F.lit(False)).withColumn("report", own)
    return routed.withColumn("has_layout", has_layout(F.col("report"))).withColumn(
        "canonical_name", F.concat(F.col("token"), F.substring("package", 5, 2), F.lit(".txt"))
    )


def latest_package(members: DataFrame) -> DataFrame:
    """Newest package per (client, branch, report) among routed members with a
    layout and a valid tenant: greatest received_at, ties to the greatest
    package name.  Also counts the packages that held the report."""
    newest = F.max(F.struct("received_at", "package"))
    return (
        members.where(F.col("valid") & F.col("has_layout"))
        .groupBy("client", "branch", "report")
        .agg(newest.alias("_n"), F.countDistinct("package").alias("packages"))
        .select(
            "client", "branch", "report",
            F.col("_n.package").alias("package"),
            F.col("_n.received_at").alias("received_at"),
            "packages",
        )
    )


def missing_feeds(members: DataFrame) -> DataFrame:
    """Reports that the newest package of a tenant lacks, from the member list
    (package, member, received_at and tenant columns): one row per tenant and
    report with the newest package, the last one that had the report (NULL: none)
    and the number of packages since, which is what the table has missed.

    A counter-sales feed under its other name counts as one.  A tenant may have
    any number of packages: they are counted, never brought together.
    """
    tenant, arrival = ["client", "branch"], F.struct("received_at", "package")
    token = F.lower(member_token(F.col("member")))
    report = token
    for other, name in REPORT_ALIASES.items():
        report = F.when(token == other, F.lit(name)).otherwise(report)
    packages = members.where("valid").groupBy(*tenant, "package").agg(
        F.max("received_at").alias("received_at"), F.collect_set(report).alias("reports"))
    packages = packages.select(*tenant, arrival.alias("arrival"), "reports")
    newest = packages.groupBy(*tenant).agg(F.max("arrival").alias("newest"))
    newest = newest.withColumn("report", F.explode(F.array(*[F.lit(r) for r in LAYOUT_REPORTS])))
    last = packages.select(*tenant, "arrival", F.explode("reports").alias("report")).groupBy(*tenant, "report").agg(F.max("arrival").alias("last"))
    behind = newest.join(last, [*tenant, "report"], "left").where("last is null or last < newest")
    since = packages.select(*tenant, "arrival").join(behind, tenant).where("last is null or arrival > last")
    return since.groupBy(*tenant, "report").agg(
        F.max("newest.package").alias("newest_package"), F.max("last.package").alias("last_package"), F.count("*").alias("missed"))


def exclude_branches(df: DataFrame, branch_codes, column: str = "branch_code") -> DataFrame:
    """Leave out rows whose two-character branch code is in ``branch_codes``."""
    codes = list(branch_codes)
    if not codes:
        return df
    return df.where(~F.coalesce(F.col(column).isin(codes), F.lit(False)))
