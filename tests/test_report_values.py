"""Every output column of every report, for one feed line each.

The lines are made up for the tests: each field bears its position, so a value
from the wrong field, or cleaned by another rule, shows.  Expected values stand
in layout order after the tenant.
"""

import datetime as dt
import os

import pytest

from dealerlake.plans.load import loaded_rows
from dealerlake.session import read_table

LINES = {
    "invnue": (
        "|<é-x.1|<é-x.2|2003|<é-x.4|<é-x.5|<é-x.6|<é-x.7|<é-x.8|91.126|10/04/2024|<é-x.11|<é-x.12",
        "2026-01-01|<E X1|<E X2|2003|<E X4|<E X5|<E X6|<E X7|<E X8|91.1300000000|2024-10-04|454|<E X11|<E X12"),
    "invusa": (
        "|<é-x.1|<é-x.2|2003|<é-x.4|<é-x.5|<é-x.6|<é-x.7|<é-x.8|91.126|90.126|89.126|12/03/2024|<é-x.13|<é-x.14",
        "2026-01-01|<é-x.1|<é-x.2|2003|<é-x.4|<é-x.5|<é-x.6|<é-x.7|<é-x.8|91.1300000000|2024-03-12|660|E X13|E X14"),
    "refcom": (
        "|<é-x.1|02/03/24|<é-x.3|<é-x.4|95.126|-94.126|93.126|<é-x.8|<é-x.9|<é-x.10|<é-x.11",
        "<E-X.1|2024-03-02|<E X8|<E-X.10|<E X11|<E X9|<E X3|<E X4|95.1260|94.1260|93.1260000000"),
    "refinv": (
        "|<é-x.1|<é-x.2|<é-x.3|96.126|95.126|94.126|93.126|92.126|91.126|90.126|89.126|12/03/2024|13/03/2024|14/03/2024|<é-x.15|<é-x.16",
        "2026-01-01|<E X1|<E X2|<E X3|96.1260|95.1260|94.1260000000|93.1260|92.1260|91.1260|90.1260|89.1260|2024-03-12|2024-03-13|2024-03-14|<E X15"),
    "refmos": (
        "|<é-x.1|02/03/2024|<é-x.3|96.126|95.126|94.126|93.126|92.126|91.126|90.126|<é-x.11|<é-x.12|<é-x.13|<é-x.14|<é-x.15|55 16-1234|0171-5|<é-x.18|<é-x.19|<é-x.20|<é-x.21",
        "<E X1|2024-03-02|<E X20|<E X19|<E X21|<E X3|96.1260|93.1260|92.1260000000|95.1260|94.1260000000|91.1260|-2.1248|<E X11|<é-x.12|<E-X.14|<E X13|<E X15|55 16-1234|0171|<E X.18|1"),
    "refoep": (
        "|<é-x.1|02/03/2024|<é-x.3|<é-x.4|95.126|94.126|93.126|92.126|91.126|90.126|89.126|hojalatería y pintura|<é-x.13",
        "2026-01-01|<E X1|<E X13|HOJALATERIA Y PINTURA|2024-03-02|<E X3|<E X4|95.1260|92.1260|91.1260000000|94.1260|93.1260000000|90.1260|89.1260"),
    "refser": (
        "|<é-x.1|02/03/2024|<é-x.3|<é-x.4|<é-x.5|94.126|93.126|92.126|91.126|90.126|89.126|88.126|hojalatería y pintura|<é-x.14|<é-x.15",
        "<E X1|2024-03-02|<E X4|<E X5|94.1260|91.1260|90.1260000000|93.1260|92.1260000000|89.1260|-2.1709|<E-X.15|<E X3|HOJALATERIA Y PINTURA|<E X14"),
    "seroep": (
        "|<é-x.1|02/03/2024|<é-x.3|2004|95.126|94.126|hojalatería y pintura|<é-x.8|<é-x.9|<é-x.10|<é-x.11|<é-x.12|55 13-1234|0141",
        "2026-01-01|<E X1|<E X3|2024-03-02|2004|<E X8|HOJALATERIA Y PINTURA|94.1260000000|95.1260000000|<E X9|<E X10|<E X11|<E X12|55 13 1234|0141"),
    "sertec": (
        "|<é-x.1|<é-x.2|03/03/2024|96.126|95.126|<é-x.6|<é-x.7|<é-x.8|hojalatería y pintura",
        "<E X1|<E X2|2024-03-03|<E X8|HOJALATERIA Y PINTURA|96.1300|95.1300000000|<E X6|<E X7"),
    "servta": (
        "|<é-x.1|02/03/24|<é-x.3|04/03/24|05/03/24|<é-x.6|<é-x.7|<é-x.8|91.126|90.126|89.126|88.126|87.126|86.126|85.126|84.126|83.126|82.126|81.126|80.126|79.126|78.126|77.126|76.126|<é-x.25|<é-x.26|<é-x.27|<é-x.28|<é-x.29|<é-x.30|55 31-1234|0321-5|<é-x.33|2034|<é-x.35|2036|<é-x.37|<é-x.38|<é-x.39|<é-x.40|h.p.|<é-x.42",
        "2024-03-02|2024-03-04|-2|<E-X.1|SERVICIO|HP|<E X42|<E-X.3|1|<E-X.6|<E X7|258.3780000000|270.3780000000|-12.0000|-4.4382|87.1260|83.1260|91.1260|86.1260|82.1260|90.1260|85.1260|81.1260|89.1260|84.1260|80.1260|88.1260|78.1260000000|79.1260|<E-X.26|<E X27|<E-X.29|<E X28|<E X30|55 31-1234|0321-|<E X.33|2034.0000|<E-X.35|2036|<E X37|<E X38|<E X39|<E X40|2024-03-05|<E X8"),
    "vtanue": (
        "|<é-x.1|02/03/2024|<é-x.3|<é-x.4|<é-x.5|<é-x.6|93.126|92.126|91.126|90.126|89.126|2012|<é-x.13|<é-x.14|<é-x.15|<é-x.16|<é-x.17|<é-x.18|19/03/2024|20/03/2024|<é-x.21|<é-x.22|<é-x.23|55 24-1234|0251|<é-x.26",
        "<E-X.1|2024-03-02|<E X3|<E X4|<E X5|<E-X.6|93.1260|92.1260000000|91.1260000000|90.1260|-1.0855|2012|<E X13|<E X14|<E X15|<E X16|<E X17|<E X18|2024-03-19|2024-03-20|<E X21|<E-X.22|<E X23|55 24-1234|0251|<E X.26|1"),
    "vtausa": (
        "|<é-x.1|02/03/2024|<é-x.3|<é-x.4|<é-x.5|<é-x.6|93.126|92.126|91.126|90.126|89.126|2012|<é-x.13|<é-x.14|<é-x.15|<é-x.16|<é-x.17|<é-x.18|19/03/2024|20/03/2024|<é-x.21|<é-x.22|<é-x.23|55 24-1234|0251|<é-x.26",
        "<E-X.1|2024-03-02|<E X3|<E X4|<E X5|<E-X.6|93.1260|92.1260000000|91.1260000000|90.1260|-1.0855|2012|<E X13|<E X14|<E X15|<E X16|<E X17|<E X18|2024-03-19|2024-03-20|<E X21|<E-X.22|<E X23|55 24-1234|0251|<E X.26|1"),
}


@pytest.mark.parametrize("report", LINES)
def test_values(spark, small_dir, report):
    line, expected = LINES[report]
    # Used-vehicle stock feeds begin with two title lines.
    feed = [*["title"] * (2 if report == "invusa" else 0), line]
    rows = [("004702_20250601_1.zip", dt.datetime(2025, 6, 1), f"a_{report.upper()}.txt", k, text) for k, text in enumerate(feed, 1)]
    lines = spark.createDataFrame(rows, "package string, received_at timestamp, member string, line_no int, line string")
    got, = loaded_rows(lines, read_table(spark, small_dir, "layout_files"), report, "2026-01-01").collect()
    assert tuple(got)[:2] == (47, 2)
    assert "|".join("" if v is None else str(v) for v in tuple(got)[2:]) == expected
