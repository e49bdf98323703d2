"""Jobs give the same rows whether the session runs with ANSI mode on or off."""

from collections import Counter

import pytest

from dealerlake import queries as q

JOBS = [q.technician_hours, q.markup_pct, q.to_int, q.to_decimal, q.parse_date, q.conform_types_check,
        q.clean_text, q.service_sales]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_with_and_without_ansi(spark, small_dir, job):
    results = []
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(Counter(tuple(map(repr, r)) for r in job(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]
