"""Batch load on small invented feeds: status rows, typed tables, rejects,
tenant-level full refresh, reruns and SQL dumps."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealerlake import queries
from dealerlake.plans import load as L
from dealerlake.session import read_table
from dealerlake.sinks import tables
from dealerlake.sinks.dump import table_dump, write_dumps
from dealerlake.sinks.tables import read_tenants

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)

# Made-up sertec feed lines: a header, a good line, a blank key, a line whose
# technician name is too wide, a repeated header and one landed copy.
SERTEC_A = [
    "|NumeroOT|CodigoOperacion|FechaCierre|HorasPagadas|HorasFacturadas|NumeroMecanico|NombreMecanico|Taller|TipoOrden",
    "|ot-1001|af.10|05/03/2024|1.255|2|m_7|José Muñoz|servicio|garantía",
    "||af.10|05/03/2024|1|1|m_7|no work order|servicio|cliente",
    "|1002|x|31/02/2024|1|1|m_8|" + "N" * 40 + "|servicio|cliente",
    "|NUMEROOT|x|x|x|x|x|x|x|x",
]


def feed_rows(package, received, member, lines, copies=()):
    rows = [(package, received, member, i + 1, line) for i, line in enumerate(lines)]
    rows += [rows[i] for i in copies]
    return rows


@pytest.fixture()
def layouts(spark, small_dir):
    return read_table(spark, small_dir, "layout_files")


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "package string, received_at timestamp, member string, line_no int, line string")


def test_load_status_tables_and_rejects(spark, layouts, tmp_path):
    rows = feed_rows("004702_20250601_1.zip", T0, "x_SERTEC_2025.txt", SERTEC_A, copies=[1])
    # An older package of the same tenant is not loaded.
    rows += feed_rows("004702_20250501_1.zip", T0 - dt.timedelta(days=30), "x_SERTEC_2025.txt", SERTEC_A[:2])
    # Branch 05 is excluded.
    rows += feed_rows("004705_20250601_1.zip", T0, "x_SERTEC_2025.txt", SERTEC_A[:2])
    target = str(tmp_path / "tables")
    status = L.load_reports(lines_df(spark, rows), layouts, target, "2026-01-01", ["05"]).collect()
    assert [(r.client, r.branch, r.report, r.package, r.status, r.loaded, r.rejected) for r in status] == [
        (47, 2, "sertec", "004702_20250601_1.zip", "ok", 1, 1)
    ]
    table = read_tenants(spark, os.path.join(target, "sertec")).collect()
    assert len(table) == 1
    row = table[0]
    assert (row.Client, row.Branch, row.NumeroOT, row.CodigoOperacion) == (47, 2, "OT 1001", "AF10")
    assert row.FechaCierre == dt.date(2024, 3, 5)
    assert row.HorasPagadas == Decimal("1.2600")
    assert row.HorasFacturadas == Decimal("2.0000000000")
    assert (row.NumeroMecanico, row.NombreMecanico, row.Taller, row.TipoOrden) == ("M 7", "JOSE MUNOZ", "SERVICIO", "GARANTIA")
    rejects = read_tenants(spark, os.path.join(target, "_rejects", "sertec")).collect()
    assert [list(r.reasons) for r in rejects] == [["NombreMecanico:width"]]
    counts = L.reject_counts(spark, target, {"sertec": None}).collect()
    assert [(r.client, r.branch, r.report, r.column, r.reason, r.rows) for r in counts] == [
        (47, 2, "sertec", "NombreMecanico", "width", 1)
    ]


def test_refresh_replaces_only_reloaded_tenants_and_reruns_are_stable(spark, layouts, tmp_path):
    target = str(tmp_path / "tables")
    first = feed_rows("004702_20250601_1.zip", T0, "a_SERTEC.txt", SERTEC_A)
    first += feed_rows("004801_20250601_1.zip", T0, "b_SERTEC.txt", SERTEC_A)
    L.load_reports(lines_df(spark, first), layouts, target, "2026-01-01", [])
    before = sorted(read_tenants(spark, os.path.join(target, "sertec")).select("Client", "Branch").collect())
    assert before == [(47, 2), (48, 1)]
    # A newer package for tenant 47/02 holds only a header: its rows go away,
    # tenant 48/01 keeps its row.
    second = feed_rows("004702_20250701_1.zip", T0 + dt.timedelta(days=30), "a_SERTEC.txt", SERTEC_A[:1])
    for _ in range(2):
        status = L.load_reports(lines_df(spark, second), layouts, target, "2026-01-01", []).collect()
        assert [(r.client, r.branch, r.loaded) for r in status] == [(47, 2, 0)]
        after = read_tenants(spark, os.path.join(target, "sertec")).select("Client", "Branch", "NumeroOT").collect()
        assert sorted(after) == [(48, 1, "OT 1001")]


def test_sql_dump_files(spark, layouts, tmp_path):
    target = str(tmp_path / "tables")
    rows = feed_rows("004702_20250601_1.zip", T0, "a_SERTEC.txt", SERTEC_A)
    status = L.load_reports(lines_df(spark, rows), layouts, target, "2026-01-01", [])
    listing = L.dump_reports(spark, target, status, layouts, str(tmp_path / "dumps")).collect()
    assert [(r.client, r.branch, r.report, r.file_name, r.rows) for r in listing] == [
        (47, 2, "sertec", "SERTEC02.sql.dump", 1)
    ]
    text = (tmp_path / "dumps" / "client=47" / "SERTEC02.sql.dump").read_text(encoding="utf-8")
    assert text.index("DROP TABLE IF EXISTS `sertec02`;") < text.index("CREATE TABLE `sertec02`")
    assert "INSERT INTO `sertec02`" in text
    assert "('47','2','OT 1001','AF10','2024-03-05','SERVICIO','GARANTIA','1.2600','2.0000000000','M 7','JOSE MUNOZ')" in text


def test_failed_report_does_not_stop_others(spark, layouts, tmp_path, monkeypatch):
    rows = feed_rows("004702_20250601_1.zip", T0, "a_SERTEC.txt", SERTEC_A)
    rows += feed_rows("004702_20250601_1.zip", T0, "a_SEROEP.txt", ["|NumeroOT|FechaApertura", "|ot9|01/01/2025"])
    original = L._load_one

    def broken(staged, layout, *args):
        if layout.report == "seroep":
            raise RuntimeError("made-up failure for the test")
        return original(staged, layout, *args)

    monkeypatch.setattr(L, "_load_one", broken)
    status = L.load_reports(lines_df(spark, rows), layouts, str(tmp_path / "t"), "2026-01-01", []).collect()
    got = {r.report: (r.status, r.loaded) for r in status}
    assert got == {"sertec": ("ok", 1), "seroep": ("failed", None)}


@pytest.mark.parametrize("policy,status,loaded,rejected", [("truncate", "ok", 2, 0), ("fail", "failed", None, None)])
def test_misfit_policies(spark, layouts, tmp_path, policy, status, loaded, rejected):
    rows = feed_rows("004702_20250601_1.zip", T0, "a_SERTEC.txt", SERTEC_A)
    target = str(tmp_path / policy)
    got = L.load_reports(lines_df(spark, rows), layouts, target, "2026-01-01", [], on_misfit=policy).collect()
    assert [(r.status, r.loaded, r.rejected) for r in got] == [(status, loaded, rejected)]
    if policy == "truncate":
        names = sorted(r.NombreMecanico for r in read_tenants(spark, os.path.join(target, "sertec")).collect())
        assert names == ["JOSE MUNOZ", "N" * 30]


def status_of(df):
    return [(r.client, r.branch, r.report, r.status, r.loaded) for r in df.collect()]


def test_another_session_loads_the_same(spark, layouts, tmp_path):
    rows = feed_rows("004702_20250601_1.zip", T0, "a_SERTEC.txt", SERTEC_A)
    other = spark.newSession()
    lines = lines_df(other, rows)
    files = other.createDataFrame(layouts.collect(), layouts.schema)
    assert status_of(L.load_reports(lines, files, str(tmp_path / "t"), "2026-01-01", [])) == [(47, 2, "sertec", "ok", 1)]


def test_results_follow_the_present_input(spark, layouts, tmp_path):
    folder = str(tmp_path)
    layouts.write.parquet(f"{folder}/layout_files.parquet")
    for packages in (["004702_20250601_1.zip", "004801_20250601_1.zip"], ["004801_20250701_1.zip"]):
        rows = [row for p in packages for row in feed_rows(p, T0, "a_SERTEC.txt", SERTEC_A)]
        lines_df(spark, rows).write.mode("overwrite").parquet(f"{folder}/feed_lines.parquet")
        got = {(r.Client, r.Branch): r.operations for r in queries.technician_efficiency(spark, folder).collect()}
        assert got == {(int(p[:4]), int(p[4:6])): 1 for p in packages}
    # Nobody sent the vehicle reports.
    assert queries.monthly_vehicle_sales(spark, folder).collect() == []
    assert queries.service_invoice_summary(spark, folder).collect() == []
    assert [r.column for r in queries.reject_counts(spark, folder).collect()] == ["NombreMecanico"]


def test_refresh_shows_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "Client int, Branch int, v int"
    rows = lambda *values: spark.createDataFrame(list(values), schema)
    current = lambda: sorted(tuple(r) for r in read_tenants(spark, path).collect())
    tables.replace_tenants(rows((1, 1, 10), (2, 1, 20)), path)
    with monkeypatch.context() as stopped:
        def stop(*args):
            raise RuntimeError("made-up stop for the test")
        stopped.setattr(tables, "write_manifest", stop)
        with pytest.raises(RuntimeError):
            tables.replace_tenants(rows((1, 1, 11)), path, [(2, 1)])
    assert current() == [(1, 1, 10), (2, 1, 20)]
    tables.replace_tenants(rows((1, 1, 11)), path, [(1, 1), (2, 1)])
    assert current() == [(1, 1, 11)]
    tables.purge_tenant(spark, 1, path, client_col="Client")
    assert current() == []


def test_published_branches_follow_the_rows(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame(list(values), "client int, branch int, v int")
    for given in ([(71, 1, 1), (71, 2, 2)], [(71, 2, 3)], [(72, 1, 1)]):
        names = tables.publish_tenant(rows(*given), 71, str(tmp_path), "refmos")
        assert names == [f"client_71.refmos{b:02d}" for c, b, _ in given if c == 71]
        found = tables.read_namespace(spark, 71, "refmos")
        assert sorted(tuple(r) for r in found.collect()) == given if names else found is None
    # Purging takes the files too, those of earlier runs included.
    tables.purge_tenant(spark, 71)
    assert not os.path.exists(tmp_path / "client_71")


def test_publishing_writes_once(spark, tmp_path):
    rows = spark.createDataFrame([(73, b, v) for b in range(1, 13) for v in range(3)], "client int, branch int, v int")
    assert len(tables.publish_tenant(rows, 73, str(tmp_path), "refmos")) == 12
    runs = os.listdir(tmp_path / "client_73")
    assert len(runs) == 1 and len([f for f in os.listdir(tmp_path / "client_73" / runs[0]) if f.startswith("branch_folder=")]) == 12
    assert spark.table("client_73.refmos07").collect() == rows.where("branch = 7").collect()
    tables.purge_tenant(spark, 73)


def test_two_refreshes_at_once_both_stay(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = lambda *values: spark.createDataFrame(values, "Client int, Branch int, x int")
    tables.replace_tenants(rows((1, 1, 10), (2, 1, 20), (3, 1, 30)), path)
    write, others = tables.write_manifest, [((2, 1, 21),)]

    def second_comes_first(*args):
        if others:
            tables.replace_tenants(rows(*others.pop()), path)
        return write(*args)

    monkeypatch.setattr(tables, "write_manifest", second_comes_first)
    tables.replace_tenants(rows((1, 1, 11)), path, [(1, 1), (3, 1)])
    assert sorted(map(tuple, read_tenants(spark, path).collect())) == [(1, 1, 11), (2, 1, 21)]


def test_too_large_amounts_are_rejected(spark, layouts, tmp_path):
    from dealerlake.sources.layouts import load_layouts

    layout = load_layouts(layouts)["refmos"]
    amounts = {"Cantidad": "Cantidad", "VentaUnit$": "VentaUnit$", "Venta$": "Venta$", "CostoUnit$": "CostoUnit$", "Costo$": "Costo$", "Utilidad$": "Utilidad$"}
    amounts = {n: i for n, i in amounts.items() if i in layout.inputs and n in dict(layout.outputs)}
    assert len(amounts) >= 5
    # Made-up lines: one has plain amounts, one blank and junk ones, the others one of 40 digits.
    values = {n: "1.5" for n in amounts.values()}
    line = lambda **some: "|".join({"Factura": "f1", **values, **some}.get(n, "") for n in layout.inputs)
    lines = ["|".join(layout.inputs), line(), line(**{i: ("", "N/D")[k % 2] for k, i in enumerate(amounts.values()) if i != "Cantidad"})]
    lines += [line(**{i: "9" * 40}) for i in amounts.values()]
    target = str(tmp_path / "tables")
    status = L.load_reports(lines_df(spark, feed_rows("004702_20250601_1.zip", T0, "a_REFMOS.txt", lines)), layouts, target, reports=["refmos"])
    assert [(r.loaded, r.rejected) for r in status.collect()] == [(2, len(amounts))]
    rejects = {r.line_no: r.reasons for r in read_tenants(spark, os.path.join(target, "_rejects", "refmos")).collect()}
    assert rejects == {4 + k: [f"{n}:type"] for k, n in enumerate(amounts)}


def test_replaying_a_dump_gives_the_same_rows(spark, tmp_path):
    # Made-up values with quotes, backslashes, line ends and NULLs; branch 2 has no rows.
    values = [(7, 1, f"o'{k}\\ \n);", None if k % 3 else Decimal(k), dt.date(2025, 1, 1 + k % 28)) for k in range(1300)] + [(7, 3, None, None, None)]
    table = spark.createDataFrame(values + values[:1], "client int, branch int, name string, paid decimal(12,4), day date").repartition(3)
    tenants = spark.createDataFrame([(7, 1), (7, 2), (7, 3)], "client int, branch int")
    for _ in range(2):
        write_dumps(table_dump(table, "refmos", tenants), str(tmp_path))
    assert sorted(n for n in os.listdir(tmp_path / "client=7") if n[0] != ".") == [f"REFMOS0{b}.sql.dump" for b in (1, 2, 3)]
    found = []
    for branch in (1, 2, 3):
        text = (tmp_path / "client=7" / f"REFMOS0{branch}.sql.dump").read_text(encoding="utf-8")
        head, *inserts = text.split(f"INSERT INTO `refmos0{branch}` (`client`,`branch`,`name`,`paid`,`day`) VALUES\n")
        assert head.index("DROP TABLE IF EXISTS") < head.index(f"CREATE TABLE `refmos0{branch}`") and "`paid` decimal(12,4)" in head
        assert len(inserts) == {1: len(inserts), 2: 0, 3: 1}[branch]
        for statement in inserts:
            rows = re.findall(r"\(((?:'(?:[^'\\]|\\.)*'|NULL|,)+)\)", statement, re.S)
            assert 0 < len(rows) <= 500
            for row in rows:
                items = re.findall(r"'((?:[^'\\]|\\.)*)'|(NULL)", row, re.S)
                c, b, name, paid, day = [None if null else re.sub(r"\\(.)", r"\1", item, flags=re.S) for item, null in items]
                found.append((int(c), int(b), name, paid and Decimal(paid), day and dt.date.fromisoformat(day)))
    assert sorted(found, key=str) == sorted(values + values[:1], key=str)


def test_staged_lines_lie_in_files_of_bounded_length(spark, tmp_path):
    # Made-up lines, so alike that they would all fit one small file.
    lines = spark.range(1, 45_001).select(
        F.lit("004702_20250601_1.zip").alias("package"), F.lit(T0).alias("received_at"), F.lit("a_SERTEC.txt").alias("member"),
        F.col("id").cast("int").alias("line_no"), F.lit("|1|x").alias("line"))
    staged = L.stage_newest_lines(lines, str(tmp_path / "lines"))
    sizes = [r["count"] for r in staged.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 45_000 and max(sizes) <= tables.LINES_PER_FILE
