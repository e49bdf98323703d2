"""Sales history and stock periods over all packages, and groups of customers,
against plain versions.  All rows named in this file are made up for the tests."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from dealerlake.operators.analytics import workshop_parts_check
from dealerlake.operators.customers import customer_contacts, customer_groups
from dealerlake.session import new_folder
from dealerlake.sources.layouts import load_layouts
from tests.test_analytics_brute_force import result


def plain_groups(rows):
    """Union of customers that share a contact, one pair at a time."""
    known, by_contact = {}, defaultdict(set)
    for client, rfc, email, phone in rows:
        if rfc and rfc != "XAXX010101000":
            known.setdefault((client, rfc), {(client, rfc)})
            digits = "".join(c for c in phone or "" if c in "0123456789")
            for contact in [email] * ("@" in (email or "")) + [digits] * (len(digits) >= 7):
                by_contact[client, contact].add((client, rfc))
    for sharing in by_contact.values():
        merged = set().union(*[known[c] for c in sharing])
        for customer in merged:
            known[customer] = merged
    return {c: (min(group)[1], len(group)) for c, group in known.items()}


def test_customer_groups(spark):
    rng = random.Random(4)
    rows = [(1, f"C{i:03d}", f"{i}@x.mx", f"55-{i + 1:07d}") for i in range(40)]
    rows += [(1, f"C{i:03d}", f"{i + 1}@x.mx", None) for i in rng.sample(range(39), 36)]  # long chains
    rows += [(2, f"D{rng.randrange(60):03d}", rng.choice([None, "", "none", f"{rng.randrange(90)}@y.mx"]),
              rng.choice([None, "123456", f"(33) {rng.randrange(90):06d}", f"33{rng.randrange(90):06d}"])) for _ in range(90)]
    rows += [(n, rfc, "0@x.mx", "5500000001") for n in (1, 2) for rfc in (None, "", "XAXX010101000", "ONLY")] + rows[:5]
    table = spark.createDataFrame(rows, "Client int, RFC string, Email string, Telefono string")
    found = customer_groups(spark, customer_contacts(table.limit(50), table), new_folder(spark, "groups"))
    assert found.count() == len(plain_groups(rows))
    assert result(found, "Client", "RFC") == plain_groups(rows)
    assert customer_groups(spark, customer_contacts(table.limit(0)), new_folder(spark, "groups")).count() == 0


def test_workshop_parts_check(spark):
    amount = lambda v: None if v is None else Decimal(v)
    billed = [("same", "1.5", "1"), ("same", "1.5", "1"), ("cost", "3", "2"), ("alone", "0.0000000001", None), ("zero", "0", None), ("", "9", "9"), (None, "9", "9")]
    issued = [("same", "3", "2"), ("cost", "3", "2.5"), ("parts", None, "7"), ("none", None, None), ("", "1", "1")]
    table = lambda rows, sale, cost: spark.createDataFrame(
        [(1, 2, f, amount(s), amount(c)) for f, s, c in rows], f"Client int, Branch int, Factura string, `{sale}` decimal(35,10), `{cost}` decimal(35,10)")
    found = result(workshop_parts_check(table(billed, "VentaPartes$", "CostoPartes$"), table(issued, "Venta$", "Costo$")), "Factura")
    assert found == {
        ("cost",): (1, 2, 1, 3, 2, 1, 3, Decimal("2.5")),
        ("alone",): (1, 2, 1, Decimal("0.0000000001"), None, 0, None, None),
        ("parts",): (1, 2, 0, None, None, 1, None, 7)}


def later(lines):
    """The lines, and a second package of every tenant without every third line."""
    return lines.unionByName(lines.where("line_no % 3 != 0").selectExpr(
        "package || '.2' as package", "received_at + interval 1 day as received_at", "member", "line_no", "line"))
