"""Reports across departments, from the typed tables that a load writes.

Each function takes the tables it needs and aggregates every one on its keys
before anything is joined, so rows of one table never multiply those of another
and only one row a key and task is shuffled.  Sums skip NULLs, and are NULL
where there is no value at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(38,10)"
QUANTITY = "decimal(25,4)"


def _total(name: str, kind: str = AMOUNT, where: Column | None = None) -> Column:
    value = F.col(f"`{name}`")
    return F.sum(value if where is None else F.when(where, value)).cast(kind)


def _stacked(tables: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Rows of all tables with ``department``, the table's name, and the given
    columns cast to common types; a column that a table lacks is NULL there."""
    parts = [table.select(F.lit(department).alias("department"), *[
        (F.col(f"`{c}`") if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])
        for department, table in tables.items()]
    return reduce(DataFrame.unionAll, parts)


def customer_value(new: DataFrame, used: DataFrame, counter: DataFrame, workshop: DataFrame, service: DataFrame) -> DataFrame:
    """What each customer (tax id) of a client bought at all its branches:
    vehicles, less those returned, and sales of vehicles, parts and service."""
    rows = _stacked({"new": new, "used": used, "counter": counter, "workshop": workshop, "service": service}, {
        "Client": "int", "Branch": "int", "RFC": "string", "FechaFactura": "date", "VentasNetas": "bigint", "Venta$": AMOUNT})
    among = lambda *departments: F.col("department").isin(*departments)
    return rows.where("RFC <> ''").groupBy("Client", "RFC").agg(
        F.countDistinct("Branch").alias("branches"),
        F.min("FechaFactura").alias("first_sale"),
        F.max("FechaFactura").alias("last_sale"),
        F.coalesce(_total("VentasNetas", "bigint", among("new", "used")), F.lit(0).cast("bigint")).alias("vehicles"),
        _total("Venta$", where=among("new", "used")).alias("vehicle_sale"),
        _total("Venta$", where=among("counter", "workshop")).alias("parts_sale"),
        _total("Venta$", where=among("service")).alias("service_sale"))


def department_profit(new: DataFrame, used: DataFrame, counter: DataFrame, workshop: DataFrame, service: DataFrame) -> DataFrame:
    """Profit of each branch and month by department, with total sale, cost and
    profit.  Rows without a date are a month of their own, NULL."""
    departments = {"new": new, "used": used, "counter": counter, "workshop": workshop, "service": service}
    rows = _stacked(departments, {"Client": "int", "Branch": "int", "FechaFactura": "date", "Venta$": AMOUNT,
                                  "Costo$": AMOUNT, "Utilidad$": "decimal(18,4)"})
    profit = "decimal(28,4)"
    return rows.groupBy("Client", "Branch", F.trunc("FechaFactura", "month").alias("month")).agg(
        *[_total("Utilidad$", profit, F.col("department") == d).alias(f"{d}_profit") for d in departments],
        _total("Venta$").alias("sale"), _total("Costo$").alias("cost"), _total("Utilidad$", profit).alias("profit"))


def parts_purchase_costs(purchases: DataFrame) -> DataFrame:
    """Lines, quantity and cost of parts bought per tenant, supplier number and
    month; returns to the supplier lower them."""
    return purchases.groupBy("Client", "Branch", "NumeroProveedor", F.trunc("FechaFactura", "month").alias("month")).agg(
        F.count("*").alias("lines"), _total("Cantidad", QUANTITY).alias("quantity"), _total("Costo$").alias("cost"))


def parts_turnover(inventory: DataFrame, counter: DataFrame, workshop: DataFrame) -> DataFrame:
    """Quantity and value on hand of each part in stock, all warehouses together,
    next to what the counter and the workshop sold of it."""
    part = ["Client", "Branch", "NumeroParte"]
    stock = inventory.where("NumeroParte <> ''").groupBy(*part).agg(
        _total("Existencia", QUANTITY).alias("on_hand"), _total("Costo$").alias("stock_value"))
    sales = _stacked({"counter": counter, "workshop": workshop}, {
        "Client": "int", "Branch": "int", "NumeroParte": "string", "FechaFactura": "date", "Cantidad": "decimal(15,4)"})
    sold = sales.where("NumeroParte <> ''").groupBy(*part).agg(
        *[_total("Cantidad", QUANTITY, F.col("department") == d).alias(f"{d}_sold") for d in ("counter", "workshop")],
        F.max("FechaFactura").alias("last_sold"))
    none = F.lit(0).cast(QUANTITY)
    return stock.join(sold, part, "left").select(
        *part, "on_hand", "stock_value", F.coalesce("counter_sold", none).alias("counter_sold"),
        F.coalesce("workshop_sold", none).alias("workshop_sold"), "last_sold")


def refresh_impact(before: DataFrame, after: DataFrame, refreshed: DataFrame) -> DataFrame:
    """What a refresh changes for each tenant of ``refreshed`` (client, branch,
    package): rows, sales, and invoices lost and new.

    ``before`` and ``after`` hold client, branch, factura and venta.  They are
    summed by invoice first, so a large tenant is spread over many tasks.
    """
    tenant = ["client", "branch"]
    rows = _stacked({"before": before, "after": after}, {"client": "int", "branch": "int", "factura": "string", "venta": "decimal(35,10)"})
    sides = {side: F.col("department") == side for side in ("before", "after")}
    invoices = rows.groupBy(*tenant, "factura").agg(
        *[F.count(F.when(side, 1)).alias(f"rows_{name}") for name, side in sides.items()],
        *[_total("venta", where=side).alias(f"sale_{name}") for name, side in sides.items()])
    only = lambda one, other: F.count(F.when((F.col("factura") != "") & (F.col(f"rows_{one}") > 0) & (F.col(f"rows_{other}") == 0), 1))
    changes = invoices.groupBy(*tenant).agg(
        *[F.sum(f"rows_{name}").alias(f"rows_{name}") for name in sides],
        *[_total(f"sale_{name}").alias(f"sale_{name}") for name in sides],
        only("before", "after").alias("invoices_lost"), only("after", "before").alias("invoices_new"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return refreshed.join(changes, tenant, "left").select(
        *tenant, "package", count("rows_before"), count("rows_after"), "sale_before", "sale_after",
        count("invoices_lost"), count("invoices_new"))


def workshop_parts_check(service: DataFrame, workshop: DataFrame) -> DataFrame:
    """Service invoices whose billed parts differ, in sale or cost, from the parts
    issued to them; an amount that is missing counts as 0.

    Both tables are stacked and summed by invoice, so no line meets another.
    """
    invoice = ["Client", "Branch", "Factura"]
    side = lambda table, name, sale, cost: table.select(
        *invoice, F.lit(name).alias("side"), F.col(f"`{sale}`").cast(AMOUNT).alias("sale"), F.col(f"`{cost}`").cast(AMOUNT).alias("cost"))
    rows = side(service, "billed", "VentaPartes$", "CostoPartes$").unionAll(side(workshop, "issued", "Venta$", "Costo$"))
    of = lambda name: F.col("side") == name
    sums = rows.where("Factura <> ''").groupBy(*invoice).agg(
        F.count_if(of("billed")).alias("service_lines"),
        _total("sale", where=of("billed")).alias("billed_sale"), _total("cost", where=of("billed")).alias("billed_cost"),
        F.count_if(of("issued")).alias("parts_lines"),
        _total("sale", where=of("issued")).alias("issued_sale"), _total("cost", where=of("issued")).alias("issued_cost"))
    amount = lambda name: F.coalesce(name, F.lit(0).cast(AMOUNT))
    return sums.where((amount("billed_sale") != amount("issued_sale")) | (amount("billed_cost") != amount("issued_cost")))
