"""Business measures derived from typed feed amounts.

All measures compare typed decimals, so that amounts strictly between -1 and 1
are real amounts rather than zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions.values import zero_fill_decimal

# Raw order types that mark a body-and-paint order (case-sensitive, anywhere).
BODY_SHOP_MARKERS = ["HYP", "LYP", "CARRO", "SEGUR"]


def markup_pct(sale: Column, cost: Column) -> Column:
    """Markup on cost in percent, decimal(15,4).

    0 when sale or cost is 0 (even if the other is NULL); NULL when either is
    NULL; else (sale / cost - 1) * 100 in double precision, negated when the
    sale is negative, rounded half away from zero to 4 places.
    """
    ratio = (F.try_divide(sale.cast("double"), cost.cast("double")) - F.lit(1.0)) * F.lit(100.0)
    signed = F.when(sale < 0, -ratio).otherwise(ratio)
    value = F.round(signed, 4).try_cast("decimal(15,4)")
    zero = F.lit(0).cast("decimal(15,4)")
    return F.when((sale == 0) | (cost == 0), zero).when(sale.isNull() | cost.isNull(), F.lit(None)).otherwise(value)


def net_sale_sign(sale: Column, cost: Column) -> Column:
    """Net unit: 0 if sale or cost is 0, -1 if either is negative, else 1
    (a NULL amount not beside a zero falls through to 1).  tinyint."""
    return (
        F.when((sale == 0) | (cost == 0), F.lit(0))
        .when((sale < 0) | (cost < 0), F.lit(-1))
        .otherwise(F.lit(1))
        .cast("tinyint")
    )


def guarded_profit(sale: Column, cost: Column) -> Column:
    """Service profit: 0 if sale or cost is 0, else sale minus cost."""
    return F.when((sale == 0) | (cost == 0), F.lit(0)).otherwise(sale - cost)


def reported_profit(profit: Column, sale: Column | None = None, use_sale: bool = False) -> Column:
    """Reported profit: the feed's own value (0 when the field is missing).
    ``use_sale=True`` takes the sale amount instead, as some older loads did."""
    source = sale if use_sale and sale is not None else profit
    return zero_fill_decimal(source, 18, 4)


def service_totals(mo: Column, materials: Column, sublet: Column) -> Column:
    """Labour + materials + sublet work; one NULL makes the total NULL."""
    return mo + materials + sublet


def classify_workshop(order_type: Column) -> Column:
    """``HYP`` when the raw order type contains a body-shop marker, else
    ``SERVICIO`` (NULL included)."""
    hit = None
    for marker in BODY_SHOP_MARKERS:
        cond = F.instr(order_type, marker) > 0
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, F.lit("HYP")).otherwise(F.lit("SERVICIO"))


def invoice_net_sign(total_sale: Column) -> Column:
    """Net sign of an invoice from its summed sale alone: 0, -1, else 1."""
    return F.when(total_sale == 0, F.lit(0)).when(total_sale < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")
