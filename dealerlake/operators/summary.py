"""Service invoice summary: service lines summed per invoice.

A hash aggregate with map-side partial sums; the grouping key holds the
invoice number, so even a tenant with a third of all rows spreads over many
reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.measures import invoice_net_sign

# Invoice attributes that identify one summary row (with the tenant).
INVOICE_KEYS = [
    "FechaFactura", "FechaApertura", "FechaEntrega", "Factura", "Taller", "TipoOrden", "TipoPago",
    "NumeroOT", "NumeroAsesor", "NombreAsesor", "RFC", "NombreCliente", "Direccion", "Telefono", "CP",
    "Email", "Odometro", "Vin", "Ano", "Marca", "Modelo", "Color", "Dias",
]

# Amounts summed per invoice: totals, profit, markup and the twelve service
# components {Venta, Descuento, Costo} x {MO, Materiales, TOT, Partes}.
INVOICE_SUMS = ["Venta$", "Costo$", "Utilidad$", "Margen"] + [
    f"{kind}{part}$" for part in ["MO", "Materiales", "TOT", "Partes"] for kind in ["Venta", "Descuento", "Costo"]
] + ["VentaTotal$", "CostoTotal$"]


def service_invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per tenant and invoice attributes with the summed amounts and
    the invoice's net sign (from the summed sale alone)."""
    keys = ["Client", "Branch"] + [k for k in INVOICE_KEYS if k in lines.columns]
    sums = [F.sum(F.col(f"`{c}`")).alias(c) for c in INVOICE_SUMS if c in lines.columns]
    out = lines.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*sums)
    return out.withColumn("VentasNetas", invoice_net_sign(F.col("`Venta$`")))


def invoice_net_sign_summary(lines: DataFrame) -> DataFrame:
    """Per (Client, Branch, Factura): summed sale and cost and the net sign."""
    out = lines.groupBy("Client", "Branch", "Factura").agg(
        F.sum(F.col("`Venta$`")).cast("decimal(38,10)").alias("Venta"),
        F.sum(F.col("`Costo$`")).cast("decimal(38,10)").alias("Costo"),
    )
    return out.withColumn("VentasNetas", invoice_net_sign(F.col("Venta")))
